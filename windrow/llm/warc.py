"""Read and write Zstandard-compressed WARC archives of web pages.

All I/O goes through Spark's built-in file reader and writer, so archives can be stored on any file
system Spark supports, and task retries do not leave duplicate output.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.frames import use_step_conf, store
from windrow.llm.warc_format import (
    EMPTY_FRAME,
    WarcError,
    compress_archive,
    digest,
    format_header,
    format_record,
    read_archive,
)
from windrow.storage import Location, move_all

SUFFIX = ".warc.zst"

RECORD_SCHEMA = (
    "file string, offset long, frame_bytes long, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGES_PER_BATCH = 256
_OUTPUT_BATCH_BYTES = 8 * 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 64 * 2**20,
    dictionary_bytes: int = 2**15,
    level: int = 3,
) -> None:
    """Write each row's `page_id`, `url` and `html` as a WARC record to archives in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a
    `response` record and the others become `revisit` records that refer to it. Ids are stored in
    the `Page-ID` and `Refers-To-Page-ID` fields. Archives roll over once they hold `archive_bytes`
    of uncompressed records, and each has its own compression dictionary.

    Null html becomes an empty payload, and pages are never truncated. A null url becomes
    `about:blank`. A null id is omitted from its record and sorts last; ties on id go to the lowest
    url. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_build_record(date=date, **row) for row in _rows(batches))
        for group in _batch_by_size(
            ((record, len(record)) for record in records), archive_bytes
        ):
            yield pa.record_batch(
                {"archive": [compress_archive(group, dictionary_bytes, level)]}
            )

    archives = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        compress, "archive binary"
    )
    # The text writer copies bytes unchanged. Its line separator is set to a skippable frame.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with use_step_conf(pages.sparkSession):
        writer.text(path, compression="none", lineSep=EMPTY_FRAME.decode())
    output_dir = Location(pages.sparkSession, path)
    part_files = output_dir.glob("part-*.txt")
    move_all(
        (part, output_dir / part.name.replace(".txt", SUFFIX)) for part in part_files
    )


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read the `.warc.zst` files at or below `path`, returning one row per record.

    Each row has the `file`, the `offset` and `frame_bytes` of the record's frame, its `headers` and
    `http_headers` keyed by lowercase name, and its `payload`. Frames, headers, lengths and digests
    are validated. Corrupt data fails the job if `strict`, and otherwise yields a row with `error`.

    Each task holds one compressed archive in memory at a time, which Spark limits to 2 GB.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_records(batch: pa.RecordBatch) -> Iterator[tuple[dict, int]]:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            archive = memoryview(content.as_buffer()).cast("B")
            for offset, length, result in read_archive(archive, max_record_bytes):
                frame_metadata = {"file": file, "offset": offset, "frame_bytes": length}
                if not isinstance(result, str):
                    yield frame_metadata | result._asdict(), length + len(
                        result.payload
                    )
                elif strict:
                    raise WarcError(f"{file} at byte {offset}: {result}")
                else:
                    yield frame_metadata | {"error": result}, length

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _batch_by_size(read_records(batch), _OUTPUT_BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(group, arrow_schema)

    reader = spark.read.format("binaryFile").options(recursiveFileLookup="true")
    files = reader.load(path, pathGlobFilter=f"*{SUFFIX}")
    return files.select("path", "content").mapInArrow(decode, schema)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `payload` and, for revisits, the `original` it duplicates."""
    page = struct(col("page_id").isNull().alias("is_unnamed"), "page_id", "url")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select(page.alias("page"), payload.alias("payload"))
    df = df.withColumn("key", unhex(sha2("payload", 256)))
    originals = store(
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original = when(col("original") != col("page"), col("original")).alias("original")
    return df.join(originals, "key", "left").select("page", "payload", original)


def _build_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    payload_digest = digest(payload)
    page_id, uri, record_id = _record_identifiers(page, payload_digest, date)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        reference_fields = (
            "Refers-To-Page-ID",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To",
        )
        fields |= zip(
            reference_fields, _record_identifiers(original, payload_digest, date)
        )
        fields |= {
            "WARC-Refers-To-Date": date,
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    return format_record(fields, http_header if original else http_header + payload)


def _record_identifiers(
    page: dict, payload_digest: str, date: str
) -> tuple[str | None, str, str]:
    """Return the page id and URI, percent-encoded for use in headers, and the record id."""
    page_id = (
        None if page["page_id"] is None else quote(str(page["page_id"]), punctuation)
    )
    uri = quote(page["url"] or "about:blank", punctuation)
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{uri} {page_id} {payload_digest} {date}"
    )
    return page_id, uri, f"<{record_id.urn}>"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _PAGES_PER_BATCH):
            yield from batch.slice(offset, _PAGES_PER_BATCH).to_pylist()


def _batch_by_size(
    sized_items: Iterator[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches `target_size`."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
