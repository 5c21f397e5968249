"""Test WARC round trips, compatibility with other readers and handling of corrupt archives."""

import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.corpora import generate_text, has_same_rows
from windrow.llm.warc import read_warc, write_warc
from windrow.llm.warc_format import (
    compress_archive,
    digest,
    format_record,
    read_archive,
)

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
VALID_RECORD = format_record(FIELDS, b"block")


def make_pages_df(spark, records):
    pages_df = spark.createDataFrame(records, "page_id long, url string, html string")
    return pages_df.withColumns(
        {name: lit(0) for name in ("page", "payload", "key", "original")}
    )


def read_payloads_or_errors(archive, max_record_bytes=10**6):
    records = read_archive(memoryview(archive), max_record_bytes)
    return [
        result if isinstance(result, str) else result.payload
        for _, _, result in records
    ]


def header(name):
    return col("headers")[name]


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, no_broadcast
):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\x00(µ/ý\r\n\r\n"
    large_html = generate_text(0, 300_000)
    records = [
        (5, "http://a.example/5", adversarial_html),
        (3, "http://a.example/ä b\r\nWARC-Type: forged", adversarial_html),
        (None, "http://a.example/", adversarial_html),
        (1, None, None),
        (2, "", ""),
        *[(7, "http://a.example/7", large_html)] * 2,
    ]
    write_warc(make_pages_df(spark, records), str(tmp_path / "out"))
    header_names = "page-id", "warc-target-uri", "warc-type", "refers-to-page-id"
    result_df = read_warc(spark, str(tmp_path / "out"))
    escaped_url = "http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20forged"
    expected = [
        ("5", "http://a.example/5", "revisit", "3", b""),
        ("3", escaped_url, "response", None, adversarial_html.encode()),
        (None, "http://a.example/", "revisit", "3", b""),
        ("1", "about:blank", "response", None, b""),
        ("2", "about:blank", "revisit", "1", b""),
        *[("7", "http://a.example/7", "response", None, large_html.encode())] * 2,
    ]
    assert has_same_rows(
        result_df.select(*map(header, header_names), "payload"), expected
    )
    headers_by_page = {
        row.headers.get("page-id"): row.headers
        for row in result_df.select("headers").collect()
    }
    assert (
        headers_by_page["5"]["warc-refers-to"] == headers_by_page["3"]["warc-record-id"]
    )
    assert headers_by_page["5"]["warc-payload-digest"] == digest(
        adversarial_html.encode()
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records = [
        (page_id, None, html) for page_id, html in enumerate(["ab", "ab", "éa", "éa"])
    ]
    write_warc(
        make_pages_df(spark, records), str(tmp_path / "out"), min_revisit_bytes=3
    )
    revisits_df = read_warc(spark, str(tmp_path)).filter(
        header("warc-type") == "revisit"
    )
    assert has_same_rows(revisits_df.select(header("page-id")), [("3",)])


def test_archives_are_split_by_size_with_one_frame_per_record(spark, tmp_path):
    records = [
        (page_id, f"http://a.example/{page_id}", f"<p>{generate_text(page_id, 80)}</p>")
        for page_id in range(600)
    ]
    warc_date = datetime(2024, 1, 1, tzinfo=UTC)
    output_dir = tmp_path / "out"
    write_warc(
        make_pages_df(spark, records).coalesce(1),
        str(output_dir),
        0,
        warc_date,
        archive_bytes=250_000,
    )
    files = sorted(output_dir.glob("*.warc.zst"))
    archive = files[0].read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    assert len(files) == 3 and magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    rows = read_warc(spark, str(files[0])).collect()
    frames = [
        decompressor.decompress(archive[row.offset : row.offset + row.frame_bytes])
        for row in rows
    ]
    decompressed_archive = decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert decompressed_archive == b"".join(frames)
    for (_, _, html), frame in zip(records, frames):
        assert frame.startswith(b"WARC/1.1\r\n") and frame.endswith(
            f"{html}\r\n\r\n".encode()
        )
        assert b"\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n" in frame
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(archive[rows[0].offset : rows[1].offset])


@pytest.mark.parametrize(
    "damaged, error",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "known version"),
        (VALID_RECORD.replace(b"WARC-Date", b"WARC-Data"), "missing warc-date"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: x"), "Content-Length"),
        (VALID_RECORD[:-4], "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (VALID_RECORD.replace(b"block", b"black"), "wrong warc-block-digest"),
        (
            format_record(FIELDS | {"WARC-Payload-Digest": digest(b"")}, b"x"),
            "payload-digest",
        ),
        (format_record(FIELDS, bytes(2000)), "more than 1000 bytes"),
        (
            VALID_RECORD.replace(b"WARC-Block-Digest: sha1:", b"WARC-Block-Digest "),
            "not a named field",
        ),
        (format_record(FIELDS | {"Two words": "x"}, b"x"), "not a named field"),
        (format_record(FIELDS | {"warc-type": "revisit"}, b"x"), "repeated warc-type"),
        (
            format_record(FIELDS | {"content-length": 9}, b"x"),
            "repeated content-length",
        ),
        (
            format_record(FIELDS | {"WARC-Date": "yesterday"}, b"x"),
            "malformed warc-date",
        ),
    ],
    ids=range(14),
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, error):
    before, error_message, after = read_payloads_or_errors(
        b"".join(map(zstandard.compress, [VALID_RECORD, damaged, VALID_RECORD])), 1000
    )
    assert before == after == b"block" and error in error_message


def test_repeated_and_folded_headers_preserve_all_values():
    fields = FIELDS | {
        "Content-Type": "application/http",
        "WARC-Date": "2024-01-01T00:00:00.25Z",
    }
    fields |= {"WARC-Concurrent-To": "<urn:a>", "warc-concurrent-to": "<urn:b>"}
    block = b"HTTP/1.1 200 OK\r\nVary: a\r\nVary: b\r\n\tc\r\nodd name: d\r\n\r\nbody"
    [(_, _, record)] = read_archive(
        zstandard.compress(format_record(fields, block)), 1000
    )
    assert record.headers["warc-concurrent-to"] == "<urn:a>, <urn:b>"
    assert (record.http_headers, record.payload) == (
        {"vary": "a, b c", "odd name": "d"},
        b"body",
    )


def test_reports_truncated_and_corrupt_frames():
    archive = compress_archive([VALID_RECORD, VALID_RECORD], 1000, 3)
    assert read_payloads_or_errors(archive[:-9]) == [
        b"block",
        "the archive ends inside a frame",
    ]
    assert read_payloads_or_errors(archive + b"junk") == [
        b"block",
        b"block",
        "not a Zstandard frame",
    ]
    assert (
        "checksum"
        in read_payloads_or_errors(archive[:-1] + bytes([archive[-1] ^ 1]))[1]
    )
    assert all(
        read_payloads_or_errors(archive[:length]).count(b"block") < 2
        for length in range(len(archive))
    )


def test_reads_uncompressed_dictionary_extension_frames_and_unknown_content_size():
    samples = [
        format_record(FIELDS, generate_text(seed, 30).encode()) for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(2000, samples, k=64, d=8)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A53, 2) + b"hi"
    zero_payload = bytes(400_000)
    archive = (
        dictionary_frame
        + compress(VALID_RECORD)
        + extension_frame
        + compress(format_record(FIELDS, zero_payload))
    )
    assert read_payloads_or_errors(archive) == [b"block", zero_payload]


def test_corrupt_archive_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress_archive([VALID_RECORD, VALID_RECORD], 1000, 3)[:-9]
    )
    result_df = read_warc(spark, str(tmp_path), strict=False).select("payload", "error")
    assert has_same_rows(
        result_df, [(b"block", None), (None, "the archive ends inside a frame")]
    )
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []
