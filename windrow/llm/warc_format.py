"""Serialize and parse WARC 1.1 records and Zstandard-compressed WARC archives.

An archive may begin with a skippable frame that holds a compression dictionary. Every other frame
is either one record, compressed with that dictionary, or a skippable frame that readers ignore.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for skippable frames (the low four bits may vary) and for the dictionary frame.
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_BYTES = 8

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGIC, 0)

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_BLANK_LINE = b"\r\n\r\n"

# A header field name, and a UTC timestamp in the W3C profile of ISO 8601 at any precision.
_FIELD_NAME_PATTERN = re.compile(r"[\w!#$%&'*+.^`|~-]+:", re.ASCII)
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)

_RUN_LENGTH_BLOCK = 1
_MAX_FRAME_HEADER_BYTES = 18


class WarcError(ValueError):
    """Raised when a WARC record or archive is malformed."""


class Record(NamedTuple):
    """A parsed WARC record.

    Field names are lowercase, and the values of a repeated field are joined by commas. The payload
    is the content after the HTTP headers, if there are any.
    """

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return a digest in the `algorithm:base32` format used in WARC headers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header and its trailing blank line, omitting fields set to None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    return format_header(_VERSIONS[-1], headers) + block + _BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse a single record, validating its version, fields, length and digests."""
    raw_header, _, rest = content.partition(_BLANK_LINE)
    headers = _parse_warc_fields(raw_header)
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        raise WarcError("the block is not as long as its Content-Length")
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_BLANK_LINE)
        http_headers = _join_header_values(
            _parse_header_lines(_lines(raw_http_header)[1:])
        )
    _check_digest(headers, "warc-block-digest", block)
    # The payload digest cannot be verified if the payload is partial, chunked or absent.
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if not (
        headers["warc-type"] == "revisit"
        or is_partial
        or "transfer-encoding" in http_headers
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def compress_archive(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> bytes:
    """Compress records into an archive, training a dictionary on them if there is enough data."""
    samples = list(records[:: 1 + sum(map(len, records)) // (64 * dictionary_bytes)])
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, samples, k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary, frames = None, []
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        frames = [
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dict)),
            compressed_dict,
        ]
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join([*frames, *map(compressor.compress, records)])


def read_archive(
    archive: memoryview, max_record_bytes: int
) -> Iterator[tuple[int, int, Record | str]]:
    """Yield each record frame's offset and length, with the parsed record or an error message.

    A corrupt record does not affect the next one. After a corrupt dictionary, or a frame whose end
    cannot be found, the rest of the archive is reported as a single error.
    """
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        while offset < len(archive):
            magic = int.from_bytes(archive[offset : offset + 4], "little")
            frame = archive[offset : offset + _frame_length(archive[offset:], magic)]
            if magic == _DICTIONARY_MAGIC and offset == 0:
                decompressor = _create_decompressor(
                    frame[_SKIPPABLE_HEADER_BYTES:], max_record_bytes
                )
            elif magic == zstandard.MAGIC_NUMBER:
                try:
                    result = parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except (WarcError, zstandard.ZstdError) as error:
                    result = str(error)
                yield offset, len(frame), result
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, len(archive) - offset, str(error)


def _parse_warc_fields(raw_header: bytes) -> dict[str, str]:
    """Parse and validate the WARC header fields.

    Unlike the HTTP headers, which are whatever the server sent, these must be well formed.
    """
    version, *lines = _lines(raw_header)
    if version not in _VERSIONS:
        raise WarcError("not a WARC record of a known version")
    if not all(map(_FIELD_NAME_PATTERN.match, lines)):
        raise WarcError("a header line is not a named field")
    fields = _parse_header_lines(lines)
    if missing := [name for name in _MANDATORY_FIELDS if not any(fields.get(name, ()))]:
        raise WarcError(f"missing {', '.join(missing)}")
    if repeated := [name for name in _MANDATORY_FIELDS if len(fields[name]) > 1]:
        raise WarcError(f"repeated {', '.join(repeated)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"][0]):
        raise WarcError("malformed warc-date")
    return _join_header_values(fields)


def _lines(raw_header: bytes) -> list[str]:
    return (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )


def _parse_header_lines(lines: list[str]) -> dict[str, list[str]]:
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    return fields


def _join_header_values(fields: Mapping[str, list[str]]) -> dict[str, str]:
    return {name: ", ".join(values) for name, values in fields.items()}


def _check_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        encodings = actual.hex(), base64.b32encode(actual).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encodings:
            raise WarcError(f"wrong {field}")


def _frame_length(buffer: memoryview, magic: int) -> int:
    """Compute the length of the first frame in `buffer` from its frame and block headers."""
    if magic & ~0xF == _SKIPPABLE_MAGIC:
        length = _SKIPPABLE_HEADER_BYTES + int.from_bytes(buffer[4:8], "little")
    elif magic == zstandard.MAGIC_NUMBER:
        header = bytes(buffer[:_MAX_FRAME_HEADER_BYTES])
        length = zstandard.frame_header_size(header)
        is_last = False
        while not is_last and length <= len(buffer):
            block_header = int.from_bytes(buffer[length : length + 3], "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            length += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        length += 4 * zstandard.get_frame_parameters(header).has_checksum
    else:
        raise WarcError("not a Zstandard frame")
    if length > len(buffer):
        raise WarcError("the archive ends inside a frame")
    return length


def _create_decompressor(
    dictionary: memoryview, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if bytes(dictionary[:4]) == zstandard.FRAME_HEADER:
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dictionary)))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)
