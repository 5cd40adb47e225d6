"""WARC record framing: gzip members and length-delimited blocks."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

HEADER_TERMINATOR = b"\r\n\r\n"

# Spark's text writer appends a separator to every row. A gzip member under 16 MiB uncompressed ends with a zero byte,
# so stripping that byte and using it as the separator reproduces the member exactly.
ROW_SEPARATOR = "\0"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"(?im)^Content-Length:[ \t]*([0-9]{1,10})[ \t]*\r?$"
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def gzip_row(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, omitting the trailing `ROW_SEPARATOR`."""
    member = gzip.compress(record, level, mtime=0)
    if not member.endswith(ROW_SEPARATOR.encode()):
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def split_records(
    archive: bytes,
) -> Iterator[tuple[str | None, str | None, bytes | None, str | None]]:
    """Yield (WARC header, HTTP header, payload, error) per record. On corrupt input, yield one error entry and stop."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    try:
        while header := _read_header(stream):
            if not header.startswith(b"WARC/") or not (
                length_match := _CONTENT_LENGTH_PATTERN.search(header)
            ):
                raise ValueError("not a WARC record")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise ValueError("the record is cut short")
            yield header.decode(errors="replace"), *_split_block(header, block), None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, None, None, str(error)


def _read_header(stream: io.IOBase) -> bytes:
    lines = []
    for line in stream:
        if line.strip():
            lines.append(line)
        elif lines:
            break
    return b"".join(lines)


def _split_block(header: bytes, block: bytes) -> tuple[str | None, bytes]:
    if not _HTTP_CONTENT_TYPE_PATTERN.search(header):
        return None, block
    http_header, *payload = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    return http_header.decode(errors="replace"), b"".join(payload)
