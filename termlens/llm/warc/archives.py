"""Read and write WARC files on any file system that Spark supports.

Each record is a row with the string columns in `HEADER_FIELDS`, the ``concurrent_to`` array, ``http_head`` (the HTTP
header block without its trailing blank line) and the binary ``payload``. Headers are built and parsed with column
expressions; Python only handles compression and record boundaries.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    transform,
)

from termlens.llm.warc.framing import (
    HEADER_TERMINATOR,
    ROW_SEPARATOR,
    gzip_row,
    split_records,
)
from termlens.sources.filesystem import list_names, rename

# Maps column names to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}

RECORDS_PER_FILE = 5000

_LINK_FIELD = "WARC-Concurrent-To"
_BATCH_BYTES = 4 << 20
_RAW_RECORD_FIELDS = {
    "file": "string",
    "head": "string",
    "http_head": "string",
    "payload": "binary",
    "problem": "string",
}


def header_line(name: str, value: Column | str) -> Column:
    """Format a CRLF-terminated ``name: value`` line, percent-encoding line breaks in the value. Null stays null."""
    escaped = replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    return concat(lit(f"{name}: "), escaped, lit("\r\n"))


def header_values(header: Column | str, name: str) -> Column:
    """Extract all values of a field from a WARC header, HTTP header or metadata block."""
    return regexp_extract_all(header, lit(rf"(?idm)^{name}:[ \t]*+([^\r\n]*)"), 1)


def write_archives(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
    level: int = 6,
) -> None:
    """Write ``.warc.gz`` files to a new directory, one gzip member per record. Null payloads are written as empty.

    Spark commits the files, so failed or repeated tasks leave no duplicate or partial records.
    """

    @arrow_udf("binary")
    def compress(uncompressed: pa.Array) -> pa.Array:
        return pa.array(
            [gzip_row(record.as_py(), level) for record in uncompressed], pa.binary()
        )

    empty_bytes = lit(b"")
    terminator = lit(HEADER_TERMINATOR)
    http_header = concat(col("http_head").cast("binary"), terminator)
    block = concat(coalesce(http_header, empty_bytes), coalesce("payload", empty_bytes))
    warc_header = concat_ws(
        "",
        lit("WARC/1.1\r\n"),
        *[header_line(name, column) for column, name in HEADER_FIELDS.items()],
        transform(
            "concurrent_to", lambda linked_id: header_line(_LINK_FIELD, linked_id)
        ),
        header_line("Content-Length", length("block").cast("string")),
        lit("\r\n"),
    )
    record = concat(warc_header.cast("binary"), "block", terminator)
    compressed = records.withColumn("block", block).select(
        compress(record).cast("string")
    )
    compressed.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep=ROW_SEPARATOR
    )
    for name in list_names(records.sparkSession, output_dir):
        if name.endswith(".txt"):
            rename(
                records.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` records under ``input_dir``, with their source ``file`` and full ``head``.

    A corrupt file yields the records before the corruption, then one error row with the message in ``problem``. Each
    task holds one compressed file at a time, which Spark limits to 2 GB, plus a few megabytes of parsed records.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                yield from _iter_record_batches(path.as_py(), content.as_py())

    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    raw_records = files.select("path", "content").mapInArrow(
        parse_files, ", ".join(map(" ".join, _RAW_RECORD_FIELDS.items()))
    )
    return raw_records.withColumn(
        "head", regexp_replace("head", r"\r?\n[ \t]+", " ")
    ).select(
        *[
            rtrim(get(header_values("head", name), 0)).alias(column)
            for column, name in HEADER_FIELDS.items()
        ],
        transform(
            header_values("head", _LINK_FIELD), lambda linked_id: rtrim(linked_id)
        ).alias("concurrent_to"),
        *_RAW_RECORD_FIELDS,
    )


def _iter_record_batches(path: str, archive: bytes) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_RAW_RECORD_FIELDS))
        )

    rows, buffer_size = [], 0
    for fields in split_records(archive):
        rows.append((path, *fields))
        buffer_size += sum(map(len, filter(None, fields)))
        if buffer_size >= _BATCH_BYTES:
            yield build_batch()
            rows, buffer_size = [], 0
    yield build_batch()
