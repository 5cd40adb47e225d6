"""Convert fetched pages to WARC records, deduplicating large payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    translate,
    when,
)

from termlens.llm.warc.archives import HEADER_FIELDS, header_line, header_values
from termlens.sources.scratch import stored

MIN_REVISIT_BYTES = 1000

_PAGE_FIELD = "page-id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_fetch_records(
    fetches: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build each fetch's records: a response or revisit, a request if its header is set, and ``page_id`` metadata.

    The input needs ``page_id``, ``url``, ``fetched_at`` (a UTC ``timestamp_ntz``), ``request_head``, ``response_head``
    and a binary ``payload`` (null is treated as empty). Other columns are ignored, and null fields are omitted.

    Among identical payloads of at least ``min_revisit_bytes``, the fetch with the largest ``page_id`` (nulls rank
    lowest) becomes the response and the rest become revisits that refer to it. Record ids are derived from the fetch,
    so retries and duplicate rows produce the same ids.
    """
    payload = coalesce("payload", lit(b""))
    df = fetches.select(
        "page_id",
        "url",
        "fetched_at",
        "request_head",
        "response_head",
        payload.alias("payload"),
    )
    df = df.withColumn("content", sha2("payload", 256))
    df = df.withColumn(
        "fetch", md5(to_json(struct("page_id", "url", "fetched_at", "content")))
    )
    originals = stored(
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "fetch"))["fetch"].alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )

    is_revisit = col("original") != col("fetch")
    response = _build_record(
        "response",
        record_type=when(is_revisit, "revisit").otherwise("response"),
        payload_digest=concat(lit("sha1:"), sha1("payload")),
        refers_to=when(is_revisit, _record_id("original", "response")),
        profile=when(is_revisit, _REVISIT_PROFILE),
        content_type=_http_content_type("response"),
        concurrent_to=array().cast("array<string>"),
        http_head=col("response_head"),
        payload=when(is_revisit, lit(b"")).otherwise(col("payload")),
    )
    request = _build_record(
        "request",
        content_type=_http_content_type("request"),
        http_head=col("request_head"),
    )
    metadata_payload = header_line(_PAGE_FIELD, col("page_id").cast("string")).cast(
        "binary"
    )
    metadata = _build_record(
        "metadata",
        content_type=lit("application/warc-fields"),
        payload=metadata_payload,
    )
    records = array(when(isnotnull("request_head"), request), response, metadata)
    return (
        df.join(originals, "content", "left")
        .select(inline(records))
        .filter(isnotnull("record_id"))
    )


def extract_page_id(metadata_payload: Column) -> Column:
    """Extract ``page_id`` from the payload of a `build_fetch_records` metadata record, or null if absent."""
    return get(header_values(metadata_payload.cast("string"), _PAGE_FIELD), 0).try_cast(
        "bigint"
    )


def _build_record(role: str, **overrides: Column) -> Column:
    defaults = dict.fromkeys(HEADER_FIELDS, lit(None).cast("string")) | {
        "record_type": lit(role),
        "record_id": _record_id("fetch", role),
        "date": concat(translate(col("fetched_at").cast("string"), " ", "T"), lit("Z")),
        "target_uri": col("url"),
        "concurrent_to": array(_record_id("fetch", "response")),
        "http_head": lit(None).cast("string"),
        "payload": lit(b""),
    }
    return struct(
        *[value.alias(name) for name, value in (defaults | overrides).items()]
    )


def _record_id(fetch_id_col: str, role: str) -> Column:
    """Build a name-based UUID from an MD5 hash by setting the version and variant digits."""
    digest = md5(concat(fetch_id_col, lit(role)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _http_content_type(message_type: str) -> Column:
    return when(
        isnotnull(f"{message_type}_head"), f"application/http; msgtype={message_type}"
    )
