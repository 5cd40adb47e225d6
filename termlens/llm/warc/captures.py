"""Assemble the records of each fetch into one nested row, regardless of which files contain them.

Crawlers link records in either direction and transitively: a request may reference its response or vice versa,
and metadata may reference either. Links are therefore treated as undirected edges, and a breadth-first search from
the responses assigns each record to the nearest one. The search operates on ids only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    md5,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from termlens.llm.documents import tie_breaker
from termlens.operators.joins import join_lookup
from termlens.operators.keys import deduplicate_by_key
from termlens.sources.scratch import stored

RELATED_RECORDS_PER_ROW = 1000

_RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(
    records: DataFrame, companions_per_row: int = RELATED_RECORDS_PER_ROW
) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``part``, ``response``, ``requests``, ``metadata`` and ``others``.

    Records require ``record_id``, ``record_type`` and ``concurrent_to``, and are nested with all their columns. The
    response may also be a revisit or resource record, and its id becomes the capture id. Ties between equally near
    responses go to the smallest id; a record not connected to any response becomes its own capture with a null
    response. Records are deduplicated by id, falling back to a content hash when the id is null.

    A capture with more than ``companions_per_row`` related records is split into parts of about that size, with
    the response in part 0.
    """
    record = struct("*")
    keyed = records.select(
        coalesce("record_id", md5(to_json(record))).alias("id"), record.alias("record")
    )
    keyed = stored(deduplicate_by_key(keyed, ["id"], [tie_breaker("record")]))
    is_response = coalesce(
        lower("record.record_type").isin(*_RESPONSE_TYPES), lit(False)
    )
    responses = keyed.filter(is_response).select(
        col("id").alias("capture_id"), col("record").alias("response")
    )

    assignments = _resolve_capture_ids(
        keyed, responses.select(col("capture_id").alias("id"), "capture_id")
    )
    num_parts = ceil(count("*") / companions_per_row).alias("parts")
    oversized = stored(
        assignments.groupBy("capture_id").agg(num_parts).filter(col("parts") > 1)
    )
    related_records = (
        keyed.filter(~is_response)
        .join(assignments.join(oversized, "capture_id", "left"), "id", "left")
        .groupBy(
            coalesce("capture_id", "id").alias("capture_id"),
            coalesce(pmod(xxhash64("id"), "parts"), lit(0)).cast("int").alias("part"),
        )
        .agg(collect_list(struct("id", "record")).alias("companions"))
    )
    return (
        responses.withColumn("part", lit(0))
        .join(related_records, ["capture_id", "part"], "full")
        .select(
            "capture_id",
            "part",
            "response",
            *map(_collect_related_records, ("requests", "metadata", "others")),
        )
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture a revisit refers to, or null if not found."""
    captures = stored(captures)
    refers_to = col("response.refers_to")
    originals = captures.filter(isnotnull("response")).select(
        col("capture_id").alias("original_id"),
        struct("response", "metadata").alias("original"),
    )
    revisits = captures.filter(refers_to.isNotNull()).join(
        originals, refers_to == col("original_id"), "left"
    )
    return captures.filter(refers_to.isNull()).unionByName(
        revisits.drop("original_id"), allowMissingColumns=True
    )


def _resolve_capture_ids(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``id`` and ``capture_id`` for records reachable from a response, traversing one hop per iteration."""
    directed_edges = records.select(
        "id", explode("record.concurrent_to").alias("other")
    )
    edges = directed_edges.unionByName(directed_edges.toDF("other", "id")).dropna()
    assignments = responses.limit(0)
    frontier = responses
    while not (edges := stored(edges.join(frontier, "id", "left_anti"))).isEmpty():
        candidates = join_lookup(
            edges, frontier.withColumnRenamed("id", "other"), ["other"]
        )
        frontier = stored(
            candidates.groupBy("id").agg(F.min("capture_id").alias("capture_id"))
        )
        if frontier.isEmpty():
            break
        assignments = assignments.unionByName(frontier)
    return assignments


def _collect_related_records(name: str) -> Column:
    """Return an array of the capture's related records in category ``name``, sorted by id."""

    def matches_category(record: Column) -> Column:
        record_type = lower(record["record_type"])
        return (
            when(record_type == "request", "requests")
            .when(record_type == "metadata", "metadata")
            .otherwise("others")
            == name
        )

    ordered = array_sort(
        "companions",
        lambda a, b: (a["id"] > b["id"]).cast("int") - (a["id"] < b["id"]).cast("int"),
    )
    return coalesce(F.filter(ordered["record"], matches_category), array()).alias(name)
