"""License notice detection with MinHash LSH over sliding text windows, using only built-in Spark functions.

Texts and templates are converted to three-word shingles, ignoring case and punctuation. Templates are split into
segments of `STRIDE` shingles, and texts into windows of twice that length with 50% overlap, so a quoted segment
always falls entirely within some window. Windows keep only shingles that occur in the catalogue, since any others
could only lower their similarity to a segment. Candidate templates are retrieved by the bands of each window's
MinHash signature, then verified by exact containment: the fraction of the template's shingles in the document.

Band parameters are derived from the worst case. A window containing the required fraction of a segment has a known
minimum Jaccard similarity to it, which is lower for short segments. The signature is sized for the shortest segment,
and each segment uses the widest bands that stay within the allowed miss probability (Zhu et al., "LSH Ensemble", 2016).
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from termlens.llm.documents import document_key, sanitize_text
from termlens.llm.license_catalogue import CATALOGUE, LicenseTemplate
from termlens.operators.joins import join_lookup
from termlens.sources.scratch import stored

SHINGLE_WORDS = 3
STRIDE = 8
WINDOW = 2 * STRIDE

# All broadcast data derives from the catalogue, so this limit also bounds the broadcast size.
MAX_CATALOGUE_CHARACTERS = 500_000

_BAND_WIDTHS = (1, 2)


def scan_licenses(
    docs: DataFrame,
    catalogue: Sequence[LicenseTemplate] = CATALOGUE,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses`` and supporting ``matches``. Both arrays may be empty.

    Each match holds the ``license``, the ``template`` index in the catalogue and its ``containment``. To distinguish
    license versions, a match is dropped if another covers a strict superset of its shingles, or the same shingles
    with higher containment; ties are all kept. A template quoted in one contiguous passage is missed with
    probability at most ``miss_probability``. Null and empty texts have no matches, duplicate rows each produce an
    output row, and other columns are ignored.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError("min_containment and miss_probability must be between 0 and 1")
    num_hashes = math.ceil(math.log(miss_probability) / math.log(1 - 1 / WINDOW))
    templates = stored(_shingle_templates(docs.sparkSession, catalogue))
    if short_template := templates.filter(size("words") < SHINGLE_WORDS).first():
        raise ValueError(
            f"template {short_template.template} has fewer than {SHINGLE_WORDS} words"
        )

    windows = stored(
        _build_shingle_windows(
            docs, templates.select(explode("shingles").alias("shingle")).distinct()
        )
    )
    window_candidates = (
        _compute_lsh_bands(
            windows.select("shingles").distinct(), lit(list(_BAND_WIDTHS)), num_hashes
        )
        .join(
            broadcast(
                _compute_segment_bands(
                    templates, min_containment, miss_probability, num_hashes
                )
            ),
            "band",
        )
        .select("shingles", "template")
        .distinct()
        .groupBy("shingles")
        .agg(collect_list("template").alias("templates"))
    )
    doc_candidates = (
        join_lookup(windows, window_candidates, ["shingles"], "left")
        .groupBy("key")
        .agg(
            *[
                array_distinct(flatten(collect_set(name))).alias(name)
                for name in ("shingles", "templates")
            ]
        )
    )
    verified_matches = _verify_candidates(doc_candidates, templates, min_containment)
    matches = coalesce("matches", array())
    return join_lookup(
        docs.select(document_key().alias("key")), verified_matches, ["key"], "left"
    ).select(
        "key.doc_id",
        array_distinct(matches["license"]).alias("licenses"),
        matches.alias("matches"),
    )


def _extract_words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0).alias("words")


def _shingle_positions() -> Column:
    return sequence(lit(0), greatest(size("words") - SHINGLE_WORDS, lit(0)))


def _hash_shingle(place: Column) -> Column:
    return xxhash64(*[get("words", place + offset) for offset in range(SHINGLE_WORDS)])


def _shingle_templates(
    spark: SparkSession, catalogue: Sequence[LicenseTemplate]
) -> DataFrame:
    if sum(len(text) for _, text in catalogue) > MAX_CATALOGUE_CHARACTERS:
        raise ValueError(
            f"the catalogue is longer than {MAX_CATALOGUE_CHARACTERS} characters"
        )
    catalogue_json = json.dumps(
        [
            {"template": i, "license": license_id, "text": text}
            for i, (license_id, text) in enumerate(catalogue)
        ]
    )
    rows = from_json(
        lit(catalogue_json),
        "array<struct<template: int, license: string, text: string>>",
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .select("template", "license", _extract_words(col("text")))
        .withColumn("shingles", transform(_shingle_positions(), _hash_shingle))
    )


def _build_shingle_windows(docs: DataFrame, catalogue_shingles: DataFrame) -> DataFrame:
    """Return the document ``key`` and sorted catalogue ``shingles`` for each window that contains any."""
    block = floor(col("place") / STRIDE)
    return (
        docs.select(document_key().alias("key"), _extract_words(sanitize_text()))
        .select("key", "words", explode(_shingle_positions()).alias("place"))
        .select("key", "place", _hash_shingle(col("place")).alias("shingle"))
        .join(broadcast(catalogue_shingles), "shingle")
        .select("key", "shingle", explode(array(block - 1, block)).alias("window"))
        .groupBy("key", "window")
        .agg(sort_array(collect_set("shingle")).alias("shingles"))
        .drop("window")
    )


def _compute_lsh_bands(
    shingle_sets: DataFrame, widths: Column, num_hashes: int
) -> DataFrame:
    """Return one row per ``band`` of the MinHash signature of ``shingles``, for each band width in ``widths``."""

    def minhash(seed: Column) -> Column:
        return array_min(transform("shingles", lambda shingle: xxhash64(seed, shingle)))

    width = col("width")
    return (
        shingle_sets.withColumn(
            "signature", transform(sequence(lit(1), lit(num_hashes)), minhash)
        )
        .withColumn("width", explode(widths))
        .withColumn("first", explode(sequence(lit(1), num_hashes - width + 1, width)))
        .select(
            *shingle_sets.columns,
            xxhash64("first", F.slice("signature", col("first"), width)).alias("band"),
        )
    )


def _compute_segment_bands(
    templates: DataFrame,
    min_containment: float,
    miss_probability: float,
    num_hashes: int,
) -> DataFrame:
    """Return the distinct (``band``, ``template``) pairs across all template segments."""
    starts = explode(sequence(lit(1), size("shingles"), lit(STRIDE)))
    segment = array_distinct(F.slice("shingles", col("start"), STRIDE))
    segments = templates.withColumn("start", starts).select(
        "template", segment.alias("shingles")
    )

    min_overlap = ceil(size("shingles") * min_containment)
    min_jaccard = min_overlap / (WINDOW + size("shingles") - min_overlap)
    valid_widths = [
        when(
            (1 - min_jaccard**width) ** (num_hashes // width) <= miss_probability, width
        )
        for width in _BAND_WIDTHS
    ]
    return (
        _compute_lsh_bands(segments, array(greatest(*valid_widths)), num_hashes)
        .select("band", "template")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Return the ``key`` and sorted ``matches`` of documents with a candidate template meeting ``min_containment``."""

    def is_maximal(match: Column) -> Column:
        def rank_key(candidate: Column) -> Column:
            return struct(size(candidate["shared"]), candidate["containment"])

        def subsumes_match(other: Column) -> Column:
            return (rank_key(other) > rank_key(match)) & (
                size(array_except(match["shared"], other["shared"])) == 0
            )

        return ~exists("matches", subsumes_match)

    template_shingles = templates.select(
        "template", "license", array_distinct("shingles").alias("wanted")
    )
    maximal_matches = transform(
        F.filter("matches", is_maximal), lambda match: match.dropFields("shared")
    )
    return (
        candidates.select("key", "shingles", explode("templates").alias("template"))
        .join(broadcast(template_shingles), "template")
        .withColumn("shared", array_intersect("wanted", "shingles"))
        .withColumn("containment", size("shared") / size("wanted"))
        .filter(col("containment") >= min_containment)
        .groupBy("key")
        .agg(
            collect_list(struct("license", "template", "containment", "shared")).alias(
                "matches"
            )
        )
        .select("key", sort_array(maximal_matches).alias("matches"))
    )
