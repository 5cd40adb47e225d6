"""Exact-size stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from termlens.enrolments import final_grade, summarize
from termlens.operators.ranking import with_running_totals
from termlens.schemas import ENROLMENT_KEY


def stratified_sample_by_grade(logs: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample exactly one in ``one_in`` of each grade's enrolments, rounding the sample size up.

    Enrolments with the lowest hash of seed and key are selected, so the result is independent of row order and
    partitioning. ``sampleBy`` would only match the target size on average.
    """
    hashed_enrolments = summarize(logs).select(
        *ENROLMENT_KEY,
        final_grade().alias("grade"),
        col("s_all").alias("total_events"),
        xxhash64(lit(seed), *ENROLMENT_KEY).alias("lot"),
        lit(1).alias("lots"),
    )
    return (
        with_running_totals(
            hashed_enrolments, ["grade"], ["lot", *ENROLMENT_KEY], ["lots"]
        )
        .filter(col("lots_before") * one_in < col("lots_total"))
        .select(
            *ENROLMENT_KEY,
            "grade",
            col("lots_total").alias("stratum_size"),
            "total_events",
        )
    )
