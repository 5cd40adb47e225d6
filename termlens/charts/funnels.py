"""Funnel chart datasets comparing course views, quiz views and submissions.

The stages are independent means rather than sequential conversions, so a later stage can exceed an earlier one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from termlens import codebooks
from termlens.functions.labels import decode
from termlens.operators.reshape import explode_records
from termlens.operators.tallies import mean


def funnel_by_level(logs: DataFrame) -> DataFrame:
    """Compute the funnel stages for each known education level."""
    return _build_funnel(
        logs, "leveled", codebooks.capitalized(codebooks.LEVELS), "level"
    ).drop("first_stage")


def funnel_by_grade(logs: DataFrame) -> DataFrame:
    """Compute the funnel stages for each grade from 2 to 5, with percentages relative to the first stage."""
    return (
        _build_funnel(logs, "namer_level", codebooks.GRADES, "grade_name")
        .withColumn("pct_initial", try_divide(100 * col("value"), col("first_stage")))
        .drop("first_stage")
    )


def _build_funnel(
    logs: DataFrame, code_col: str, codebook: Mapping[int, str], label_col: str
) -> DataFrame:
    counters = list(codebooks.FUNNEL_STAGES)
    stages = explode_records(
        {
            "stage_no": stage_no,
            "stage": codebooks.FUNNEL_STAGES[counter],
            "value": col(counter),
        }
        for stage_no, counter in enumerate(counters, start=1)
    )
    return (
        logs.filter(col(code_col).isin(*codebook))
        .groupBy(code_col)
        .agg(*[mean(logs, counter).alias(counter) for counter in counters])
        .select(
            decode(col(code_col), codebook).alias(label_col),
            stages,
            col(counters[0]).alias("first_stage"),
        )
    )
