"""Box plot data for three activity averages, comparing state-funded and fee-paying students."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, posexplode, when

from termlens import codebooks
from termlens.functions.labels import decode
from termlens.functions.numeric import finite_or_null
from termlens.operators.quantiles import exact_quantiles
from termlens.schemas import WEEK_KEY
from termlens.sources.scratch import checkpointed

METRICS = ("s_all_avg", "s_course_viewed_avg", "s_q_attempt_viewed_avg")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Numeric grouping keys for each box. Labels are added to the results rather than to every input row.
BOX_KEYS = ["name_osno", "metric_no"]

# Outlier fences lie this many IQRs beyond Q1 and Q3. The tolerance prevents false outliers from rounding error.
_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def _funding_label() -> Column:
    return decode(col("name_osno"), codebooks.capitalized(codebooks.FUNDING)).alias(
        "funding"
    )


def box_labels() -> list[Column]:
    """Return the ``funding`` and ``metric`` label columns, decoded from `BOX_KEYS`."""
    return [
        _funding_label(),
        decode(col("metric_no"), dict(enumerate(METRICS))).alias("metric"),
    ]


def melt_metrics(logs: DataFrame) -> DataFrame:
    """Unpivot each log row into three ``metric`` and ``value`` rows, keeping missing values."""
    return logs.unpivot([*WEEK_KEY, _funding_label()], list(METRICS), "metric", "value")


def get_plotted_values(logs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each finite metric ``value`` that has a valid funding code, with `BOX_KEYS` and ``extra_cols``."""
    return (
        logs.filter(col("name_osno").isin(*codebooks.FUNDING))
        .select(
            *extra_cols,
            "name_osno",
            posexplode(array(*METRICS)).alias("metric_no", "value")
        )
        .filter(finite_or_null(col("value")).isNotNull())
    )


def compute_box_stats(logs: DataFrame, method: str = "hazen") -> DataFrame:
    """Compute each box's exact quartiles, whiskers and outlier count in a single scan of the logs."""
    counts = _value_counts(logs)
    inlier = when(~_is_outlier(), col("value"))
    measures = {
        "whisker_low": F.min(inlier),
        "whisker_high": F.max(inlier),
        "outliers": F.sum(when(_is_outlier(), col("count")).otherwise(0)),
    }
    return (
        counts.join(_compute_quartiles(counts, method), BOX_KEYS)
        .groupBy(*BOX_KEYS, "n", *QUARTILES)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(*box_labels(), "n", *QUARTILES, *measures)
    )


def find_box_outliers(logs: DataFrame, method: str = "hazen") -> DataFrame:
    """Return the values beyond the whiskers, with their student, course and week."""
    return (
        get_plotted_values(logs, *WEEK_KEY)
        .join(_compute_quartiles(_value_counts(logs), method), BOX_KEYS)
        .filter(_is_outlier())
        .select(*box_labels(), *WEEK_KEY, "value")
    )


def _value_counts(logs: DataFrame) -> DataFrame:
    return checkpointed(get_plotted_values(logs).groupBy(*BOX_KEYS, "value").count())


def _compute_quartiles(counts: DataFrame, method: str) -> DataFrame:
    # Safe to broadcast: at most six rows (two funding codes by three metrics).
    return broadcast(exact_quantiles(counts, BOX_KEYS, QUARTILES, method))


def _is_outlier() -> Column:
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = _IQR_MULTIPLIER * (q3 - q1)
    return (value < q1 - fence_offset - _FENCE_TOLERANCE) | (
        value > q3 + fence_offset + _FENCE_TOLERANCE
    )
