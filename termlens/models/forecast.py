"""Forecast each enrolment's event count for the next week with a pooled autoregressive model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    isnotnull,
    lead,
    least,
    lit,
    log1p,
    when,
)

from termlens.enrolments import filter_calendar_rows
from termlens.functions.numeric import clamp_non_negative
from termlens.models.least_squares import fit_linear
from termlens.schemas import ENROLMENT_KEY
from termlens.sources.scratch import checkpointed

# Natural log of the largest bigint. No count can be higher, and the cap keeps forecasts from overflowing.
_MAX_LOG_EVENTS = 43.6


def forecast_week(logs: DataFrame, target_week: int) -> DataFrame:
    """Return forecast and actual events in ``target_week`` for every enrolment logged in the previous week.

    The model predicts the week-over-week change in ln(1 + events) and is trained on all earlier pairs of
    consecutive weeks. Features use no future data. Without training data, it repeats the previous week's count.
    """
    week, level = col("num_week"), col("level")
    window = Window.partitionBy(*ENROLMENT_KEY).orderBy(week)
    is_active = (level > 0).cast("double")
    features = {
        "is_active": is_active,
        "recent_level": avg(level).over(window.rangeBetween(-2, 0)),
        "usual_level": avg(level).over(window),
        "active_share": avg(is_active).over(window),
    }
    next_events = when(
        lead(week).over(window) == week + 1, lead("last_events").over(window)
    )
    weekly = checkpointed(
        filter_calendar_rows(logs)
        .filter(week <= target_week)
        .groupBy(*ENROLMENT_KEY, "num_week")
        .agg(clamp_non_negative(F.sum("s_all")).alias("last_events"))
        .withColumn("level", log1p("last_events"))
        .withColumns({**features, "actual_events": next_events})
    )
    training = weekly.filter((week < target_week - 1) & isnotnull("actual_events"))
    delta = fit_linear(
        training, ["level", *features], log1p("actual_events") - level
    ).predict()
    forecast = expm1(least(clamp_non_negative(level + delta), lit(_MAX_LOG_EVENTS)))
    previous_week = weekly.filter(week == target_week - 1)
    return previous_week.select(
        *ENROLMENT_KEY, "last_events", "actual_events", forecast.alias("forecast")
    )
