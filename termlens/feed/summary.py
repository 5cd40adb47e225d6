"""Summary of the changes that the feed would make to the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from termlens.feed.merging import logged_weeks
from termlens.functions.numeric import sum_or_zero
from termlens.operators.keys import any_null
from termlens.schemas import WEEK_KEY


def daily_summary(logs: DataFrame, feed: DataFrame) -> DataFrame:
    """Count messages per day by category: null key, update to an existing week, or new week.

    The mart adds an updated week's values to the existing ones, so ``restating`` shows how far its totals drift
    from a merged log.
    """
    existing_weeks = logged_weeks(logs, feed).withColumn("is_logged", lit(True))
    categories = {
        "keyless": any_null(WEEK_KEY),
        "restating": isnotnull("is_logged"),
        "new": isnull("is_logged") & ~any_null(WEEK_KEY),
    }
    return (
        feed.groupBy(col("sent_at").cast("date").alias("day"), *WEEK_KEY)
        .agg(count_distinct("message_id").alias("sent"), count("*").alias("delivered"))
        .join(existing_weeks, list(WEEK_KEY), "left")
        .groupBy("day")
        .agg(
            F.sum("sent").alias("messages"),
            F.sum(col("delivered") - col("sent")).alias("redeliveries"),
            *[
                sum_or_zero(when(condition, col("sent"))).alias(name)
                for name, condition in categories.items()
            ],
        )
    )
