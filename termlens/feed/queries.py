"""Feed merge queries for a directory of portal tables. Merges run on a scratch copy of the log."""

from pyspark.sql import DataFrame, SparkSession

from termlens.feed import summary
from termlens.sources.tables import read_feed, read_logs
from termlens.sources.warehouse import Warehouse


def feed_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per day that are redelivered, have a null key, update an existing week or add a new one."""
    return summary.daily_summary(read_logs(spark, data_dir), read_feed(spark, data_dir))
