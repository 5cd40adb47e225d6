"""Analytical queries on mart metrics, computed directly from the logs so that they are never stale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, equal_null

from termlens import codebooks, directory
from termlens.enrolments import summarize, valid_grade
from termlens.mart.contents import BASE_FIELDS, enrolment_fields, with_activity_category
from termlens.operators.reshape import explode_records
from termlens.schemas import ENROLMENT_KEY, MART_KEY


def department_scorecard(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate size, grade and activity metrics by department, using each enrolment's latest department code."""
    metrics = {
        "enrolments": count("*"),
        "students": count_distinct("userid"),
        "courses": count_distinct("courseid"),
        "avg_grade": avg(valid_grade()),
        "fail_share": avg((valid_grade() == codebooks.FAILING).cast("int")),
        "avg_events": avg("s_all"),
        "never_active": count_if(~col("ever_active")),
    }
    return (
        summarize(logs)
        .groupBy(col("latest.depart").alias("depart"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(directory.get_min_names(departments), "depart", "left")
        .select(
            col("depart").alias("department_id"),
            col("name").alias("department_name"),
            *metrics
        )
    )


def grade_by_activity_category(logs: DataFrame) -> DataFrame:
    """Count enrolments by activity category and final grade, with each count's share of its category."""
    enrolments = enrolment_fields(summarize(logs)).select(
        *MART_KEY, "total_events", "final_grade"
    )
    category_total = F.sum("enrolments").over(Window.partitionBy("activity_category"))
    return (
        with_activity_category(enrolments)
        .groupBy("activity_category", "final_grade")
        .agg(count("*").alias("enrolments"))
        .withColumn("share", col("enrolments") / category_total)
    )


def find_stale_base_fields(logs: DataFrame, feed: DataFrame) -> DataFrame:
    """Find base fields of a mart built from ``logs`` that have newer feed values a refresh would not apply."""

    def get_latest_records(df: DataFrame, name: str) -> DataFrame:
        return summarize(df).select(*ENROLMENT_KEY, "latest").toDF(*MART_KEY, name)

    fields = explode_records(
        {
            "field": name,
            "stored_value": col("stored")[source].cast("bigint"),
            "current_value": col("sent")[source].cast("bigint"),
        }
        for name, source in BASE_FIELDS.items()
    )
    return (
        get_latest_records(logs, "stored")
        .join(get_latest_records(feed, "sent"), list(MART_KEY))
        .filter(col("sent") > col("stored"))
        .select(*MART_KEY, fields)
        .filter(~equal_null("stored_value", "current_value"))
    )
