"""Consistency checks between the department directory and the log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    desc,
    equal_null,
    first,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

from termlens import directory
from termlens.functions.numeric import sum_or_zero

# Uppercase Latin letters and their Cyrillic homoglyphs.
_LATIN = "ABCEHKMOPTXY"
_CYRILLIC = "АВСЕНКМОРТХУ"


def audit_department_codes(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return usage counts and a status (unlisted, repeated, unused or ok) for each department code in either table."""
    usage = (
        logs.filter(isnotnull("depart"))
        .groupBy("depart")
        .agg(
            count("*").alias("log_rows"),
            count_distinct("userid").alias("students"),
            count_distinct("courseid").alias("courses"),
        )
    )
    status = (
        when(col("directory_rows") == 0, "unlisted")
        .when(col("directory_rows") > 1, "repeated")
        .when(col("log_rows") == 0, "unused")
        .otherwise("ok")
    )
    return (
        directory.count_rows_per_code(departments)
        .join(usage, "depart", "full")
        .fillna({"directory_rows": 0, "log_rows": 0, "students": 0, "courses": 0})
        .withColumnRenamed("depart", "department_id")
        .withColumn("status", status)
    )


def diff_directory_versions(
    logs: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Return the codes added, dropped or renamed between two directory versions, with their log row counts."""
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "dropped").otherwise("renamed")
    )
    return (
        directory.collect_names(old)
        .withColumnRenamed("names", "old")
        .join(
            directory.collect_names(new).withColumnRenamed("names", "new"),
            "depart",
            "full",
        )
        .filter(~equal_null("old", "new"))
        .join(logs.groupBy("depart").count(), "depart", "left")
        .select(
            col("depart").alias("department_id"),
            change_type.alias("change"),
            array_join("old", ", ").alias("old_names"),
            array_join("new", ", ").alias("new_names"),
            coalesce("count", lit(0)).alias("log_rows"),
        )
    )


def find_near_duplicate_names(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Find department names that differ only in case, whitespace, Unicode form or Latin homoglyphs.

    Reports treat these as separate departments. ``usual_name`` is the variant with the most log rows.
    """
    cleaned_name = trim(regexp_replace("name", r"[\h\v]+", " "))
    name_window = Window.partitionBy(
        collate(translate(upper(cleaned_name), _LATIN, _CYRILLIC), "UNICODE")
    )
    return (
        directory.get_all_names(departments)
        .filter(isnotnull("name"))
        .join(logs.groupBy("depart").count(), "depart", "left")
        .groupBy("name")
        .agg(sum_or_zero("count").alias("log_rows"))
        .withColumn(
            "usual_name",
            first("name").over(name_window.orderBy(desc("log_rows"), "name")),
        )
        .withColumn("spellings", count("*").over(name_window))
        .filter(col("spellings") > 1)
    )
