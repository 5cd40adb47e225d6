"""Reports on courses and grades by teaching department."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    flatten,
    isnotnull,
    row_number,
    size,
    sort_array,
    when,
)

from termlens import codebooks, directory
from termlens.functions.labels import decode_with_fallback
from termlens.operators.keys import deduplicate_by_key
from termlens.operators.tallies import mean, compute_partial_aggregates


def department_count(logs: DataFrame) -> DataFrame:
    """Count distinct department codes in the log, including those missing from the department directory."""
    return logs.agg(count_distinct("depart").alias("departments"))


def course_count(logs: DataFrame) -> DataFrame:
    """Count distinct courses in the log."""
    return logs.agg(count_distinct("courseid").alias("courses"))


def courses_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each department name with its course count and its rank (``place``) by descending count."""
    # The unpartitioned window gets at most one row per name in the directory, regardless of log size.
    rank_window = Window.orderBy(desc("courses"), asc_nulls_last("name"))
    return (
        logs.select("depart", "courseid")
        .distinct()
        .join(directory.get_all_names(departments), "depart")
        .groupBy("name")
        .agg(count_distinct("courseid").alias("courses"))
        .withColumn("place", row_number().over(rank_window))
    )


def shared_course_count(logs: DataFrame) -> DataFrame:
    """Count the courses logged under more than one department code."""
    courses = logs.groupBy("courseid").agg(
        (F.min("depart") < F.max("depart")).alias("shared")
    )
    return courses.agg(count_if("shared").alias("shared_courses"))


def shared_course_departments(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the courses taught under multiple department names, with those names sorted."""
    enriched = (
        logs.select("courseid", "depart")
        .distinct()
        .join(directory.collect_names(departments), "depart")
    )
    return _find_shared_courses(enriched).select(
        "courseid", "dep_count", array_join("names", ", ").alias("departments")
    )


def most_shared_course_grade(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the course with the most department names and the mean grade of its log rows.

    The result is a single row of nulls if no course is shared.
    """
    partial_aggregates = compute_partial_aggregates(
        logs, ["courseid", "depart"], ["namer_level"]
    )
    enriched = partial_aggregates.join(
        directory.collect_names(departments), "depart", "left"
    )
    avg_grade = when(isnotnull("courseid"), mean(enriched, "namer_level"))
    top_course = (
        _find_shared_courses(enriched, avg_grade.alias("avg_grade"))
        .orderBy(desc("dep_count"), asc_nulls_last("courseid"))
        .limit(1)
    )
    return top_course.agg(
        *[F.max(name).alias(name) for name in ("courseid", "dep_count", "avg_grade")]
    )


def _find_shared_courses(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the courses with multiple distinct ``names``. The directory's size bounds the collected arrays."""
    names = sort_array(array_distinct(flatten(collect_set("names"))))
    return (
        df.groupBy("courseid")
        .agg(names.alias("names"), *agg_exprs)
        .withColumn("dep_count", size("names").cast("bigint"))
        .filter(col("dep_count") > 1)
    )


def grade_leaders(
    logs: DataFrame,
    departments: DataFrame,
    grades: Sequence[int] = (codebooks.EXCELLENT, codebooks.FAILING),
) -> DataFrame:
    """For each of ``grades``, return the department name with the most distinct students who received it."""
    student_counts = (
        logs.filter(col("namer_level").isin(*grades))
        .join(directory.get_all_names(departments), "depart")
        .groupBy("namer_level", "name")
        .agg(count_distinct("userid").alias("students"))
    )
    leaders = deduplicate_by_key(
        student_counts, ["namer_level"], [desc("students"), asc_nulls_last("name")]
    )
    category = decode_with_fallback(col("namer_level"), codebooks.GRADES)
    return leaders.select(category.alias("category"), "name", "students")
