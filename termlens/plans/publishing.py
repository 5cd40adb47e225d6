"""Publish the reports and chart datasets as tables.

A file-backed DataFrame lists its files once, at creation, so all tables published together reflect the same snapshot
of the log. Most are computed from a few shared pre-aggregates. A rerun overwrites the tables.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from termlens import codebooks
from termlens.charts import boxplot, funnels, headcounts, trends
from termlens.operators.tallies import compute_partial_aggregates
from termlens.reports import activity, teaching
from termlens.session import run_concurrently
from termlens.sources.scratch import checkpointed
from termlens.sources.warehouse import Warehouse


def _checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *[partial(checkpointed, df) for df in dfs]
    )


def publish_reports(
    warehouse: Warehouse, logs: DataFrame, departments: DataFrame
) -> DataFrame:
    """Publish every report and return one row of headline metrics, read from the published tables."""
    courses, students, weeks = _checkpoint_concurrently(
        compute_partial_aggregates(logs, ["courseid", "depart"], ["namer_level"]),
        compute_partial_aggregates(
            logs, ["userid", "depart", "namer_level"], ["s_all", "namer_level"]
        ),
        compute_partial_aggregates(
            logs, ["num_week", "name_osno"], list(activity.PEAK_WEEK_MEANS)
        ),
    )
    reports = {
        "department_count": teaching.department_count(courses),
        "course_count": teaching.course_count(courses),
        "courses_per_department": teaching.courses_per_department(courses, departments),
        "shared_course_count": teaching.shared_course_count(courses),
        "shared_course_departments": teaching.shared_course_departments(
            courses, departments
        ),
        "most_shared_course_grade": teaching.most_shared_course_grade(
            courses, departments
        ),
        "grade_leaders": teaching.grade_leaders(students, departments),
        "students_per_grade": activity.students_per_grade(students),
        "most_active_student": activity.most_active_student(students),
        "weekly_activity": activity.weekly_activity(weeks),
        "peak_week_by_funding": activity.peak_week_by_funding(weeks),
    }
    return _select_headline_metrics(warehouse.publish_all(reports))


def _select_headline_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    def get_top_department(grade: int) -> Column:
        return (
            reports["grade_leaders"]
            .filter(col("category") == codebooks.GRADES[grade])
            .select("name")
            .scalar()
        )

    busiest_department = (
        reports["courses_per_department"].filter(col("place") == 1).select("name")
    )
    return reports["department_count"].select(
        "departments",
        reports["course_count"].scalar().alias("courses"),
        reports["shared_course_count"].scalar().alias("shared_courses"),
        reports["most_active_student"]
        .select("userid")
        .scalar()
        .alias("most_active_userid"),
        activity.peak_week(reports["weekly_activity"]).scalar().alias("peak_week"),
        busiest_department.scalar().alias("busiest_department"),
        get_top_department(codebooks.EXCELLENT).alias("excellent_department"),
        get_top_department(codebooks.FAILING).alias("failing_department"),
    )


def publish_chart_datasets(
    warehouse: Warehouse, logs: DataFrame, departments: DataFrame
) -> DataFrame:
    """Publish every chart dataset and return the row count of each published table."""
    group_cols = ["num_sem", "num_week", "kurs", "namer_level", "leveled"]
    students, activity_aggregates = _checkpoint_concurrently(
        logs.select("userid", "num_sem", "depart").distinct(),
        compute_partial_aggregates(
            logs, group_cols, ["s_all", *codebooks.FUNNEL_STAGES]
        ),
    )
    datasets = {
        "students_per_semester": headcounts.students_per_semester(students),
        "students_per_department": headcounts.students_per_department(
            students, departments
        ),
        "stacked_weekly_activity": trends.stacked_weekly_activity(activity_aggregates),
        "weekly_activity_by_year": trends.weekly_activity_by_year(activity_aggregates),
        "weekly_activity_by_grade": trends.weekly_activity_by_grade(
            activity_aggregates
        ),
        "funnel_by_level": funnels.funnel_by_level(activity_aggregates),
        "funnel_by_grade": funnels.funnel_by_grade(activity_aggregates),
        "department_size_vs_grade": headcounts.department_size_vs_grade(
            logs, departments
        ),
        "activity_box_stats": boxplot.compute_box_stats(logs),
    }
    row_counts = [
        table.agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name, table in warehouse.publish_all(datasets).items()
    ]
    return reduce(DataFrame.unionByName, row_counts)
