"""Tests for reports and chart datasets: hand-computed results, column pruning and predicate pushdown."""

import re

import pytest

from termlens.analysis.curriculum import find_co_teaching_pairs
from termlens.charts import boxplot
from termlens.charts import queries as charts
from termlens.reports import activity, teaching
from termlens.reports import queries as reports
from termlens.schemas import DEPARTMENTS
from tests import golden
from tests.support import (
    assert_same_rows,
    create_df,
    make_log_row,
    get_physical_plan,
    write_tables,
)

EXPECTED_RESULTS = {
    reports.department_count: [(3,)],
    reports.courses_per_department: [("Beta", 2, 1), ("Alpha", 1, 2)],
    reports.shared_course_count: [(2,)],
    reports.shared_course_departments: [(10, 2, "Alpha, Beta")],
    reports.most_shared_course_grade: [(10, 2, 22 / 7)],
    reports.students_per_grade: [(grade, 1) for grade in (2, 3, 4, 5, None)],
    reports.most_active_student: [(4, None, None)],
    reports.weekly_activity: [(1, 4.25), (2, 2.0), (3, 10.0)],
    reports.grade_leaders: [("Отличники", "Beta", 1), ("Двоечники", "Alpha", 1)],
    reports.peak_week_by_funding: [(1, "бюджет", 3, 10.0, 0.0, 0.0)],
    charts.students_per_department: [("Beta", 2, 1), ("Alpha", 3, 2)],
    charts.department_size_vs_grade: [("Alpha", 3, 3.0), ("Beta", 1, None)],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_queries_match_hand_computed_results(spark, tmp_path, query):
    input_dir = write_tables(
        tmp_path, user_logs=golden.LOGS, departments=golden.DEPARTMENTS
    )
    assert_same_rows(query(spark, input_dir), EXPECTED_RESULTS[query])


def test_null_group_can_rank_first_but_has_no_details(spark):
    logs = create_df(
        spark,
        [make_log_row(None, None, None, 9, depart=code) for code in (1, 2)]
        + [make_log_row(1, 1, 1)],
    )
    departments = create_df(spark, golden.DEPARTMENTS, DEPARTMENTS)
    assert_same_rows(activity.most_active_student(logs), [(None, 18, None)])
    assert_same_rows(activity.peak_week_by_funding(logs), [])
    assert_same_rows(
        teaching.most_shared_course_grade(logs, departments), [(None, 2, None)]
    )


def test_returns_single_null_row_when_no_course_is_shared(spark):
    logs = create_df(spark, [make_log_row(1, 1, 1)])
    departments = create_df(spark, golden.DEPARTMENTS, DEPARTMENTS)
    assert_same_rows(
        teaching.most_shared_course_grade(logs, departments), [(None, None, None)]
    )


def test_box_stats_with_one_outlier(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 100, float("nan"), float("inf"), None]
    logs = create_df(
        spark, [make_log_row(1, 1, 1, s_all_avg=value) for value in values]
    )
    box_stats = boxplot.compute_box_stats(logs).filter("metric = 's_all_avg'")
    assert_same_rows(
        box_stats, [("Бюджет", "s_all_avg", 8, 2.5, 4.5, 6.5, 1.0, 7.0, 1)]
    )


def test_co_teaching_pairs_when_department_count_exceeds_bitmask_width(spark):
    names = {code: f"D{code:03d}" for code in range(140)}
    rows = [make_log_row(code % 3, 1, 6, depart=code) for code in names]
    rows += [make_log_row(7, 2, 6, depart=code) for code in (5, 127)]
    expected = [
        (names[a], names[b], *((2, 4) if (a, b) == (5, 127) else (1, 3)))
        for a in names
        for b in names
        if a < b
    ]
    assert_same_rows(
        find_co_teaching_pairs(
            create_df(spark, rows), create_df(spark, names.items(), DEPARTMENTS)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (reports.grade_leaders, {"userid", "namer_level", "depart"}, "In(namer_level"),
        (reports.most_shared_course_grade, {"courseid", "namer_level", "depart"}, ""),
        (
            charts.weekly_activity_by_year,
            {"num_week", "s_all", "kurs"},
            "IsNotNull(kurs)",
        ),
    ],
)
def test_logs_are_scanned_once_with_column_pruning_and_pushdown(
    spark, term_dir, query, columns, pushed
):
    (scan,) = [
        node
        for node in get_physical_plan(query(spark, term_dir)).split("\n\n")
        if "user_logs.parquet" in node
    ]
    assert set(re.findall(r"(\w+):\w", scan.partition("ReadSchema:")[2])) == columns
    assert pushed in scan
