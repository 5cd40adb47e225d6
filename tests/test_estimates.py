"""Check that estimates stay within their error bounds and samples have the exact requested size."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from termlens.charts.duckdb_sql import PLOTTED_VALUES_SQL
from termlens.duckdb_sql import ENROLMENTS_SQL
from termlens.estimates import queries, sampling, sketches
from termlens.schemas import DEPARTMENTS
from termlens.sources.tables import read_logs
from tests.support import assert_same_rows, fetch_duckdb_rows, create_df


def assert_close_counts(estimates_df, exact_rows):
    estimated_counts = {key: counts for key, *counts in estimates_df.collect()}
    assert estimated_counts.keys() == {key for key, *_ in exact_rows}
    for key, *counts in exact_rows:
        assert estimated_counts[key] == pytest.approx(counts, rel=0.05, abs=2)


def assert_near_quantile(estimate, values, p):
    assert min(values) <= estimate <= max(values)
    assert sum(value < estimate for value in values) <= (p + 0.01) * len(values) + 1
    assert sum(value <= estimate for value in values) >= (p - 0.01) * len(values) - 1


def test_students_per_department(spark, data_dir):
    exact_sql = """
        SELECT name, count(DISTINCT userid), count(DISTINCT courseid)
        FROM user_logs JOIN departments ON depart = id WHERE name IS NOT NULL GROUP BY name
    """
    assert_close_counts(
        queries.approx_students_per_department(spark, data_dir),
        fetch_duckdb_rows(exact_sql, data_dir),
    )


def test_weekly_reach(spark, data_dir):
    active_rows = fetch_duckdb_rows(
        "SELECT DISTINCT num_week, userid FROM user_logs WHERE s_all > 0 AND num_week BETWEEN 1 AND 53 "
        "AND userid IS NOT NULL",
        data_dir,
    )
    exact_rows = [
        (
            week,
            *[
                len(
                    {
                        userid
                        for active_week, userid in active_rows
                        if week - window < active_week <= week
                    }
                )
                for window in (1, 4, 53)
            ],
        )
        for week in {week for week, _ in active_rows}
    ]
    assert_close_counts(queries.approx_weekly_reach(spark, data_dir), exact_rows)


def test_weekly_quartiles(spark, data_dir):
    groups_sql = f"SELECT num_week, funding, metric, list(value) FROM ({PLOTTED_VALUES_SQL}) GROUP BY ALL"
    values_by_group = {
        row[:3]: row[3]
        for row in fetch_duckdb_rows(groups_sql, data_dir)
        if row[0] is not None
    }
    rows = queries.approx_activity_quartiles(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(group)) for key, group in values_by_group.items()
    )
    for row in rows:
        assert row.q1 <= row.median <= row.q3
        for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_quantile(estimate, values_by_group[row[:3]], p)


def test_activity_category_matches_quartile_thresholds(spark, data_dir):
    totals = fetch_duckdb_rows(
        f"SELECT userid, courseid, s_all FROM ({ENROLMENTS_SQL}) WHERE s_all IS NOT NULL",
        data_dir,
    )
    rows = queries.approx_activity_category(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], totals)
    thresholds = {(row.low_cut, row.high_cut) for row in rows}
    assert len(thresholds) <= 1
    for low, high in thresholds:
        assert_near_quantile(low, [total for *_, total in totals], 0.25)
        assert_near_quantile(high, [total for *_, total in totals], 0.75)
        for row in rows:
            category_index = (row.total_events > low) + (row.total_events > high)
            assert (
                row.activity_category
                == ("низкая", "средняя", "высокая")[category_index]
            )


def assert_heavy_hitters(estimates_df, exact_counts):
    estimated_counts = dict(estimates_df.collect())
    total = sum(exact_counts.values())
    assert {
        course for course, count in exact_counts.items() if count >= 0.01 * total
    } <= estimated_counts.keys()
    for course, count in estimated_counts.items():
        assert exact_counts[course] >= 0.005 * total and abs(
            count - exact_counts[course]
        ) <= math.ceil(0.0025 * total)


def test_busiest_courses(spark, data_dir):
    exact_rows = fetch_duckdb_rows(
        "SELECT courseid, count(*) FROM user_logs WHERE courseid IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    assert_heavy_hitters(
        queries.approx_busiest_courses(spark, data_dir), dict(exact_rows)
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    course_col = (
        when(id_col % 100 == 0, -1)
        .when(id_col % 250 == 1, -2)
        .when(id_col % 3 == 0, -3)
        .otherwise(id_col)
    )
    logs_df = spark.range(300_000).select(
        id_col.alias("userid"), course_col.alias("courseid"), lit(1).alias("depart")
    )
    exact_counts = Counter(
        -1 if n % 100 == 0 else -2 if n % 250 == 1 else -3 if n % 3 == 0 else n
        for n in range(300_000)
    )
    assert_heavy_hitters(sketches.estimate_busiest_courses(logs_df), exact_counts)
    estimates_df = sketches.students_per_department(
        logs_df, create_df(spark, [(1, "Alpha")], DEPARTMENTS)
    )
    assert_close_counts(estimates_df, [("Alpha", 300_000, len(exact_counts))])


def test_stratified_sample_has_exact_sizes_in_any_row_order(spark, data_dir):
    columns = (
        "userid, courseid, final_grade, count(*) OVER (PARTITION BY final_grade), s_all"
    )
    population = fetch_duckdb_rows(
        f"SELECT {columns} FROM ({ENROLMENTS_SQL})", data_dir
    )
    sample = [
        tuple(row)
        for row in queries.sample_enrolments_by_grade(spark, data_dir).collect()
    ]
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[2] for row in sample) == {
        row[2]: math.ceil(row[3] / 10) for row in population
    }

    shuffled_df = read_logs(spark, data_dir).repartition(5)
    assert_same_rows(
        sampling.stratified_sample_by_grade(shuffled_df, one_in=10, seed=0), sample
    )
    assert not sample or set(
        map(
            tuple,
            sampling.stratified_sample_by_grade(shuffled_df, 10, seed=1).collect(),
        )
    ) != set(sample)
