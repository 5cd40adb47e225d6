"""Check audits and statistics against hand-computed results. Malformed records are synthetic."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from termlens.analysis.curriculum import count_assessment_clashes
from termlens.analysis.statistics import (
    run_activity_mix_test,
    run_funding_activity_test,
)
from termlens.feed.summary import daily_summary
from termlens.quality.anomalies import (
    audit_portal_averages,
    repartition_histories,
    find_activity_outliers,
)
from termlens.quality.directory_checks import (
    diff_directory_versions,
    find_near_duplicate_names,
)
from termlens.schemas import CSV_LINES, DEPARTMENTS, FEED, LOGS
from tests.support import (
    assert_same_rows,
    create_df,
    make_log_row,
    get_physical_plan,
    get_shuffled_columns,
)


def test_every_enrolment_week_is_confirmed_contradicted_or_undecided(spark):
    contradicted = [(1, 6, 10, 999), (1, 7, 10, 900), (1, 8, 10, 800), (2, 11, 0, 50)]
    confirmed = [(2, 6, 4, 4), (2, 7, 2, 3), (2, 7, 2, 3)]
    undecided = [
        (2, 10, 9, 6),
        (2, None, 1, 1),
        (2, 99, 1, 1),
        (3, 6, 1, 1),
        (3, 6, 2, 1),
    ]
    rows = [
        make_log_row(userid, 10, week, events, s_all_avg=mean)
        for userid, week, events, mean in contradicted + confirmed + undecided
    ]
    assert_same_rows(
        audit_portal_averages(create_df(spark, rows)).filter("metric = 's_all_avg'"),
        [("s_all_avg", 6, 4, 4)],
    )


@pytest.mark.parametrize("size", [5_000_000, 50_000_000])
def test_audit_scales_partitions_with_input_and_avoids_map_side_aggregation(
    spark, size
):
    logs_df = spark.range(size).selectExpr(
        "id div 64 AS userid",
        "id div 16 % 4 AS courseid",
        "int(id % 16 + 6) AS num_week",
        "int(id % 5) AS s_all",
    )
    plan = get_physical_plan(audit_portal_averages(logs_df.to(LOGS)))
    assert not any("min" in columns for columns in get_shuffled_columns(plan))
    (num_partitions,) = re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
    assert size / int(num_partitions) <= 250_000


def test_hot_enrolment_key_avoids_skew_and_preserves_conflicting_row(spark):
    duplicates = [(1, 6, 4, 4), (1, 7, 2, 9), (1, 8, 3, 3), (1, None, 1, 1)] * 1000
    rare_rows = [(1, 6, None, float("nan")), (1, 8, 5, 3)]
    other_rows = [(userid, 6, 1, 1) for userid in range(2, 1002)]
    logs_df = create_df(
        spark,
        [
            make_log_row(userid, 10, week, events, s_all_avg=mean)
            for userid, week, events, mean in duplicates + rare_rows + other_rows
        ],
    )
    partition_sizes_df = (
        repartition_histories(logs_df, rows_per_task=200)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 300
    audit_df = audit_portal_averages(logs_df, rows_per_task=200)
    assert_same_rows(
        audit_df.filter("metric = 's_all_avg'"), [("s_all_avg", 1002, 1, 2)]
    )
    assert_same_rows(audit_df, audit_portal_averages(logs_df))


def test_flags_only_students_beyond_tukey_outer_fence_as_outliers(spark):
    logs_df = create_df(
        spark,
        [
            make_log_row(userid, 10, 6, events)
            for userid, events in enumerate([1, 2, 3, 4, 5, 6, 20, 99])
        ],
    )
    assert_same_rows(
        find_activity_outliers(logs_df), [(7, 99, 99.0, 13 + 3 * (13 - 2.5))]
    )


def test_directory_diff_reports_added_dropped_and_renamed_departments(spark):
    old_rows = [(1, "A"), (2, "B"), (3, "C")]
    new_rows = [(1, "A"), (1, "A"), (2, "B2"), (4, "D")]
    logs_df = create_df(spark, [make_log_row(1, 10, week, depart=2) for week in (6, 7)])
    changes_df = diff_directory_versions(
        logs_df,
        create_df(spark, old_rows, DEPARTMENTS),
        create_df(spark, new_rows, DEPARTMENTS),
    )
    assert_same_rows(
        changes_df,
        [
            (2, "renamed", "B", "B2", 2),
            (3, "dropped", "C", None, 0),
            (4, "added", None, "D", 0),
        ],
    )


def test_detects_near_duplicate_names_with_homoglyphs_and_whitespace(spark):
    cyrillic, latin = "САМ", "cam "
    departments_df = create_df(
        spark, [(1, cyrillic), (2, latin), (3, "СОМ")], DEPARTMENTS
    )
    duplicates_df = find_near_duplicate_names(
        create_df(spark, [make_log_row(1, 10, 6, depart=1)]), departments_df
    )
    assert_same_rows(
        duplicates_df, [(cyrillic, 1, cyrillic, 2), (latin, 0, cyrillic, 2)]
    )


def test_assessment_clash_requires_two_courses_on_same_day(spark):
    rows = [
        make_log_row(1, 10, 6),
        make_log_row(1, 20, 6),
        make_log_row(2, 10, 6),
        make_log_row(2, 10, 7),
    ]
    rows.append(make_log_row(2, 20, 6, date_vatt=None))
    assert_same_rows(
        count_assessment_clashes(create_df(spark, rows)), [(date(2024, 6, 14), 2, 1, 2)]
    )


def test_daily_summary_counts_messages_by_merge_outcome(spark):
    messages = [(1, 1, 6), (1, 1, 6), (2, 1, 7), (3, 2, 6), (4, None, 6)]
    feed_rows = [
        {
            "message_id": message_id,
            "sent_at": datetime(2024, 7, 1),
            **make_log_row(userid, 10, week),
        }
        for message_id, userid, week in messages
    ]
    summary_df = daily_summary(
        create_df(spark, [make_log_row(1, 10, 6)] * 2),
        create_df(spark, feed_rows, FEED),
    )
    assert_same_rows(summary_df, [(date(2024, 7, 1), 4, 1, 1, 1, 2)])


def test_t_statistic_is_null_for_zero_variance_groups(spark):
    students = [
        make_log_row(n, 10, 6, name_osno=1 + n % 2, s_all_avg=(0.1, 0.7)[n % 2])
        for n in range(12)
    ]
    rows = [
        row for repeats, row in enumerate(students, start=1) for _ in range(repeats)
    ]
    actual_df = run_funding_activity_test(create_df(spark, rows).coalesce(1)).filter(
        "metric = 's_all_avg'"
    )
    assert_same_rows(actual_df, [("s_all_avg", 6, 6, 0.1, 0.7, None, None)])


def test_kruskal_wallis_with_a_tie(spark):
    level_views = [(1, 0), (1, 1), (2, 1), (2, 4)]
    rows = [
        make_log_row(
            n, 10, 6, leveled=level, s_course_viewed=views, s_q_attempt_viewed=4 - views
        )
        for n, (level, views) in enumerate(level_views)
    ]
    assert_same_rows(
        run_activity_mix_test(create_df(spark, [*rows, make_log_row(9, 10, 6)]))
        .filter("metric = 's_course_viewed'")
        .drop("metric"),
        [
            ("level", 1, 2, 0.125, 1.75, 1.5),
            ("level", 2, 2, 0.625, 3.25, 1.5),
            ("grade", 4, 4, 0.375, 2.5, None),
        ],
    )
