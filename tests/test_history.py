"""Tests for the weekly history: shuffle behaviour and handling of duplicates, nulls and skewed keys."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from termlens.mart import history
from termlens.mart.duckdb_sql import ACTIVITY_HISTORY_SQL
from termlens.sources.tables import read_logs
from tests.support import (
    assert_matches_sql,
    make_log_row,
    get_shuffled_columns,
    write_tables,
)


def generate_logs_with_repeated_weeks(students, num_rows):
    rng = Random(num_rows)
    weeks = [None, 0, 1, 2, 7, 8, 20, 53, 54]
    counts = [-3, 0, 0, 1, 4, 4, 9, 2**31 - 1]
    logs = [
        make_log_row(rng.choice(students), 10, rng.choice(weeks), rng.choice(counts))
        for _ in range(num_rows)
    ]
    return [
        *logs,
        *[
            make_log_row(student, 10, rng.choice(weeks[2:-1]), None)
            for student in students[::3]
        ],
    ]


LOG_CASES = {
    "empty": [],
    "no calendar row": [
        make_log_row(None, 10, 6),
        make_log_row(1, None, 6),
        make_log_row(1, 10, None),
        make_log_row(1, 10, 54),
    ],
    "one enrolment": [make_log_row(1, 10, 6, None), make_log_row(1, 10, 53, 2)],
    "repeated": generate_logs_with_repeated_weeks([*range(30), None], 150),
    "crowded": [
        *generate_logs_with_repeated_weeks(range(30), 150),
        *generate_logs_with_repeated_weeks([40, 41], 900),
    ],
}


@pytest.mark.parametrize("logs", LOG_CASES.values(), ids=LOG_CASES)
def test_history_matches_sql_on_edge_cases(spark, tmp_path, logs):
    input_dir = write_tables(tmp_path, user_logs=logs)
    assert_matches_sql(
        history.activity_history(read_logs(spark, input_dir)),
        ACTIVITY_HISTORY_SQL,
        input_dir,
    )


def test_publish_shuffles_logs_once_without_shuffling_snapshots(
    spark, warehouse, tmp_path, computed
):
    history.publish_activity_history(
        warehouse,
        read_logs(spark, write_tables(tmp_path, user_logs=LOG_CASES["repeated"])),
    )
    shuffles = [columns for plan in computed for columns in get_shuffled_columns(plan)]
    assert shuffles == [{"student_id", "course_id", "num_week", "s_all"}]


def test_hot_keys_are_preaggregated_before_partitioning_by_enrolment(spark):
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id % 5 = 0, 0, id) AS student_id",
        "10L AS course_id",
        "int(id % 53 + 1) AS num_week",
        "int(id) AS s_all",
    )
    _, hot_keys = history._find_weeks_and_hot_keys(skewed_df)
    partitioned_df = history._partition_by_enrolment(skewed_df, hot_keys)
    assert partitioned_df.agg(
        count_if(col("student_id") == 0), F.sum("events")
    ).first() == (53, sum(range(20_000)))
