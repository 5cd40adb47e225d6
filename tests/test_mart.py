"""Tests for the mart's initial build, refresh rules and failure handling."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import sort_array, struct, xxhash64

from termlens import enrolments
from termlens.codebooks import LOW, MEDIUM
from termlens.mart.history import activity_history
from termlens.schemas import DEPARTMENTS, FEED, LOGS
from termlens.sources.tables import read_logs
from tests.support import assert_same_rows, create_df, make_log_row, get_physical_plan

FIRST_NIGHT = datetime(2024, 3, 31, 2, 30)
NEXT_NIGHT = datetime(2024, 4, 1, 2, 30)


def test_history_forward_fills_missing_weeks_and_recomputes_category(spark):
    logs = [
        make_log_row(1, 10, 6, 5),
        make_log_row(2, 10, 8, 0),
        make_log_row(2, 10, 9, 7),
        make_log_row(2, 10, 99, 50),
    ]
    assert_same_rows(
        activity_history(create_df(spark, logs)).drop("course_id"),
        [
            (6, 1, 5, 5, 6, 1, LOW, None),
            (8, 1, 5, 5, 6, 1, MEDIUM, LOW),
            (8, 2, 0, 0, 8, None, LOW, None),
            (9, 1, 5, 5, 6, 1, LOW, MEDIUM),
            (9, 2, 7, Decimal("3.50"), 9, Decimal("0.50"), MEDIUM, LOW),
        ],
    )


def test_merged_partial_summaries_match_full_aggregation(spark, awkward_dir):
    def normalize(summaries):
        week_cols = ("logged_weeks", "active_weeks")
        return summaries.withColumns(
            {
                name: struct(f"{name}.mask", sort_array(f"{name}.strays"))
                for name in week_cols
            }
        )

    logs = read_logs(spark, awkward_dir)
    in_split = xxhash64(*logs.columns) > 0
    merged = enrolments.merge_summaries(
        enrolments.summarize(logs.filter(in_split)).union(
            enrolments.summarize(logs.filter(~in_split))
        )
    )
    assert_same_rows(normalize(merged), normalize(enrolments.summarize(logs)))


def test_summarize_scans_logs_once_and_aggregates_before_sort_or_shuffle(
    spark, term_dir
):
    plan_tree = get_physical_plan(
        enrolments.summarize(read_logs(spark, term_dir))
    ).split("\n\n")[0]
    before_first_shuffle = plan_tree.rpartition("Exchange")[2]
    assert plan_tree.count("Scan parquet") == 1
    assert (
        " HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )
