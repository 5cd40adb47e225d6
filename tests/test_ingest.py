"""Tests for loading and validating data from files and staging tables. Malformed lines are synthetic test data."""

import gzip

import pytest

from termlens import schemas
from termlens.ingest.repair import TypeRepair
from termlens.schemas import CSV_LINES, DEPARTMENTS
from tests.support import create_df


def test_dry_run_reports_whether_type_repair_would_fail(spark):
    valid_row = {"s_all_avg": "1,5", "date_vatt": "1.6.2024", "name_vatt": "x" * 300}
    repair = TypeRepair(create_df(spark, [valid_row], schemas.LOOSE_LOGS))
    assert not repair.would_fail()
    assert (
        sum(
            source_type != target_type
            for _, source_type, target_type in repair.column_types()
        )
        == 10
    )
    assert TypeRepair(
        create_df(spark, [valid_row, {"leveled": ""}], schemas.LOOSE_LOGS)
    ).would_fail()
