"""Tests for warehouse consistency guarantees, scratch space and database access."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, raise_error

from termlens.schemas import AVERAGES, DEPARTMENTS
from termlens.sources.filesystem import remove_temporary_folder
from termlens.sources.scratch import SHARED_FOLDER_SETTING, make_scratch_folder
from termlens.sources.versions import VersionStore
from termlens.sources.warehouse import VersionedTable, Warehouse
from tests.support import assert_same_rows, create_df

OLD, NEW = [(1, "old")], [(2, "new")]


def inject_failure(df):
    return df.repartition(2).withColumn(
        "name", raise_error(concat(lit("no "), "name")).cast("string")
    )


def test_publish_replaces_table_without_affecting_existing_readers(spark, warehouse):
    table = warehouse.table("names", DEPARTMENTS)
    assert table.read().isEmpty() and not table.is_published()
    snapshot_df = table.publish(create_df(spark, OLD, DEPARTMENTS))
    table.publish(
        table.read().select(lit("new").alias("name"), (col("id") + 1).alias("id"))
    )
    assert_same_rows(snapshot_df, OLD)
    assert_same_rows(spark.sql(f"SELECT * FROM {warehouse.namespace}.names"), NEW)


def test_rejected_and_uncommitted_versions_are_not_visible(spark, warehouse):
    def fail_validation(draft_df):
        raise ValueError(f"{draft_df.count()} rows refused")

    table = warehouse.table("names", DEPARTMENTS)
    table.publish(create_df(spark, OLD, DEPARTMENTS))
    with pytest.raises(ValueError, match="1 rows refused"):
        table.publish(create_df(spark, NEW, DEPARTMENTS), check=fail_validation)
    table.write_draft(create_df(spark, NEW, DEPARTMENTS))
    assert_same_rows(warehouse.table("names", DEPARTMENTS).read(), OLD)


def test_only_superseded_and_abandoned_versions_are_obsolete(spark, warehouse):
    table = warehouse.table("names", DEPARTMENTS)
    df = create_df(spark, OLD, DEPARTMENTS)
    abandoned = table.write_draft(df)
    superseded = table.write_draft(df)
    table.commit(superseded)
    table.publish(df)
    table.write_draft(df)
    assert warehouse.obsolete_folders(keep=3) == []
    (initial,) = warehouse.obsolete_folders(keep=2)
    assert initial.endswith("initial")
    assert warehouse.obsolete_folders(keep=1) == sorted(
        [initial, abandoned, superseded]
    )


def test_publish_all_leaves_tables_unchanged_if_any_write_fails(spark, warehouse):
    old_df = create_df(spark, OLD, DEPARTMENTS)
    new_df = create_df(spark, NEW, DEPARTMENTS)
    warehouse.publish_all({"first": old_df, "second": old_df})
    with pytest.raises(PySparkException, match="no new"):
        warehouse.publish_all({"first": new_df, "second": inject_failure(new_df)})
    assert_same_rows(warehouse.table("first", DEPARTMENTS).read(), OLD)
    for published_df in warehouse.publish_all(
        {"first": new_df, "second": new_df}
    ).values():
        assert_same_rows(published_df, NEW)


@pytest.mark.parametrize(
    ("step", "seen"),
    [((VersionStore, "commit"), OLD), ((VersionedTable, "_point_at"), NEW)],
)
def test_commit_all_is_atomic_when_interrupted(
    spark, warehouse, monkeypatch, step, seen
):
    names = ["first", "second"]
    original_method = getattr(*step)
    warehouse.publish_all(dict.fromkeys(names, create_df(spark, OLD, DEPARTMENTS)))
    tables = [warehouse.table(name, DEPARTMENTS) for name in names]
    drafts = {
        table: table.write_draft(create_df(spark, NEW, DEPARTMENTS)) for table in tables
    }

    def call_and_fail(*args):
        original_method(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(*step, call_and_fail)
        warehouse.commit_all(drafts)
    for df in [
        *warehouse.read_all(names).values(),
        *[warehouse.table(name, DEPARTMENTS).read() for name in names],
    ]:
        assert_same_rows(df, seen)


def test_new_catalog_discovers_existing_tables(spark, tmp_path):
    warehouse_dir = str(tmp_path / "it's a папка")
    table = Warehouse(spark, warehouse_dir, "first_catalog").table("names", DEPARTMENTS)
    table.publish(create_df(spark, OLD, DEPARTMENTS))
    table.append(create_df(spark, NEW, DEPARTMENTS))
    assert_same_rows(
        Warehouse(spark, warehouse_dir, "second_catalog")
        .table("names", DEPARTMENTS)
        .read(),
        OLD + NEW,
    )


def test_rejects_existing_table_located_outside_warehouse(spark, warehouse):
    spark.sql(
        f"CREATE TABLE {warehouse.namespace}.theirs (id BIGINT, name STRING) USING parquet"
    )
    with pytest.raises(ValueError, match="already has a table"):
        warehouse.table("theirs", DEPARTMENTS)


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="not a name"):
        warehouse.table("../names", DEPARTMENTS)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir = make_scratch_folder(spark, "work")
    second_dir = make_scratch_folder(spark, "work")
    assert first_dir != second_dir
    assert (
        spark.conf.get(SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir())
        in first_dir
    )


def test_remove_temporary_folder_ignores_non_scratch_folders(spark, tmp_path):
    remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
