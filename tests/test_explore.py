"""Tests for previews, sampling, column profiling and ad hoc SQL."""

from collections import Counter

from termlens.explore import queries
from termlens.schemas import LOGS
from tests.support import (
    assert_same_rows,
    fetch_duckdb_rows,
    create_df,
    make_log_row,
    write_tables,
)


def test_preview_and_sample_return_subset_of_source_rows(spark, awkward_dir):
    source_counts = Counter(
        map(repr, fetch_duckdb_rows("SELECT * FROM user_logs", awkward_dir))
    )
    for query, size in ((queries.preview_logs, 10), (queries.sample_log_rows, 5)):
        sample_counts = Counter(
            repr(tuple(row)) for row in query(spark, awkward_dir).collect()
        )
        assert sample_counts.total() == size and sample_counts <= source_counts


def test_sample_depends_on_seed_but_not_file_splits(spark, large_term_dir, configure):
    def collect_sample(seed):
        return repr(queries.sample_log_rows(spark, large_term_dir, seed=seed).collect())

    baseline = collect_sample(1)
    configure({"spark.sql.files.maxPartitionBytes": "500k"})
    assert collect_sample(1) == baseline != collect_sample(2)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_logs=[make_log_row(1, 1, 1)] * 750 + [make_log_row(2, 1, 1)] * 250,
    )
    sample_counts = Counter(
        row.userid
        for row in queries.sample_log_rows(spark, data_dir, size=200).collect()
    )
    assert 30 < sample_counts[2] < 70 and sample_counts.total() == 200
    assert queries.sample_log_rows(spark, data_dir, size=5000).count() == 1000


def test_identical_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    rows = [
        make_log_row(userid, 10, week) for week in range(20) for userid in range(50)
    ]
    create_df(spark, rows).coalesce(1).write.partitionBy("num_week").parquet(
        str(tmp_path / "user_logs.parquet")
    )
    samples = [
        queries.sample_log_rows(spark, str(tmp_path), size=10, seed=seed).collect()
        for seed in range(8)
    ]
    week_counts = Counter(row.num_week for sample in samples for row in sample)
    assert len(week_counts) >= 15 and max(week_counts.values()) <= 16
    assert all(len({row.userid for row in sample}) > 3 for sample in samples)


def test_profiles_all_columns_of_empty_table(spark, empty_dir):
    expected = [
        (position, field.name, field.dataType.simpleString(), 0, 0)
        for position, field in enumerate(LOGS, start=1)
    ]
    assert_same_rows(queries.profile_log_columns(spark, empty_dir), expected)


def test_ad_hoc_sql_can_query_logs_and_departments(spark, awkward_dir):
    sql = "SELECT name, max(s_all) FROM user_logs JOIN departments ON depart = id GROUP BY name"
    assert_same_rows(
        queries.run_sql_report(spark, awkward_dir, sql),
        fetch_duckdb_rows(sql, awkward_dir),
    )
