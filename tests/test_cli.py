"""End-to-end CLI tests, from CSV ingestion to data mart refresh."""

from datetime import date, datetime

import pytest

from termlens.cli import main
from termlens.schemas import LOOSE_LOGS
from termlens.sources.tables import table_path
from tests import golden
from tests.support import assert_same_rows, create_df, make_log_row, write_tables


def test_unknown_query_exits_with_usage_error(tmp_path):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", str(tmp_path)])


def test_mart_build_fails_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table user_logs"):
        main(["mart", "--warehouse", str(tmp_path), "--namespace", "unloaded"])


def test_results_are_printed_or_written_to_parquet(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, user_logs=golden.LOGS, departments=golden.DEPARTMENTS
    )
    main(["sql", "SELECT max(name) FROM departments", "--data", data_dir])
    assert "Gamma" in capsys.readouterr().out
    output_dir = str(tmp_path / "answer")
    main(
        [
            "query",
            "top_department_for_grade",
            "--set",
            "grade=5",
            "--data",
            data_dir,
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(spark.read.parquet(output_dir), [("Beta", 1)])


def test_deploy_merge_feed_and_refresh_mart(spark, tmp_path):
    exports = {
        "logs": "header\n10,1,6,5,,,,,,,,,,4,,2,,,,,,\n",
        "directory": "id,name\n2,Beta\n",
    }
    for name, content in exports.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_text(content)
    message = {
        "message_id": 1,
        "sent_at": datetime(2024, 7, 1),
        **make_log_row(1, 10, 7, 3, namer_level=2),
    }
    feed_path = table_path(write_tables(tmp_path, log_feed=[message]), "log_feed")
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--namespace",
        "portal",
    ]

    main(
        [
            "deploy",
            str(tmp_path / "logs"),
            str(tmp_path / "directory"),
            "--run-time",
            "2024-06-30T02:00",
            *warehouse_args,
        ]
    )
    main(["merge-feed", "upsert", feed_path, *warehouse_args])
    main(["mart", *warehouse_args])
    mart_df = spark.table("portal.student_performance")
    actual_df = mart_df.select(
        "department_name", "final_grade", "total_events", "last_update"
    )
    assert_same_rows(actual_df, [("Beta", 4, 8, datetime(2024, 6, 30, 2))])


def test_read_only_stream_does_not_process_new_files(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "answer")
    stream_args = [
        "stream",
        "weekly-activity",
        landing_dir,
        "--warehouse",
        str(tmp_path),
        "--namespace",
        "streamed",
    ]
    batch_writer = create_df(spark, [make_log_row(1, 10, 6, 4)]).write.mode("append")
    batch_writer.parquet(landing_dir)
    main(stream_args)
    batch_writer.parquet(landing_dir)
    main([*stream_args, "--read-only", "--output", output_dir])
    assert_same_rows(spark.read.parquet(output_dir), [(6, 1, 4, 4.0, 1)])
