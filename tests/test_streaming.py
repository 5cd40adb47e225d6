"""Tests for exactly-once stream processing across restarts and crashes."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from termlens.schemas import DEPARTMENTS, FEED, LOGS
from termlens.sources.tables import read_feed, table_path
from termlens.sources.versions import VersionStore
from termlens.streaming import intake, live, sinks
from termlens.streaming.firsts import foreach_deduplicated_batch
from termlens.streaming.job import StreamJob
from termlens.streaming.replay import replay
from termlens.streaming.sinks import UpsertSink
from tests.support import (
    assert_same_rows,
    create_df,
    make_log_row,
    get_physical_plan,
    get_shuffled_columns,
)


class LandingZone:
    """A Parquet source directory that is streamed one file per micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.folder = str(base_dir / "landing")
        self.schema = schema

    def deliver(self, *rows):
        create_df(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)

    def stream(self):
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(self.folder)
        )


def make_message(message_id, *args, day=1, **kwargs):
    return {
        "message_id": message_id,
        "sent_at": datetime(2024, 7, day, 9, message_id),
        **make_log_row(*args, **kwargs),
    }


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that crashes a job after it commits a batch to ``table_name`` but before Spark checkpoints it."""

    def run_until_crash(job, table_name):
        original_commit = VersionStore.commit

        def commit_and_fail(store, draft):
            original_commit(store, draft)
            if Path(draft).parents[1].name == table_name:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(VersionStore, "commit", commit_and_fail)
            job.catch_up(2)

    return run_until_crash


def test_csv_ingest_is_exactly_once_and_quarantines_invalid_lines(
    spark, tmp_path, crash
):
    def make_line(student_id):
        return f"10,{student_id}" + "," * 20

    def make_job():
        return intake.ingest_csv(spark, str(landing_dir), str(tmp_path))

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The malformed student ID is synthetic test data.
    (landing_dir / "a.csv").write_text(
        "\n".join([make_line(0), make_line(1), make_line("x"), make_line(1)])
    )
    crash(make_job(), "user_logs")
    (landing_dir / "b.csv").write_text("\n".join(["", make_line(2)]))
    assert_same_rows(make_job().catch_up().select("userid"), [(1,), (1,), (2,)])
    (quarantined,) = intake.line_quarantine_sink(spark, str(tmp_path)).read().collect()
    assert (Path(quarantined.file).name, *quarantined[1:]) == (
        "a.csv",
        3,
        make_line("x"),
        "invalid value in userid",
    )


def test_feed_is_deduplicated_across_restart(spark, tmp_path):
    feed = LandingZone(spark, tmp_path, FEED)
    first = make_message(1, 1, 10, 6, day=30)
    same_payload = make_message(2, 1, 10, 6, day=30)
    late = make_message(3, None, 10, None)
    feed.deliver(first, first, same_payload)
    intake.store_feed(feed.stream(), str(tmp_path)).catch_up(2)
    feed.deliver(first, late)
    stored_df = intake.store_feed(feed.stream(), str(tmp_path)).catch_up()
    assert_same_rows(stored_df, create_df(spark, [first, same_payload, late], FEED))


def test_batch_is_fully_materialized_before_messages_are_filtered(spark, tmp_path):
    def get_cached_rdd_ids():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id()
            for rdd in storage_info
            if rdd.numCachedPartitions() == rdd.numPartitions()
        }

    def record_batch(batch_df, _):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        batches.append(
            (
                len(get_cached_rdd_ids() - initial_ids),
                sorted(row.message_id for row in batch_df.collect()),
            )
        )

    feed = LandingZone(spark, tmp_path, FEED)
    initial_ids = get_cached_rdd_ids()
    batches = []
    first = make_message(1, 1, 10, 6)
    null_id_message = make_message(2, 1, 10, 6) | {"message_id": None}
    for messages in (
        [first, first, null_id_message],
        [],
        [first, make_message(3, None, None, None, None)],
    ):
        feed.deliver(*messages)
    StreamJob(
        spark,
        str(tmp_path),
        foreach_deduplicated_batch(feed.stream(), record_batch),
        lambda: None,
    ).catch_up(2)
    assert batches == [(1, [1]), (1, []), (1, [3])]


def test_weekly_report_counts_replayed_batch_once(spark, tmp_path, crash):
    logs = LandingZone(spark, tmp_path, LOGS)
    logs.deliver(
        make_log_row(1, 10, 6, 4),
        make_log_row(1, 20, 6, 2),
        make_log_row(2, 10, None, None),
    )
    crash(live.weekly_activity(logs.stream(), str(tmp_path)), "weekly_activity")
    logs.deliver(make_log_row(1, 10, 6, 4), make_log_row(3, 10, 6, 2))
    report = live.weekly_activity(logs.stream(), str(tmp_path)).catch_up()
    assert_same_rows(report, [(6, 4, 12, 3.0, 2), (None, 1, None, None, 0)])


def test_alerts_are_opened_updated_and_cleared(spark, tmp_path):
    logs = LandingZone(spark, tmp_path, LOGS)
    logs.deliver(
        make_log_row(1, 10, 5, 9),
        *[make_log_row(student, 10, week) for student in (1, 2) for week in (6, 7, 9)],
    )
    alerts = live.inactivity_alerts(logs.stream(), str(tmp_path)).catch_up(2)
    assert_same_rows(alerts, [(1, 10, 5, 9, 3), (2, 10, None, 9, 3)])
    logs.deliver(
        make_log_row(1, 10, 6, 1),
        make_log_row(2, 10, 53, None),
        make_log_row(2, 10, 99, 7),
    )
    assert_same_rows(
        live.inactivity_alerts(logs.stream(), str(tmp_path)).catch_up(),
        [(2, 10, None, 53, 4)],
    )


def test_late_messages_are_counted_in_their_event_time_window(spark, tmp_path, crash):
    feed = LandingZone(spark, tmp_path, FEED)
    departments = create_df(spark, [(1, "Beta"), (1, "Alpha")], DEPARTMENTS)
    feed.deliver(
        make_message(1, 1, 10, 6, 5),
        make_message(2, 1, 10, 6, None, day=30, depart=None),
    )
    crash(
        live.department_hours(feed.stream(), departments, str(tmp_path)),
        "department_hours",
    )
    feed.deliver(make_message(1, 1, 10, 6, 5), make_message(3, 1, 10, 6, 2))
    assert_same_rows(
        live.department_hours(feed.stream(), departments, str(tmp_path)).catch_up(),
        [
            (datetime(2024, 7, 1, 9), 1, "Alpha", 2, 7),
            (datetime(2024, 7, 30, 9), None, None, 1, 0),
        ],
    )


def test_mart_totals_resume_without_initial_logs(spark, tmp_path, crash):
    feed = LandingZone(spark, tmp_path, FEED)
    feed.deliver(make_message(1, 1, 10, 7, 9), make_message(2, None, 10, 7))
    logs = create_df(
        spark,
        [
            make_log_row(1, 10, 6, 0),
            make_log_row(2, 10, 6, 3),
            make_log_row(1, None, 6),
        ],
    )
    crash(live.mart_totals(logs, feed.stream(), str(tmp_path)), "enrolment_summaries")
    feed.deliver(make_message(1, 1, 10, 7, 9), make_message(3, 1, 10, 7, 2))

    totals = live.mart_totals(
        create_df(spark, []), feed.stream(), str(tmp_path)
    ).catch_up()
    assert_same_rows(
        totals.select(
            "student_id",
            "total_events",
            "avg_weekly_events",
            "peak_activity_week",
            "consistency_score",
        ),
        [
            (1, 11, Decimal("5.50"), 7, Decimal("0.50")),
            (2, 3, Decimal("3.00"), 6, Decimal("1.00")),
        ],
    )
    assert_same_rows(
        live.row_quarantine_sink(spark, str(tmp_path)).read().select("message_id"),
        [(None,), (2,)],
    )


def test_mart_totals_record_overflow_and_reject_changed_logs(spark, tmp_path):
    feed = LandingZone(spark, tmp_path, FEED)
    logs = LandingZone(spark, tmp_path / "the log, 100%", LOGS)
    feed.deliver()
    logs.deliver(make_log_row(1, 10, 6, 10**8))
    live.mart_totals(spark.read.parquet(logs.folder), feed.stream(), str(tmp_path))
    assert_same_rows(
        live.overflow_sink(spark, str(tmp_path)).read(),
        [(1, 10, 10**8, 1, Decimal(10**8))],
    )
    logs.deliver(make_log_row(2, 10, 6))
    with pytest.raises(live.LogChangedError):
        live.mart_totals(spark.read.parquet(logs.folder), feed.stream(), str(tmp_path))


def test_compaction_preserves_all_keys_and_shortens_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "SHELF_SIZE", 2)
    sink = UpsertSink(spark, str(tmp_path), DEPARTMENTS, ["id"], buckets=1, max_parts=2)
    expected = {}
    for batch_id, keys in enumerate([(1, 2, None), (2, 3), (), (None, 4), (3,)]):
        upserts = {key: f"batch {batch_id}" for key in keys}
        sink.write(create_df(spark, upserts.items(), DEPARTMENTS), batch_id)
        expected |= upserts
    assert_same_rows(sink.read(), expected.items())
    assert len({Path(file).parent for file in sink.read().inputFiles()}) == 2
    assert (
        max(
            len(list(commit_dir.glob("[0-9]*")))
            for commit_dir in tmp_path.glob("*/_committed")
        )
        == 2
    )


def test_single_key_lookup_reads_one_bucket(spark, tmp_path):
    df = create_df(spark, [(key, "a") for key in range(200)], DEPARTMENTS)
    UpsertSink(spark, str(tmp_path), DEPARTMENTS, ["id"], buckets=16).write(df, 0)
    reopened_sink = UpsertSink(spark, str(tmp_path), DEPARTMENTS, ["id"], buckets=3)
    matched_df = reopened_sink.look_up(df.filter("id = 7"), before=1)
    assert_same_rows(matched_df, [(7, "a")])
    assert (len(matched_df.inputFiles()), len(reopened_sink.read().inputFiles())) == (
        1,
        16,
    )
    with pytest.raises(RuntimeError, match="lacks batch 4"):
        reopened_sink.look_up(df, before=5)


def test_lookup_shuffles_stored_rows_once(spark, tmp_path, spread_out):
    def make_df(*rows):
        return create_df(spark, rows, "a long, b long, name string")

    sink = UpsertSink(spark, str(tmp_path), make_df().schema, ["a", "b"], buckets=2)
    sink.write(
        make_df((1, 1, "old"), (1, None, "old"), (None, 1, "old"), (2, 2, "old")), 0
    )
    sink.write(make_df((1, 1, None), (1, None, "new")), 1)
    matched_df = sink.look_up(
        make_df((1, 1), (1, 1), (1, None), (None, 1), (None, None)), before=2
    )
    assert (
        sum(
            "name" in columns
            for columns in get_shuffled_columns(get_physical_plan(matched_df))
        )
        == 1
    )
    assert_same_rows(matched_df, [(1, 1, None), (1, None, "new"), (None, 1, "old")])
    assert sink.look_up(make_df(), before=2).isEmpty()


@pytest.mark.parametrize("files", [1, 8])
def test_replay_streams_entire_table_in_multiple_batches(
    spark, awkward_dir, tmp_path, files
):
    feed = read_feed(spark, awkward_dir)
    original_conf = spark.conf.getAll
    feed.repartition(files).write.parquet(table_path(str(tmp_path), "log_feed"))
    stored_df = replay(
        spark,
        str(tmp_path),
        "log_feed",
        lambda df, _: intake.store_feed(df, str(tmp_path)),
        batches=4,
    )
    assert_same_rows(stored_df, feed.distinct())
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == 4
    assert spark.conf.getAll == original_conf
