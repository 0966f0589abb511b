"""Micro-batch tests for live tables: late-data corrections, state eviction and recovery from mid-batch failures."""

import re
from datetime import date, datetime
from functools import partial
from itertools import count

import pytest

from footfall.functions.periods import to_event_date
from footfall.operators.retention import cohort_retention
from footfall.session import session_settings, small_task_settings
from footfall.sinks.dated import DatedTable
from footfall.sinks.files import Location
from footfall.sources.activity import read_activity
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from footfall.streaming import jobs
from footfall.streaming.ingest import LiveDistinctEvents
from footfall.streaming.live_table import STREAM_SETTINGS, BatchPartitionedTable
from footfall.streaming.monitors import LiveActiveUsers, LiveViewConversion
from footfall.streaming.replay import read_inbox_streams, replay
from footfall.streaming.report import (
    LiveAudienceOverlap,
    LiveCohortRetention,
    LiveWeeklyEngagement,
    LiveWeeklyNewUsers,
)
from footfall.streaming.sessions import LiveSessions
from footfall.streaming.totals import SnapshotTotals, WeeklyTotals
from tests.comparing import assert_matches_definition, assert_same_rows, rows
from tests.made_up import (
    generate_edge_case_tables,
    like,
    message,
    view,
    write_rows,
    write_tables,
)
from tests.stopping import parquet_file_mtimes, stopping


class LiveTableDriver:
    """Sends synthetic rows to a live table, restarting it from its checkpoint for each delivery."""

    def __init__(self, spark, folder, kind):
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.numbers = count()

    @property
    def table(self):
        return self.kind(Location(self.spark, str(self.folder / "table")))

    def streams(self):
        return read_inbox_streams(
            self.table, Location(self.spark, str(self.folder / "inbox"))
        )

    def put(self, feed=(), messages=()):
        for log, batch in ((FEED_ACTIONS, feed), (MESSAGE_ACTIONS, messages)):
            inbox_dir = self.folder / "inbox" / log.name
            inbox_dir.mkdir(parents=True, exist_ok=True)
            if batch:
                write_rows(inbox_dir / "_draft", log, batch)
                (inbox_dir / "_draft").rename(
                    inbox_dir / f"{next(self.numbers)}.parquet"
                )

    def deliver(self, feed=(), messages=()):
        self.put(feed, messages)
        self.table.catch_up(*self.streams(), state_partitions=2)
        return sorted(rows(self.table.read()))

    def state_size(self, query_name):
        return (
            self.spark.read.format("statestore")
            .load(self.table.progress(query_name).path)
            .count()
        )


@pytest.fixture
def feeder(spark, tmp_path):
    return lambda kind: LiveTableDriver(spark, tmp_path, kind)


def january(day, *time_parts):
    return datetime(2024, 1, day, *time_parts) if time_parts else date(2024, 1, day)


def test_segment_change_is_idempotent_on_batch_retry(feeder):
    driver = feeder(LiveAudienceOverlap)
    assert driver.deliver(
        [view(1, "2024-01-10"), view(2, "2024-01-10"), view(0, "2024-01-10")]
    ) == [(0, 2, 0, 2)]
    with stopping(SnapshotTotals, "add", after=True):
        driver.deliver(
            [view(1, "2024-01-11")],
            [message(1, "1970-01-01"), message(3, "2024-01-11")],
        )
    assert driver.deliver([view(2, "2024-01-12")], [message(1, "2024-01-12")]) == [
        (1, 1, 1, 3)
    ]


def test_running_query_publishes_each_batch_and_preserves_session_config(spark, feeder):
    driver = feeder(LiveAudienceOverlap)
    driver.put()
    assert rows(driver.table.read()) == [(0, 0, 0, 0)]
    original_settings = {
        key: spark.conf.get(key, None)
        for key in (*STREAM_SETTINGS, "spark.sql.shuffle.partitions")
    }
    (query,) = driver.table.start(
        *driver.streams(), every="100 milliseconds", state_partitions=2
    )
    try:
        for user_id in (1, 2):
            driver.put([view(user_id, "2024-01-10")])
            query.processAllAvailable()
            assert rows(driver.table.read()) == [(0, user_id, 0, user_id)]
    finally:
        query.stop()
    assert {
        key: spark.conf.get(key, None) for key in original_settings
    } == original_settings


def test_late_event_reassigns_new_user_and_drops_empty_week(feeder, tmp_path):
    driver = feeder(LiveWeeklyNewUsers)
    unaffected_partition = tmp_path / "table" / "totals" / "reg_week=2024-01-22"
    initial_rows = driver.deliver(
        [view(1, "2024-01-16"), view(2**40, "2024-01-23", source=None)]
    )
    assert initial_rows == [(january(15), "ads", 1), (january(22), None, 1)]
    original_mtimes = parquet_file_mtimes(unaffected_partition)
    with stopping(WeeklyTotals, "add", after=True):
        driver.deliver(
            messages=[
                message(1, "2024-01-02"),
                message(2**40, "2024-01-30", source=None),
            ]
        )
    assert driver.deliver([view(1, "2024-01-09")]) == [
        (january(1), "ads", 1),
        (january(22), None, 1),
    ]
    assert (
        original_mtimes and parquet_file_mtimes(unaffected_partition) == original_mtimes
    )


def test_repeated_reassignment_retracts_user_from_last_assigned_week(feeder):
    driver = feeder(LiveWeeklyNewUsers)
    driver.deliver([view(user_id, "2024-01-23", source=None) for user_id in (1, 2, 3)])
    driver.deliver([view(user_id, "2024-01-16", source=None) for user_id in (1, 2)])
    assert driver.deliver(
        [view(1, "2024-01-02", source=None), view(1, "2024-01-09", source=None)]
    ) == [(january(week), None, 1) for week in (1, 15, 22)]


def test_batch_that_fails_before_write_is_reprocessed(feeder):
    driver = feeder(LiveWeeklyEngagement)
    with stopping(WeeklyTotals, "add"):
        driver.deliver([view(1, "2024-01-16", 7), view(None, "2024-01-02", None)])
    assert driver.deliver([view(1, "2024-01-17", 7), view(None, "2024-01-17", 8)]) == [
        (january(1), 0, 0),
        (january(15), 2, 2),
    ]


def test_late_event_moves_all_user_activity_to_earlier_cohort(feeder):
    driver = feeder(LiveCohortRetention)
    initial_rows = driver.deliver(
        [view(1, "2024-01-20"), view(1, "2024-01-22")], [message(1, "2024-01-22")]
    )
    assert initial_rows == [
        ("ads", january(20), 0, 1, 1.0),
        ("ads", january(20), 2, 2, 2.0),
    ]
    assert driver.deliver([view(1, "2024-01-15"), view(1, "2024-01-09")]) == [
        ("ads", january(15), 0, 1, 1.0),
        ("ads", january(15), 5, 1, 1.0),
        ("ads", january(15), 7, 2, 2.0),
    ]


def test_windows_accept_late_events_for_one_day_then_evict_state(feeder):
    driver = feeder(LiveActiveUsers)

    def advance_watermark(event_time):
        return driver.deliver([view(9, event_time)], [message(9, event_time)])

    driver.deliver(
        [
            view(1, "2024-01-10 10:14:59"),
            view(5, "2024-01-13", received_at="2024-01-10 10:15"),
        ]
    )
    advance_watermark("2024-01-11 10:14:59")
    driver.put(
        [
            view(user_id, "2024-01-10 10:14:59", received_at="2024-01-11 10:14:59")
            for user_id in (1, 2)
        ]
    )
    advance_watermark("2024-01-20")
    windows = advance_watermark("2024-01-20")
    assert windows[:4] == [
        ("feed", january(10, *start), 2, 3)
        for start in ((9, 15), (9, 30), (9, 45), (10, 0))
    ]
    assert driver.state_size("totals") == 2 * 4


def test_late_event_merges_sessions_and_result_is_written_once(spark, feeder, tmp_path):
    driver = feeder(LiveSessions)
    assert (
        len(driver.deliver([view(1, "2024-01-10 10:00"), view(1, "2024-01-10 11:00")]))
        == 2
    )
    merged_session = (1, january(10, 10, 0), january(10, 11, 0), 2, 1)
    late_event = message(1, "2024-01-10 10:30", received_at="2024-01-11 10:30")
    assert (
        driver.deliver([view(2, "2024-01-20")], [late_event, message(2, "2024-01-20")])[
            0
        ]
        == merged_session
    )
    with stopping(BatchPartitionedTable, "write", after=True):
        driver.deliver([view(2, "2024-01-20 00:10")])
    assert sorted(rows(driver.table.read())) == [
        merged_session,
        (2, january(20, 0, 0), january(20, 0, 0), 1, 1),
    ]
    assert driver.deliver() == [
        merged_session,
        (2, january(20, 0, 0), january(20, 0, 10), 2, 1),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "table" / "closed_sessions")).drop("batch")
    ) == [merged_session]
    assert driver.table.read_open().count() == 1


def test_view_conversion_handles_out_of_order_events_and_evicts_state(feeder):
    driver = feeder(LiveViewConversion)
    initial_rows = driver.deliver(
        [
            view(1, "2024-01-10 10:20"),
            view(1, "2024-01-10 10:40"),
            like(2, "2024-01-10 10:50"),
        ]
    )
    assert initial_rows == [(january(10, 10), 2, 0, 0.0)]
    late_views = [
        view(2, f"2024-01-10 {time}", received_at="2024-01-10 12:00")
        for time in ("10:19:59", "10:20", "10:50")
    ]
    duplicate_view = view(1, "2024-01-10 10:40", received_at="2024-01-10 12:00")
    driver.deliver(
        [
            like(1, "2024-01-10 11:10"),
            *late_views,
            duplicate_view,
            view(3, "2024-01-20"),
        ]
    )
    assert driver.deliver([view(3, "2024-01-20")]) == [
        (january(10, 10), 5, 3, 0.6),
        (january(20, 0), 1, 0, 0.0),
    ]
    assert driver.state_size("totals") == 1


def test_deduplicates_events_despite_source_lag_and_clock_skew(feeder):
    driver = feeder(LiveDistinctEvents)
    driver.deliver(
        [view(1, "2024-01-01"), view(7, "2025-01-01", received_at="2024-01-01")]
    )
    duplicate_views = [
        view(1, "2024-01-01", received_at=time)
        for time in ("2024-01-15", "2024-01-15 00:00:01")
    ]
    driver.deliver([*duplicate_views, view(None, "2024-02-01"), view(2, "2024-03-01")])
    driver.deliver([view(2, "2024-03-01")])
    driver.deliver(
        [view(2, "2024-03-01")], [message(3, "2024-01-02"), message(4, "2024-03-01")]
    )
    events = driver.deliver([view(2, "2024-03-01")])
    assert [event[:2] for event in events] == [
        ("feed", 1),
        ("feed", 2),
        ("messages", 3),
        ("messages", 4),
    ]
    assert sorted(row.reason for row in driver.table.read_set_aside().collect()) == [
        "future_time",
        "late",
        "null_user",
    ]
    assert driver.state_size("events") == 2


def test_interrupted_multi_batch_replay_resumes_with_same_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables(seed=3))
    run_replay = partial(
        jobs.stream_user_sessions, spark, data_dir, output_dir=str(tmp_path / "output")
    )
    with stopping(
        BatchPartitionedTable,
        "write",
        when=lambda _, sessions_df, batch_id: batch_id == 2,
        after=True,
    ):
        run_replay(batches=6)
    assert_matches_definition(run_replay(batches=6), "stream_user_sessions", data_dir)
    with pytest.raises(FileExistsError):
        run_replay(batches=2)


def test_landing_load_is_idempotent_after_failure_between_table_writes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables(seed=3))
    run_load = partial(
        jobs.stream_load_landing_lines, spark, data_dir, str(tmp_path / "output")
    )
    with stopping(
        DatedTable, "append", when=lambda table, _: table.date_column == "received_date"
    ):
        run_load()
    assert_matches_definition(run_load(), "stream_load_landing_lines", data_dir)


def test_streaming_60_day_retention_matches_batch_without_python_udfs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables(seed=6))
    table = LiveCohortRetention(
        Location(spark, str(tmp_path / "table")), lookback_days=60
    )
    expected_df = cohort_retention(
        read_activity(spark, data_dir), january(31), lookback_days=60
    ).drop("first_cohort")
    assert_same_rows(
        rows(replay(table, data_dir, 3, state_partitions=2)), rows(expected_df)
    )
    for live_table in (table, LiveWeeklyNewUsers(table.location)):
        plan = (
            live_table.changes(
                *read_inbox_streams(live_table, table.location / "inbox")
            )
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        assert not re.search("Python|Pandas|Arrow", plan)


@pytest.fixture
def month_of_logs(tmp_path):
    days = [january(day, 12) for day in range(1, 31)]
    return write_tables(
        tmp_path / "data",
        [view(1, day) for day in days],
        [message(2, day) for day in days],
    )


def test_replay_limits_batch_size_and_evicts_state_past_allowed_lateness(
    spark, tmp_path, month_of_logs
):
    input_bytes = sum(
        path.stat().st_size for path in (tmp_path / "data").glob("*_actions.parquet")
    )
    table = LiveActiveUsers(Location(spark, str(tmp_path / "table")))
    result_df = replay(
        table,
        month_of_logs,
        batches=1,
        state_partitions=2,
        batch_bytes=input_bytes // 2 + 1,
    )
    assert_matches_definition(result_df, "stream_active_users", month_of_logs)
    assert len((table.location / "inbox" / FEED_ACTIONS.name).names()) == 2
    assert (
        spark.read.format("statestore").load(table.progress("totals").path).count()
        == 2 * 2 * 4
    )


def test_replay_reads_received_date_partitions_in_place_and_writes_closed_sessions(
    spark, tmp_path, month_of_logs
):
    for log in (FEED_ACTIONS, MESSAGE_ACTIONS):
        dated_df = log.read_in(spark, month_of_logs).withColumn(
            "received_date", to_event_date("received_at")
        )
        dated_df.write.partitionBy("received_date").parquet(
            log.path_in(str(tmp_path / "dated"))
        )
    table = LiveSessions(Location(spark, str(tmp_path / "table")))
    for _ in range(2):
        assert_matches_definition(
            replay(table, str(tmp_path / "dated"), 3),
            "stream_user_sessions",
            month_of_logs,
        )
    assert (
        table.last_batch("sessions") == 2
        and not (tmp_path / "table" / "inbox").exists()
    )
    assert sorted(row.session_start.day for row in table.read_open().collect()) == [
        29,
        29,
        30,
        30,
    ]
    assert (
        spark.read.parquet(str(tmp_path / "table" / "closed_sessions")).count()
        == 2 * 28
    )


def test_replay_scales_state_partitions_with_batch_size_and_writes_no_changelogs(
    spark, tmp_path, month_of_logs, monkeypatch
):
    input_bytes = sum(
        path.stat().st_size for path in (tmp_path / "data").glob("*_actions.parquet")
    )
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "footfall.session.TASK_BYTES", input_bytes // num_partitions + 1
    )
    table = LiveDistinctEvents(Location(spark, str(tmp_path / "table")))
    assert_matches_definition(
        replay(table, month_of_logs, batches=1),
        "stream_deduplicate_activity",
        month_of_logs,
    )
    assert (
        sum(
            name.isdigit()
            for name in (table.progress("events") / "state" / "0").names()
        )
        == num_partitions
    )
    assert not list((tmp_path / "table").rglob("*.changelog"))


def test_task_settings_scale_shuffle_partitions_and_keep_smaller_max_partition_bytes(
    spark,
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        small_conf = small_task_settings(spark, 2**30)
        large_conf = small_task_settings(spark, 6 * 2**30)
    assert int(large_conf.pop("spark.sql.shuffle.partitions")) == 6 * int(
        small_conf.pop("spark.sql.shuffle.partitions")
    )
    assert small_conf == large_conf and small_conf[
        "spark.sql.files.maxPartitionBytes"
    ] == str(2**20)


def test_sharded_state_isolates_user_post_pairs_and_keeps_initial_shard_count(feeder):
    driver = feeder(partial(LiveViewConversion, shards=1))
    views = [
        view(user_id, "2024-01-10 10:20", post_id)
        for user_id in range(10)
        for post_id in range(10)
    ]
    assert driver.deliver(views) == [(january(10, 10), 100, 0, 0.0)]
    assert driver.state_size("totals") == 1
    driver.kind = partial(LiveViewConversion, shards=7)
    likes = [
        like(3, "2024-01-10 10:20", 0),
        like(5, "2024-01-10 10:50", 5),
        like(7, "2024-01-10 10:50:01", 7),
    ]
    assert driver.deliver([*views, *likes, like(10, "2024-01-10 10:25", 9)]) == [
        (january(10, 10), 100, 2, 0.02)
    ]
