"""Tests for sink idempotency and recovery from interrupted writes."""

import re
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from footfall.functions.periods import split_into_batches
from footfall.operators.warehouse import user_days
from footfall.plans.audience.jobs import audience_backfill, scheduled_report_history
from footfall.plans.retention.jobs import retention_backfill
from footfall.plans.warehouse import jobs
from footfall.plans.warehouse.tables import UserRegistry, user_days_table
from footfall.session import session_settings
from footfall.sinks.dated import DatedTable, exclude_existing_keys
from footfall.sinks.files import Journal, Location, find_last_consecutive
from footfall.sinks.scratch import Scratch, new_scratch_dir, get_checkpoint_dir
from footfall.sinks.snapshots import NUM_SLOTS, Snapshots
from footfall.sources.activity import read_activity
from footfall.sources.tables import EVENT_KEY
from tests.comparing import assert_matches_definition, assert_same_rows, rows
from tests.made_up import DEFAULT_PROFILE, at, landing_line, message, view, write_tables
from tests.stopping import parquet_file_mtimes, stopping
from tests.tasks import max_tasks_per_stage, capture_write_plans

# Synthetic payloads: an event that already exists in the feed log, and a new one.
EXISTING_EVENT_PAYLOAD = (
    '{"user_id":1,"time":"2024-01-10 09:00:00","source":"ads","gender":0,"age":30,"os":"iOS",'
    '"country":"A","city":"X","post_id":1,"action":"view"}'
)
NEW_EVENT_PAYLOAD = '{"user_id":5,"time":"2024-01-18 10:00:00"}'


@pytest.fixture
def data_dir(tmp_path):
    feed = [
        view(1, "2024-01-10 09:00"),
        view(1, "2024-01-10 09:00"),
        view(1, "2024-01-11 09:00"),
        view(1, "2024-01-11 08:00", received_at="2024-01-18", source="organic"),
        view(2, "2024-01-18 09:00", city=None),
        view(2, "2024-01-09 09:00", received_at="2024-01-30", city="Old"),
        view(None, "2024-01-18 09:00"),
        view(3, None),
    ]
    lines = [
        landing_line(1, EXISTING_EVENT_PAYLOAD),
        landing_line(2, NEW_EVENT_PAYLOAD),
        landing_line(3, NEW_EVENT_PAYLOAD),
        landing_line(4, NEW_EVENT_PAYLOAD, "messages"),
        landing_line(5, NEW_EVENT_PAYLOAD[:9]),
    ]
    return write_tables(
        tmp_path / "data",
        feed,
        [message(1, "2024-01-25 09:00", os="Android")],
        lines=lines,
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def loads(spark, data_dir):
    return split_into_batches(read_activity(spark, data_dir), jobs.LOAD_CUTOFFS)


def test_reloading_landing_lines_appends_only_new_lines(
    spark, data_dir, output, tmp_path
):
    earlier_dir = write_tables(
        tmp_path / "earlier",
        lines=[
            landing_line(2, NEW_EVENT_PAYLOAD),
            landing_line(5, NEW_EVENT_PAYLOAD[:9]),
        ],
    )
    jobs.load_landing_lines(spark, earlier_dir, str(output))
    assert_matches_definition(
        jobs.load_landing_lines(spark, data_dir, str(output)),
        "load_landing_lines",
        data_dir,
    )
    assert (output / "landed_messages" / "event_date=2024-01-18").is_dir()
    quarantine = spark.read.parquet(str(output / "rejected_lines"))
    assert rows(quarantine.select("line_id", "payload", "reason")) == [
        (5, NEW_EVENT_PAYLOAD[:9], "bad_json")
    ]


def test_repeated_merge_rewrites_no_files_and_skips_logs_and_unrelated_partitions(
    spark, data_dir, output
):
    first = jobs.merge_landed_events(spark, data_dir, str(output), deliveries=1)
    assert_matches_definition(first, "merge_landed_events", data_dir)
    # These files are corrupted on purpose, so that reading any of them would fail.
    for path in [
        *Path(data_dir).glob("*_actions.parquet"),
        *output.glob("*/*/event_date=2024-01-11/*.parquet"),
    ]:
        path.write_bytes(b"no Parquet")
    mtimes_before = parquet_file_mtimes(output / "merged_events")
    second = jobs.merge_landed_events(spark, data_dir, str(output), deliveries=1)
    assert rows(second.groupBy().sum("inserted", "skipped")) == [(0, 4)]
    assert_same_rows(
        *[
            rows(run.select("service", "event_date", "events_after"))
            for run in (first, second)
        ]
    )
    assert parquet_file_mtimes(output / "merged_events") == mtimes_before


def test_next_merge_recovers_row_counts_after_interrupted_merge(
    spark, data_dir, output, tmp_path
):
    with stopping(DatedTable, "append_unknown", after=True):
        jobs.merge_landed_events(spark, data_dir, str(output))
    counts = jobs.merge_landed_events(
        spark, write_tables(tmp_path / "no_lines"), str(output), deliveries=1
    )
    assert rows(counts.groupBy().sum("events_after")) == [
        (spark.read.parquet(f"{output}/merged_events").count(),)
    ]


def test_event_store_counts_each_row_once_after_rerun(spark, data_dir, output):
    jobs.deduplicated_activity_store(spark, data_dir, str(output))
    events = jobs.deduplicated_activity_store(spark, data_dir, str(output))
    assert sum(row.copies for row in events.collect()) == 7
    assert sorted(
        rows(spark.read.parquet(str(output / "rejected_rows")).select("reason"))
    ) == [
        ("null_time",),
        ("null_user",),
    ]
    assert (output / "events" / "service=feed" / "event_date=2024-01-10").is_dir()


@pytest.mark.parametrize(
    "stop",
    [
        lambda: stopping(Location, "write_record"),
        lambda: stopping(DatedTable, "replace_dates"),
        lambda: stopping(DatedTable, "replace_dates", after=True),
    ],
    ids=["while staging", "before replacing dates", "before recording the load"],
)
def test_interrupted_batch_is_applied_once_and_preserves_other_partitions(
    spark, data_dir, loads, output, stop
):
    table = user_days_table(Location(spark, str(output)))
    table.apply(1, user_days(loads[1], 1))
    mtimes_before = parquet_file_mtimes(output / "event_date=2024-01-10")
    with stop():
        table.apply(2, user_days(loads[2], 2))
    for batch_id in (3, 2, 2):
        table.apply(batch_id, user_days(loads[batch_id], batch_id))
    assert_matches_definition(table.read(), "user_days_incremental", data_dir)
    assert (
        mtimes_before
        and parquet_file_mtimes(output / "event_date=2024-01-10") == mtimes_before
    )


def test_registry_stays_readable_after_failure_and_accepts_out_of_order_batches(
    spark, data_dir, loads, output
):
    registry = UserRegistry(Location(spark, str(output)))
    registry.apply(loads[3])
    rows_before = rows(registry.read())
    with stopping(Journal, "append"):
        registry.apply(loads[1])
    assert_same_rows(rows(registry.read()), rows_before)
    for batch_id in (2, 1, 2):
        registry.apply(loads[batch_id])
    assert_matches_definition(registry.read(), "user_registry_upsert", data_dir)


def test_resumed_erasure_removes_user_id_from_all_files_and_preserves_other_partitions(
    spark, output, tmp_path
):
    last_seen = "2023-12-01 23:59:59"
    feed = [
        view(77, last_seen),
        view(77, None, received_at=last_seen),
        view(0, last_seen),
        view(1, "2023-12-02"),
    ]
    messages = [message(77, last_seen, 1), message(1, "2024-01-05", 77)]
    data_dir = write_tables(
        tmp_path / "tables", feed, messages, [{"post_id": 1, "author_id": 77}]
    )
    with stopping(
        DatedTable,
        "replace_dates",
        when=lambda table, *_: "author_id" in table.schema.names,
    ):
        jobs.dormant_user_erasure(spark, data_dir, output_dir=str(output))
    mtimes_before = parquet_file_mtimes(
        other_partition := output
        / "erasable"
        / "feed_actions.parquet"
        / "event_date=2023-12-02"
    )

    rerun = jobs.dormant_user_erasure(spark, data_dir, output_dir=str(output))
    assert rows(rerun.groupBy().sum("deleted_rows", "blanked_rows", "rows_after")) == [
        (0, 0, 4)
    ]
    stored_rows = [
        row
        for path in parquet_file_mtimes(output)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert len(stored_rows) == 4 and not any(77 in row.values() for row in stored_rows)
    assert mtimes_before and parquet_file_mtimes(other_partition) == mtimes_before


def test_snapshots_reuse_slot_directories(spark, output):
    snapshots = Snapshots(Location(spark, str(output)))
    assert snapshots.current() is None
    for number in range(NUM_SLOTS + 2):
        snapshots.publish(
            {"numbers": spark.range(number, number + 1, numPartitions=1)}, number=number
        )
    current = snapshots.current()
    assert (rows(current.tables["numbers"]), current.notes) == (
        [(NUM_SLOTS + 1,)],
        {"number": NUM_SLOTS + 1},
    )
    assert len(parquet_file_mtimes(output)) == NUM_SLOTS


@pytest.mark.parametrize(
    ("backfill", "table", "figure"),
    [
        (audience_backfill, "audience_history", "all_users"),
        (retention_backfill, "retention_history", "users"),
    ],
)
def test_backfill_overwrites_exactly_its_date_range(
    spark, data_dir, output, tmp_path, backfill, table, figure
):
    backfill(
        spark, data_dir, date(2024, 1, 20), date(2024, 1, 23), output_dir=str(output)
    )
    backfill(
        spark,
        write_tables(tmp_path / "empty"),
        date(2024, 1, 21),
        date(2024, 1, 22),
        output_dir=str(output),
    )
    nonzero_df = spark.read.parquet(str(output / table)).filter(f"{figure} > 0")
    assert {row.report_date.day for row in nonzero_df.collect()} == {20, 23}


def test_later_successful_run_overwrites_only_its_own_partition(
    spark, output, tmp_path
):
    feed = [view(1, "2024-01-10"), view(2, "2024-01-10", received_at="2024-01-13")]
    attempts = [
        (11, "2024-01-11 11:00", "success"),
        (12, "2024-01-12 11:00", "success"),
    ]

    def build_history(name):
        runs = [
            {
                "run_id": run_id,
                "report_date": date(2024, 1, day),
                "attempt": 1,
                "started_at": at(start),
                "outcome": outcome,
            }
            for run_id, (day, start, outcome) in enumerate(attempts, start=1)
        ]
        history = scheduled_report_history(
            spark, write_tables(tmp_path / name, feed, runs=runs), str(output)
        )
        return sorted(
            (row.report_date.day, row.run_id, row.all_users)
            for row in history.collect()
        )

    assert build_history("before") == [(11, 1, 1), (12, 2, 1)]
    mtimes_before = parquet_file_mtimes(
        output / "audience_as_published" / "report_date=2024-01-12"
    )
    attempts += [
        (11, "2024-01-14", "success"),
        (12, "2024-01-14", "failed"),
        (14, "2024-01-14 11:00", "failed"),
    ]
    assert build_history("after") == [(11, 3, 2), (12, 2, 1)]
    assert (
        parquet_file_mtimes(output / "audience_as_published" / "report_date=2024-01-12")
        == mtimes_before
    )


@pytest.mark.parametrize("last", [0, 1, 2, 3, 8, 1_000_001])
def test_last_journal_entry_is_found_in_logarithmic_probes(last):
    probes = []
    assert (
        find_last_consecutive(lambda number: probes.append(number) or number <= last)
        == last
    )
    assert len(probes) <= 2 * last.bit_length() + 1


def test_write_record_does_not_overwrite_existing_record(spark, output):
    location = Location(spark, str(output))
    location.write_record("note.json", {"city": "Ëlb"})
    with pytest.raises(OSError):
        location.write_record("note.json", {"city": "other"})
    assert location.read_record("note.json") == {"city": "Ëlb"}


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_df = new_scratch_dir(spark, "tidy").write_table(spark.range(3))
    with Scratch(spark, "tidy") as scratch:
        scratch.save(spark.range(1))
        result_df = scratch.result(scratch.save(spark.range(2)))
    assert len(list(checkpoint_dir.glob("footfall-tidy-*"))) == 2
    assert (result_df.count(), unrelated_df.count()) == (2, 3)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


@pytest.mark.parametrize(
    "job", [jobs.merge_landed_events, jobs.deduplicated_activity_store]
)
def test_event_write_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch, job
):
    logs_dir = write_tables(
        tmp_path / "logs", [view(user_id, "2024-01-10") for user_id in range(2000)]
    )
    monkeypatch.setattr(
        "footfall.session.TASK_BYTES",
        Path(logs_dir, "feed_actions.parquet").stat().st_size // 30,
    )
    assert (
        max_tasks_per_stage(
            spark,
            lambda: assert_matches_definition(
                job(spark, logs_dir), job.__name__, logs_dir
            ),
        )
        >= 30
    )


def test_initial_merge_shuffles_logs_once(spark, tmp_path):
    logs_dir = write_tables(
        tmp_path / "logs", [view(i % 19_000, "2024-01-10") for i in range(20_000)]
    )
    plans = capture_write_plans(
        spark, lambda: jobs.merge_landed_events(spark, logs_dir)
    )
    (initial_load_plan,) = [plan for plan in plans if "feed_actions.parquet" in plan]
    assert initial_load_plan.count("- Exchange ") == 1


@pytest.mark.parametrize("copies", [0, 2, 40])
def test_initial_load_deduplicates_edge_case_events_even_after_failure(
    spark, tmp_path, output, copies
):
    null_event = view(None, None, None, action=None, **dict.fromkeys(DEFAULT_PROFILE))
    # Spark's hash functions skip nulls, so the hashes of these two events collide.
    colliding = [
        view(1, "2024-01-10", country="A", city=None),
        view(1, "2024-01-10", country=None, city="A"),
    ]
    feed = [
        null_event,
        *colliding,
        view(1, "2024-01-10", city=""),
        view(1, None),
        view(None, "1969-12-31 23:59:59"),
    ]
    logs_dir = write_tables(
        tmp_path / "logs",
        feed * copies + [null_event] * copies**2,
        [message(1, None, None)] * copies,
    )
    with stopping(Snapshots, "publish"):
        jobs.merge_landed_events(spark, logs_dir, str(output))
    assert_matches_definition(
        jobs.merge_landed_events(spark, logs_dir, str(output)),
        "merge_landed_events",
        logs_dir,
    )
    events = read_activity(spark, logs_dir).select(*EVENT_KEY).distinct()
    assert_same_rows(
        rows(Location(spark, f"{output}/merged_events").read_table(events.schema)),
        rows(events),
    )


@pytest.mark.parametrize(
    ("threshold", "joins"),
    [("-1", {"SortMergeJoin": 1}), ("10m", {"BroadcastHashJoin": 2})],
)
def test_anti_join_is_null_safe_and_prefilters_existing_rows_only_when_broadcasting(
    spark, output, threshold, joins
):
    def create_table(name, values):
        return Location(spark, str(output / name)).write_table(
            spark.createDataFrame(values, "id long, city string")
        )

    known_keys = [(1, "X"), (1, None), (None, None)]
    new_keys = [(1, ""), (0, None), (None, "X")]
    incoming_df = create_table("offered", (known_keys + new_keys) * 2)
    existing_df = create_table("stored", known_keys * 2 + [(2, "X")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        unmatched_df = exclude_existing_keys(incoming_df, existing_df, ["id", "city"])
        plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(rows(unmatched_df), new_keys * 2)
    assert Counter(re.findall(r"\w+Join", plan)) == joins
