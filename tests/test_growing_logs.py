"""Test incremental jobs that run repeatedly against the same output directory as new log rows arrive."""

from datetime import date, datetime

import pytest

from footfall.definitions import load_sql_definition
from footfall.plans.estimates.jobs import approx_rolling_active_users
from footfall.plans.report.jobs import daily_report_incremental
from footfall.plans.warehouse.jobs import (
    LOAD_CUTOFFS,
    combined_activity,
    dated_log_store,
    user_days_incremental,
)
from footfall.sinks.dated import DatedTable
from footfall.streaming.jobs import stream_weekly_engagement
from tests.comparing import assert_matches_definition, assert_same_rows, rows, sql_rows
from tests.made_up import generate_edge_case_tables, message, view, write_tables
from tests.stopping import parquet_file_mtimes, stopping

TIED_TIMESTAMP = datetime(2024, 1, 23, 9, 30)


@pytest.fixture
def grow(tmp_path):
    """Return a helper that writes one of three successive log snapshots to the data directory.

    In the first, the feed has only some of the rows received in its latest second, and the message log lags by
    days. In the second, both logs have every row for that second, including duplicates of existing rows.
    """
    tables = generate_edge_case_tables(seed=5, bursts=150)
    tied = {
        "feed": [
            view(500, TIED_TIMESTAMP),
            view(500, TIED_TIMESTAMP),
            view(501, "2024-01-10", received_at=TIED_TIMESTAMP),
        ],
        "messages": [message(500, TIED_TIMESTAMP)],
    }

    def rows_before(log, cutoff):
        return [row for row in tables[log] if row["received_at"] < cutoff]

    snapshots = [
        {
            "feed": rows_before("feed", TIED_TIMESTAMP) + tied["feed"][:1],
            "messages": rows_before("messages", datetime(2024, 1, 12)),
        },
        {log: rows_before(log, TIED_TIMESTAMP) + tied[log] for log in tied},
        {log: tables[log] + tied[log] for log in tied},
    ]
    return lambda snapshot_index: write_tables(
        tmp_path / "data", **snapshots[snapshot_index]
    )


@pytest.mark.parametrize(
    ("job", "settings"),
    [(daily_report_incremental, {}), (stream_weekly_engagement, {"batches": 1})],
)
def test_each_incremental_run_matches_full_rebuild(
    spark, tmp_path, grow, job, settings
):
    for data_dir in map(grow, range(3)):
        result_df = job(
            spark, data_dir, output_dir=str(tmp_path / "output"), **settings
        )
        assert_matches_definition(result_df, job.__name__, data_dir)


def test_incrementally_updated_sketches_match_full_rebuild(spark, tmp_path, grow):
    for index, day in enumerate((12, 24, 31)):
        estimates_df = approx_rolling_active_users(
            spark, grow(index), date(2024, 1, day), str(tmp_path / "output")
        )
    assert_same_rows(
        rows(estimates_df), rows(approx_rolling_active_users(spark, grow(2)))
    )


def test_user_days_stay_correct_after_timestamp_ties_crash_and_new_cutoff(
    spark, tmp_path, grow
):
    output = tmp_path / "output"
    data_dir = grow(0)
    assert_matches_definition(
        user_days_incremental(spark, data_dir, str(output)),
        "user_days_incremental",
        data_dir,
    )
    with stopping(DatedTable, "replace_dates", after=True):
        user_days_incremental(spark, grow(1), str(output))
    assert_matches_definition(
        user_days_incremental(spark, data_dir, str(output)),
        "user_days_incremental",
        data_dir,
    )

    def run_with_cutoff(day):
        return user_days_incremental(
            spark,
            grow(2),
            str(output),
            [*LOAD_CUTOFFS, date(2024, 1, day)],
            (4, 1, 2, 3),
        )

    with pytest.raises(ValueError, match="cannot be cut anew"):
        run_with_cutoff(20)
    query = "SELECT user_id, service, time::DATE FROM {{combined_activity}} WHERE received_at >= '2024-01-26'"
    late_keys = set(sql_rows(data_dir, query))
    expected = sql_rows(data_dir, load_sql_definition("user_days_incremental"))
    assert_same_rows(
        rows(run_with_cutoff(26)),
        [(*row[:-1], 4 if row[:3] in late_keys else row[-1]) for row in expected],
    )
    mtimes = [
        parquet_file_mtimes(partition)
        for partition in sorted(output.glob("user_days/event_date=*"))
    ]
    run_with_cutoff(26)
    assert [
        parquet_file_mtimes(partition)
        for partition in sorted(output.glob("user_days/event_date=*"))
    ] == mtimes


def test_log_store_is_append_only_and_exactly_once_after_timestamp_ties_and_crash(
    spark, tmp_path, grow
):
    def ingest_snapshot(snapshot_index):
        dated_log_store(
            spark,
            data_dir := grow(snapshot_index),
            str(tmp_path),
            earlier_runs=(),
            repeats=0,
        )
        return data_dir

    ingest_snapshot(0)
    initial_mtimes = parquet_file_mtimes(tmp_path / "logs")
    with stopping(
        DatedTable, "append", when=lambda table, _: "post_id" in table.schema.names
    ):
        ingest_snapshot(1)
    data_dir = ingest_snapshot(2)
    assert_matches_definition(
        combined_activity(spark, str(tmp_path / "logs")), "combined_activity", data_dir
    )
    assert initial_mtimes.items() < parquet_file_mtimes(tmp_path / "logs").items()
