"""Tests for publishing the daily report: reruns, retries, restarts and incremental state."""

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, rand, udf

from footfall.plans.report import jobs, publishing
from footfall.plans.report.publishing import ReportState, RetryPolicy, write_report
from footfall.plans.report.sections import Section
from footfall.plans.report.store import ReportStore
from footfall.sinks.files import Journal, Location
from footfall.sources.activity import read_activity
from footfall.sources.columns import MissingColumnsError
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from tests.comparing import assert_matches_definition, rows
from tests.made_up import generate_edge_case_tables, message, view, write_tables
from tests.stopping import parquet_file_mtimes, stopping

TODAY = date(2024, 1, 31)
MONDAY = date(2024, 1, 29)
NO_RETRIES = RetryPolicy(count=0)


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(Location(spark, str(tmp_path / "reports")))


@pytest.fixture
def sections_of(spark):
    """Return a factory that builds three small sections with every metric set to the given value."""

    def build(value, length=1):
        base_df = spark.range(0, length, numPartitions=1).selectExpr(
            "DATE '2024-01-22' AS week", f"{value} AS n"
        )
        tables = {
            "demographic_report": [
                "'os' AS dimension",
                "'iOS' AS category",
                "n AS users",
            ],
            "weekly_new_users": [
                "week AS reg_week",
                "'ads' AS source",
                "n AS new_users",
            ],
            "weekly_engagement": ["week AS event_week", "n AS actions", "n AS posts"],
        }
        return [
            Section(i, table, base_df.selectExpr(*exprs))
            for i, (table, exprs) in enumerate(tables.items(), 1)
        ]

    return build


def make_failing_section(section):
    """Return a copy of the section that fails inside a Spark task when evaluated."""
    failing_assertion = assert_true(rand() < 0, "stopped by the test")
    return replace(section, table_rows=section.rows.filter(failing_assertion.isNull()))


def values(store, report_date):
    return [
        row.value for row in store.figures(report_date).orderBy("position").collect()
    ]


def read_new_users_from_parquet(store):
    table = store.location / "weekly_new_users"
    return [row.new_users for row in table.spark.read.parquet(table.path).collect()]


def test_rerun_overwrites_only_its_own_date_even_when_empty(store, sections_of):
    write_report(sections_of(1), store, MONDAY)
    write_report(sections_of(2), store, TODAY)
    write_report(sections_of(3), store, TODAY)
    assert values(store, TODAY) == [3, 3, 3, 3]
    write_report(sections_of(4, length=0), store, TODAY)
    assert values(store, TODAY) == []
    assert values(store, MONDAY) == [1, 1, 1, 1]


def test_published_table_is_plain_parquet_partitioned_by_report_date(
    spark, store, sections_of
):
    write_report(sections_of(1), store, MONDAY)
    write_report(sections_of(2), store, TODAY)
    table = spark.read.parquet((store.location / "weekly_new_users").path)
    assert sorted(rows(table.select("report_date", "new_users"))) == [
        (MONDAY, 1),
        (TODAY, 2),
    ]


def test_sections_are_logged_in_order(store, sections_of, caplog):
    with caplog.at_level(logging.INFO, logger="footfall"):
        write_report(sections_of(1), store, TODAY)
    assert [
        record.args[0] for record in caplog.records if "published" in record.msg
    ] == [1, 2, 3]


def test_restart_resumes_from_failed_section(store, sections_of, tmp_path):
    first, second, third = sections_of(1)
    with pytest.raises(Exception, match="stopped by the test"):
        write_report(
            [first, make_failing_section(second), third],
            store,
            TODAY,
            retries=NO_RETRIES,
        )
    assert store.published_by(TODAY) == {1: 1}

    mtimes_before = parquet_file_mtimes(tmp_path / "reports" / first.table)
    write_report(sections_of(2), store, TODAY, resume=True)
    assert store.published_by(TODAY) == {1: 1, 2: 2, 3: 2}
    assert values(store, TODAY) == [1, 2, 2, 2]
    assert parquet_file_mtimes(tmp_path / "reports" / first.table) == mtimes_before


def test_rerun_does_not_publish_uncommitted_section(store, sections_of):
    write_report(sections_of(1), store, TODAY)
    with stopping(
        ReportStore, "record", when=lambda _, day, section, start: section.position == 2
    ):
        write_report(sections_of(2), store, TODAY, retries=NO_RETRIES)
    assert values(store, TODAY) == [2, 1, 1, 1]
    assert read_new_users_from_parquet(store) == [1]


def test_failed_rerun_leaves_previous_report_intact_until_resumed(store, sections_of):
    write_report(sections_of(1), store, TODAY)
    first, second, third = sections_of(2)
    with pytest.raises(Exception, match="stopped by the test"):
        write_report(
            [first, second, make_failing_section(third)],
            store,
            TODAY,
            retries=NO_RETRIES,
        )
    assert (values(store, TODAY), read_new_users_from_parquet(store)) == (
        [1, 1, 1, 1],
        [1],
    )
    write_report(sections_of(3), store, TODAY, resume=True)
    assert (values(store, TODAY), read_new_users_from_parquet(store)) == (
        [3, 3, 3, 3],
        [3],
    )


def test_restart_completes_interrupted_move_of_committed_section(store, sections_of):
    write_report(sections_of(1), store, TODAY)
    with stopping(
        Location, "move_to", when=lambda _, target: "/weekly_new_users/" in target.path
    ):
        write_report(sections_of(2), store, TODAY, retries=NO_RETRIES)
    assert values(store, TODAY) == [2, 2, 1, 1]
    write_report(sections_of(3), store, TODAY, resume=True)
    assert (values(store, TODAY), read_new_users_from_parquet(store)) == (
        [2, 2, 3, 3],
        [2],
    )


def test_report_with_custom_settings_scans_catalog_tables_at_most_three_times(
    spark, tmp_path
):
    feed = [
        view(1, "2024-01-01", source="tv"),
        view(1, "2024-01-26", source="tv"),
        view(2, "2024-01-20", age=60),
    ]
    data_dir = write_tables(tmp_path, feed, [message(3, "2024-01-20", city="Y")])
    output = str(tmp_path / "reports")
    rows_read = spark.sparkContext.accumulator(0)
    count_read_udf = udf(lambda user_id: rows_read.add(1) is None, "boolean")
    for table in (FEED_ACTIONS, MESSAGE_ACTIONS):
        table.read_in(spark, data_dir).filter(
            count_read_udf("user_id")
        ).createOrReplaceTempView(table.name)

    jobs.daily_report(spark, data_dir, output_dir=output)
    metrics = jobs.daily_report(
        spark,
        "table:",
        TODAY,
        output,
        ["tv"],
        lookback_days=29,
        top_n=1,
        age_edges=[50],
    )
    assert sorted(
        row[3:] for row in rows(metrics) if row[1] == 4 or row[3] in ("age", "city")
    ) == [
        ("age", "0-49", "users", 2),
        ("age", "50+", "users", 1),
        ("city", "X", "users", 2),
        ("tv", "2024-01-01", "d0", 1),
        ("tv", "2024-01-01", "d25", 1),
    ]
    assert rows(spark.read.parquet(f"{output}/retention_matrix").select("source")) == [
        ("tv",)
    ]
    assert rows_read.value <= 3 * 4


def test_failed_section_is_retried_twice_five_minutes_apart(
    store, sections_of, monkeypatch
):
    delays = []
    monkeypatch.setattr(publishing, "sleep", delays.append)
    with pytest.raises(Exception, match="stopped by the test"):
        write_report([make_failing_section(sections_of(1)[0])], store, TODAY)
    assert delays == [300, 300]


def test_retries_stop_after_first_success():
    outcomes = [None, None, OSError("the store is busy")]

    def flaky_step():
        if error := outcomes.pop():
            raise error

    RetryPolicy(pause=timedelta(0)).run(flaky_step, "a step")
    assert outcomes == [None]


def test_missing_column_fails_report_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    path = MESSAGE_ACTIONS.path_in(data_dir)
    pq.write_table(pq.read_table(path).drop_columns(["source"]), path)
    with pytest.raises(MissingColumnsError):
        jobs.daily_report(spark, data_dir, output_dir=str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_incremental_report_is_unaffected_by_batch_cutoffs_replays_and_failures(
    spark, store, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables(seed=2))
    activity = read_activity(spark, data_dir)
    state = ReportState(store.location / "_state")
    for cutoff in (
        datetime(2024, 1, 10),
        datetime(2024, 1, 22, 11),
        datetime(2024, 1, 22, 11),
        datetime(2024, 1, 3),
    ):
        state.advance(activity, cutoff.date(), cutoff)
    with stopping(Journal, "append"):
        state.advance(activity, TODAY)
    state.advance(activity, TODAY)
    state.advance(activity, TODAY)

    write_report(state.sections(TODAY), store, TODAY)
    assert_matches_definition(store.figures(TODAY), "daily_report", data_dir)
    with pytest.raises(ValueError, match="moved past"):
        state.sections(MONDAY)
