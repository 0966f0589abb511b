"""Tests for the physical plan properties that jobs need in order to scale to large logs."""

import inspect
import re
from datetime import date, datetime

import pytest

from footfall.catalog import discover_jobs
from footfall.functions.periods import to_event_date, filter_by_received_time
from footfall.operators import audience, content, demographics, retention, weekly
from footfall.session import session_settings
from footfall.sources.activity import read_activity
from footfall.sources.tables import FEED_ACTIONS, FEED_POSTS, MESSAGE_ACTIONS
from tests.comparing import assert_matches_definition, assert_same_rows, rows
from tests.made_up import generate_edge_case_tables, write_tables
from tests.tasks import max_tasks_per_stage

TODAY = date(2024, 1, 31)
JOBS = discover_jobs()

# Lazy jobs neither write output nor iterate, so the plan of their result covers all of their work.
ITERATIVE_JOB_PREFIXES = ("messenger_", "invitation_chains", "channel_effect_adjusted")
LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
    and not name.startswith(ITERATIVE_JOB_PREFIXES)
]


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("plain"), **generate_edge_case_tables())


@pytest.fixture(scope="module")
def dated_dir(spark, data_dir, tmp_path_factory):
    """Write the same tables as ``data_dir``, with only the feed log partitioned by event date."""
    partitioned_dir = write_tables(
        tmp_path_factory.mktemp("dated"), **generate_edge_case_tables()
    )
    feed = FEED_ACTIONS.read_in(spark, data_dir).withColumn(
        "event_date", to_event_date()
    )
    feed.write.partitionBy("event_date").mode("overwrite").parquet(
        FEED_ACTIONS.path_in(partitioned_dir)
    )
    return partitioned_dir


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cross_join_global_window_or_row_wise_python_udf(
    spark, data_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, data_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in exchange_child


@pytest.mark.parametrize(
    ("metric", "columns", "shuffles"),
    [
        (audience.audience_overlap, "user_id time", 2),
        (weekly.weekly_new_users, "user_id time source", 2),
        (retention.cohort_retention, "user_id time source", 3),
        (weekly.weekly_actions, "user_id time", 1),
        (weekly.weekly_posts, "time post_id", 2),
        (weekly.weekly_engagement, "user_id time post_id", 2),
    ],
)
def test_metric_scans_each_log_once_with_column_pruning_and_pushdown(
    spark, data_dir, metric, columns, shuffles
):
    plan = get_physical_plan(metric(read_activity(spark, data_dir), TODAY))
    scans = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    assert len(scans) <= 2 and all("LessThan(time," in filters for filters, _ in scans)
    assert {
        name for _, schema in scans for name in re.findall(r"(\w+):", schema)
    } == set(columns.split())
    assert "Join" not in plan
    assert len(re.findall("Exchange (?!rangepartitioning)", plan)) <= shuffles


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("like_attribution", 1),
        ("message_reply_times", 1),
        ("retention_by_segment", 2),
        ("session_step_flows", 2),
        ("top_cities_per_country", 2),
        ("user_sessions", 3),
        ("weekly_restatements", 2),
    ],
)
def test_plan_branches_reuse_scans(spark, data_dir, name, scans):
    result = JOBS[name](spark, data_dir)
    result.collect()
    assert (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("FileScan")
        == scans
    )


def test_automated_accounts_reuses_exchange_for_total(spark, data_dir):
    result = JOBS["automated_accounts"](spark, data_dir)
    result.collect()
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(user_id#\w+, time#",
        get_physical_plan(result),
    )


def test_top_cities_limit_is_applied_before_shuffle(spark, data_dir):
    cells = demographics.count_users_by_cell(read_activity(spark, data_dir))
    assert re.search(
        r"WindowGroupLimit .* 15, Partial",
        get_physical_plan(demographics.demographic_report(cells)),
    )


@pytest.mark.parametrize("name", ["cohort_retention", "daily_metric_changes"])
def test_job_over_recent_days_prunes_date_partitions(spark, data_dir, dated_dir, name):
    result = JOBS[name](spark, dated_dir)
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date#\d+ >= ", get_physical_plan(result)
    )
    assert_matches_definition(result, name, data_dir)


def test_event_date_partitioning_does_not_change_report(spark, data_dir, dated_dir):
    assert_matches_definition(
        JOBS["daily_report_incremental"](spark, dated_dir), "daily_report", data_dir
    )


@pytest.mark.parametrize(
    "end",
    [date(2024, 1, 24), datetime(2024, 1, 24, 0, 0, 0, 1), datetime(2024, 1, 23, 11)],
)
def test_received_date_partitioning_does_not_change_batch(spark, data_dir, end):
    feed = FEED_ACTIONS.read_in(spark, data_dir)
    start = datetime(2024, 1, 17, 11)
    partitioned = filter_by_received_time(
        feed.withColumn("received_date", to_event_date("received_at")), start, end
    )
    assert_same_rows(
        rows(partitioned.drop("received_date")),
        rows(filter_by_received_time(feed, start, end)),
    )


def test_author_reach_parallelism_scales_with_input_size(spark, data_dir, monkeypatch):
    def run_author_reach():
        assert_matches_definition(
            JOBS["author_reach"](spark, data_dir), "author_reach", data_dir
        )

    monkeypatch.setattr(
        "footfall.session.TASK_BYTES", FEED_ACTIONS.size_in(spark, data_dir) // 30
    )
    assert max_tasks_per_stage(spark, run_author_reach) >= 30


def test_author_reach_has_no_cross_join_single_partition_exchange_or_python_udf(
    spark, data_dir
):
    tables = [
        table.read_in(spark, data_dir)
        for table in (FEED_POSTS, FEED_ACTIONS, MESSAGE_ACTIONS)
    ]
    plan = get_physical_plan(content.author_reach(*tables, TODAY))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition",
        plan,
    )
