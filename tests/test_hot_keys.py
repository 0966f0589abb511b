"""Test data skew handling: results stay correct and the work for a hot key is split across tasks."""

from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, floor, zeroifnull

from footfall.functions.clock import moment
from footfall.functions.periods import to_event_date
from footfall.models.likes import build_like_examples
from footfall.operators.hot_keys import Running, join_skewed, with_preceding_aggregates
from footfall.operators.sessions import user_sessions
from footfall.plans.content import jobs
from footfall.plans.warehouse.seeding import deduplicate_by_date
from footfall.session import session_settings
from footfall.sinks.scratch import Scratch
from footfall.sources.activity import read_activity
from footfall.sources.tables import EVENT_KEY, FEED_ACTIONS
from tests.comparing import assert_matches_definition, assert_same_rows, rows
from tests.made_up import at, generate_edge_case_tables, view, write_rows, write_tables

# Lower the size thresholds so a few thousand rows trigger the same AQE skew handling as billions would on a cluster.
FORCE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def has_skew_join(df):
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("descending", [False, True])
def test_bucketed_running_aggregates_match_single_window(spark, descending):
    df = spark.range(600).selectExpr(
        "id % 3 AS key", "id", "IF(id % 37 < 30, NULL, hash(id) % 50) AS value"
    )
    order = desc("id") if descending else asc("id")
    window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = col("value")
    row_filter = col("id") % 50 < 9
    expected_df = df.select(
        "*",
        F.min(value).over(window),
        F.max(value).over(window),
        zeroifnull(F.sum(value).over(window)),
    )
    aggregates = {
        "least": Running.min(value),
        "greatest": Running.max(value),
        "sum": Running.sum(value),
    }
    actual_df = with_preceding_aggregates(
        df,
        ["key"],
        col("id"),
        floor(col("id") / 20),
        aggregates,
        descending,
        row_filter,
    )
    assert_same_rows(rows(actual_df), rows(expected_df.filter(row_filter)))


def test_join_skewed_splits_hot_key(spark):
    with session_settings(spark, FORCE_SKEW_JOIN_SETTINGS):
        skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
        )
        joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert sum(row["count"] for row in joined_df.collect()) == 10_000**2 + 20_000
        assert has_skew_join(joined_df)


@pytest.mark.parametrize("job", [jobs.author_reach, jobs.post_attention_decay])
def test_hot_post_uses_skew_join(spark, tmp_path, job):
    times = [
        at("2024-01-10") + timedelta(seconds=user * 7919 % 86_400)
        for user in range(20_000)
    ]
    feed = [
        view(user * 7919, time, 1 if user % 2 else user % 500)
        for user, time in enumerate(times)
    ]
    posts = [
        {"post_id": post, "author_id": post % 7, "published_at": at("2024-01-01")}
        for post in range(500)
    ]
    data_dir = write_tables(tmp_path, posts=posts)
    # AQE can only split a partition at map task output boundaries, so write the log as several files.
    (feed_dir := tmp_path / "feed_actions.parquet").unlink()
    for part in range(5):
        write_rows(feed_dir / f"{part}.parquet", FEED_ACTIONS, feed[part::5])
    with session_settings(spark, FORCE_SKEW_JOIN_SETTINGS):
        result_df = job(spark, data_dir)
        assert_matches_definition(result_df, job.__name__, data_dir)
        assert has_skew_join(result_df)


def test_hot_author_and_topic_use_skew_joins(spark):
    ids_df = spark.range(0, 20_000, numPartitions=5).selectExpr(
        "id", "xxhash64(id) AS post_id"
    )
    posts_df = ids_df.selectExpr(
        "post_id",
        "IF(id % 2 = 0, 0, id) AS author_id",
        "string(least(id % 99, 7)) AS topic",
    )
    viewed_at = moment(date(2024, 1, 25)).alias("viewed_at")
    pairs_df = ids_df.select(
        col("id").alias("user_id"), "post_id", viewed_at, viewed_at.alias("liked_at")
    )
    with Scratch(spark, "skewed") as scratch, session_settings(
        spark, FORCE_SKEW_JOIN_SETTINGS
    ):
        examples_df = build_like_examples(
            scratch.save(pairs_df),
            scratch.save(posts_df),
            date(2024, 1, 24),
            date(2024, 1, 31),
        )
        assert len(examples_df.collect()) == 20_000
        plan = examples_df._jdf.queryExecution().executedPlan().toString()
        assert "skew=true) [author_id" in plan and "skew=true) [topic" in plan


def test_sharded_sessions_count_each_post_once(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=4))
    sessions_df = user_sessions(
        read_activity(spark, data_dir), date(2024, 1, 31), rows_per_shard=2
    )
    assert_matches_definition(sessions_df, "user_sessions", data_dir)


def test_deduplication_balances_partitions_with_hot_date_hot_user_and_many_duplicates(
    spark, tmp_path, monkeypatch
):
    uniform_rows = [view(user, f"2024-01-{11 + user % 10}") for user in range(2000)]
    hot_rows = [view(1, "2024-01-10", post) for post in range(6000)]
    activity_df = read_activity(
        spark, write_tables(tmp_path, [*uniform_rows, *hot_rows, *hot_rows[:1] * 4000])
    )
    events_df = activity_df.select(*EVENT_KEY).withColumn("event_date", to_event_date())
    load_ratios = []
    original = type(events_df).repartitionById

    def spy_repartition(df, num_partitions, column):
        load_ratios.extend(
            row["count"] * num_partitions / 12_000
            for row in df.groupBy(column).count().collect()
        )
        return original(df, num_partitions, column)

    monkeypatch.setattr("footfall.session.TASK_BYTES", 50_000)
    monkeypatch.setattr(type(events_df), "repartitionById", spy_repartition)
    assert_same_rows(rows(deduplicate_by_date(events_df)), rows(events_df.distinct()))
    assert len(load_ratios) >= 20 and max(load_ratios) < 2
