"""Test sketches and samples against exact counts, on datasets large enough that the sketches must approximate."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from footfall.operators.sampling import user_panel
from footfall.plans.estimates import jobs
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from tests.comparing import assert_same_rows, rows, sql_rows
from tests.made_up import (
    generate_edge_case_tables,
    like,
    view,
    write_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write the edge-case logs plus up to 300,000 synthetic rows per log, covering roughly 100,000 users."""
    data_dir = tmp_path_factory.mktemp("crowd")
    tables = generate_edge_case_tables()
    synthetic_df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 91 = 1 THEN 8 ELSE pmod(xxhash64(id), 150000) END AS user_id",
        "TIMESTAMP_NTZ '2024-01-08 00:00:00' + INTERVAL 6 SECONDS * id AS time",
        "IF(id % 10 = 0, NULL, 'ads') AS source",
        "0 AS gender",
        "30 AS age",
        "'iOS' AS os",
        "IF(id % 50 = 0, NULL, 'A') AS country",
        "CASE WHEN id % 95 = 0 THEN 'Large' WHEN id % 210 = 1 THEN 'Small' ELSE concat('c', id % 9001) END AS city",
        "pmod(xxhash64(id, 1), 80000) AS post_id",
        "'view' AS action",
        "id AS receiver_id",
        "time + INTERVAL 1 SECOND * (pmod(xxhash64(id, 2), 1000000) - 1000) AS received_at",
    )
    for log, edge_rows, fraction in (
        (FEED_ACTIONS, tables["feed"], 1.0),
        (MESSAGE_ACTIONS, tables["messages"], 0.5),
    ):
        synthetic_df.sample(fraction, seed=0).select(*log.schema.names).write.parquet(
            log.path_in(str(data_dir))
        )
        write_rows(data_dir / f"{log.name}.parquet" / "odd.parquet", log, edge_rows)
    return str(data_dir)


def is_close(estimate, exact, scale=None):
    return estimate >= 0 and abs(estimate - exact) <= 0.05 * (
        exact if scale is None else scale
    )


def test_weekly_reach_is_within_tolerance(spark, crowd):
    exact_rows = sql_rows(
        crowd,
        """SELECT week, country, count(*), count(DISTINCT user_id), count(DISTINCT post_id)
           FROM {{counted_rows}} WHERE week < DATE '2024-01-29' GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in rows(jobs.approx_weekly_reach(spark, crowd))
    }
    assert len(estimates) == len(exact_rows)
    for week, country, actions, users, posts in exact_rows:
        action_count, users_estimate, posts_estimate = estimates[week, country]
        assert (
            action_count == actions
            and is_close(users_estimate, users)
            and is_close(posts_estimate, posts)
        )


def test_rolling_active_users_are_within_tolerance_and_ignore_duplicates(
    spark, crowd, tmp_path
):
    daily = sql_rows(
        crowd,
        "SELECT source, day, list(DISTINCT user_id) FROM {{counted_rows}} GROUP BY ALL",
    )
    estimates = rows(jobs.approx_rolling_active_users(spark, crowd))
    assert len(estimates) == len(daily)
    for source, end, *window_estimates in estimates:
        for estimate, days in zip(window_estimates, (7, 30, math.inf)):
            audiences = [
                users
                for channel, day, users in daily
                if channel == source and 0 <= (end - day).days < days
            ]
            assert is_close(estimate, len(set().union(*audiences)))

    for log in (FEED_ACTIONS, MESSAGE_ACTIONS):
        log_df = log.read_in(spark, crowd)
        log_df.union(log_df.sample(0.3, seed=1)).repartition(3).write.parquet(
            log.path_in(str(tmp_path))
        )
    assert_same_rows(
        rows(jobs.approx_rolling_active_users(spark, str(tmp_path))), estimates
    )


def test_pairwise_audience_overlap_is_within_tolerance(spark, crowd):
    exact_rows = sql_rows(
        crowd,
        """SELECT week, service, list(DISTINCT user_id)
           FROM {{counted_rows}} WHERE user_id <> 0 AND week < DATE '2024-01-29' GROUP BY ALL""",
    )
    audiences = {(week, service): set(users) for week, service, users in exact_rows}
    estimates = rows(jobs.approx_audience_overlap(spark, crowd))
    assert sorted((row[:2], row[2:4]) for row in estimates) == list(
        combinations(sorted(audiences), 2)
    )
    for *pair, union_estimate, intersection_estimate in estimates:
        first = audiences[tuple(pair[:2])]
        second = audiences[tuple(pair[2:])]
        assert is_close(union_estimate, len(first | second))
        assert is_close(
            intersection_estimate, len(first & second), scale=len(first | second)
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, crowd):
    exact_rows = sql_rows(
        crowd,
        """SELECT service, os, list(epoch_us(received_at) - epoch_us(time))
           FROM {{combined_activity}} WHERE time IS NOT NULL GROUP BY ALL""",
    )
    groups = {
        (service, os): sorted(micros // 10**6 for micros in delays)
        for service, os, delays in exact_rows
    }
    estimates = rows(jobs.approx_arrival_delay_quantiles(spark, crowd))
    assert len(estimates) == len(groups)
    for service, os, count, *quantiles in estimates:
        delays, tolerance = groups[service, os], 0.0005 * count + 1
        assert count == len(delays) and quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99, 0.999), quantiles):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters_are_found_within_error_bounds(spark, crowd):
    heavy_hitters = rows(jobs.approx_heavy_hitters(spark, crowd))
    assert {("user_id", "7"), ("city", "Large")} <= {row[:2] for row in heavy_hitters}
    for dimension in ("user_id", "post_id", "city"):
        query = f"SELECT {dimension}::VARCHAR, count(*) FROM feed_actions WHERE {dimension} IS NOT NULL GROUP BY 1"
        counts = dict(sql_rows(crowd, query))
        exact_total = sum(counts.values())
        items = {
            item: metrics for name, item, *metrics in heavy_hitters if name == dimension
        }
        assert {
            item for item, count in counts.items() if count >= 0.01 * exact_total
        } <= set(items)
        for item, (estimate, total_rows) in items.items():
            assert total_rows == exact_total
            assert abs(estimate - counts[item]) <= 0.005 * exact_total <= counts[item]


def test_user_panel_samples_ten_percent_of_users_with_full_history(
    spark, crowd, tmp_path
):
    histories = sql_rows(
        crowd,
        """SELECT user_id, count(*) FILTER (service = 'feed'), count(*) FILTER (service = 'messages'), 10
           FROM {{combined_activity}} WHERE user_id IS NOT NULL GROUP BY user_id""",
    )
    panel = rows(jobs.user_panel_sample(spark, crowd, str(tmp_path)))
    assert set(panel) <= set(histories)
    assert abs(len(panel) - len(histories) / 10) <= 1.2 * math.sqrt(len(histories))
    for log in (FEED_ACTIONS, MESSAGE_ACTIONS):
        assert (
            spark.read.parquet(log.path_in(str(tmp_path / "user_panel"))).schema
            == log.schema
        )

    sampled_ids = {
        row.user_id
        for row in user_panel(spark.range(150_000).toDF("user_id"), 0.1).collect()
    }
    assert {row[0] for row in panel if 0 <= row[0] < 150_000} == sampled_ids & {
        row[0] for row in histories
    }


def test_like_rate_intervals_match_user_level_bootstrap(spark, tmp_path):
    rng = np.random.default_rng(0)
    feed = []
    groups = {}
    for weeks_back, size in enumerate((9, 10, 40, 400)):
        week = date(2024, 1, 22) - timedelta(weeks=weeks_back)
        views = np.append(rng.geometric(0.2, size - 1), 150)
        groups[week] = views, rng.binomial(views, rng.beta(2, 6, size))
        for user, (view_count, like_count) in enumerate(zip(*groups[week])):
            feed += [view(user, str(week))] * view_count + [
                like(user, str(week))
            ] * like_count
        feed += [
            like(-1, str(week)),
            view(None, str(week)),
            view(-2, str(week), source="referral"),
        ]

    data_dir = write_tables(tmp_path, feed)
    intervals = rows(jobs.like_rate_bootstrap(spark, data_dir))
    assert sorted(row[2] for row in intervals) == [10, 40, 400]
    for week, _, num_users, rate, low, high in intervals:
        views, likes = groups[week]
        indices = rng.integers(num_users, size=(20_000, num_users))
        bounds = np.quantile(
            likes[indices].sum(axis=1) / views[indices].sum(axis=1),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert rate == likes.sum() / views.sum()
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert sorted(rows(jobs.like_rate_bootstrap(spark, data_dir))) == sorted(intervals)
