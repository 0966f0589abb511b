"""Tests for model accuracy on held-out days and for leakage of holdout data into predictions."""

import random
from datetime import date, datetime

import numpy as np
import pytest

from footfall.models.churn import build_churn_examples
from footfall.plans.predictions import jobs
from footfall.session import run_concurrently
from footfall.sources.activity import read_activity
from tests import brute_force
from tests.comparing import assert_same_rows, rows, sql_rows
from tests.made_up import at, generate_population_tables, view, write_tables


@pytest.fixture
def run_thrice(spark, sample_dir, tmp_path):
    """Run a job on synthetic data, on the sample dataset, and on a perturbed copy of the synthetic data.

    The perturbed copy drops every second row from the start of the holdout period and reverses the feed's row
    order. Each run returns its data directory, output directory and result rows.
    """

    def run(job, holdout_start):
        tables = generate_population_tables()
        perturbed = {
            log: [
                row
                for i, row in enumerate(tables[log])
                if i % 2 or (row["time"] or datetime.min) < holdout_start
            ]
            for log in ("feed", "messages")
        }
        data_dirs = {
            "made_up": write_tables(tmp_path / "made_up", **tables),
            "sample": sample_dir("sf0.01"),
            "other": write_tables(
                tmp_path / "other",
                perturbed["feed"][::-1],
                perturbed["messages"],
                tables["posts"],
            ),
        }

        def run_on_dataset(name):
            output_dir = tmp_path / f"{name}_output"
            return (
                data_dirs[name],
                output_dir,
                rows(job(spark, data_dirs[name], output_dir=str(output_dir))),
            )

        return run_concurrently(spark, run_on_dataset, data_dirs)

    return run


def stored(spark, path, key_column):
    return {row[key_column]: row for row in spark.read.parquet(str(path)).collect()}


def rows_without_ground_truth(run):
    """Return a run's result rows without the third column, which holds the ground truth."""
    return {row[:2] + row[3:] for row in run[-1]}


def test_churn_model_beats_idle_days_baseline_without_leakage(spark, run_thrice):
    synthetic, sample, perturbed = run_thrice(jobs.churn_prediction, at("2024-01-17"))
    assert rows_without_ground_truth(perturbed) == rows_without_ground_truth(synthetic)
    expected_sql = """SELECT user_id, DATE '2024-01-17' - max(day) FILTER (day < DATE '2024-01-17') AS idle_days,
                      max(day) < DATE '2024-01-17'
               FROM {{counted_rows}} GROUP BY user_id HAVING idle_days <= 14"""
    # On the synthetic data, even the true probabilities beat the idle-days baseline by only 0.02 AUC.
    for (data_dir, output_dir, result), min_auc_gain in (
        (synthetic, 0),
        (sample, 0.03),
    ):
        assert_same_rows([row[:3] for row in result], sql_rows(data_dir, expected_sql))
        _, idle_days, churned, probabilities = zip(*result)
        auc = brute_force.area_under_roc(churned, probabilities)
        assert auc > brute_force.area_under_roc(churned, idle_days) + min_auc_gain
        assert abs(np.mean(probabilities) - np.mean(churned)) < 0.1
        reported = stored(spark, output_dir / "churn_quality", "score")[
            "churn_probability"
        ]
        assert reported.area_under_roc == pytest.approx(auc, abs=1e-9)


def test_churn_features_use_full_history_but_ignore_invalid_timestamps(spark, tmp_path):
    feed = [
        view(1, "1970-01-01", received_at="2024-01-02"),
        view(1, "2023-01-17"),
        view(1, "2024-01-16"),
    ]
    examples = build_churn_examples(
        read_activity(spark, write_tables(tmp_path, feed)), [date(2024, 1, 17)], 14
    )
    assert rows(examples.select("idle_days", "tenure", "active_days")) == [(1, 365, 2)]


def test_like_model_meets_min_auc_and_is_calibrated_without_leakage(spark, run_thrice):
    synthetic, sample, perturbed = run_thrice(jobs.like_prediction, at("2024-01-24"))
    assert (
        set()
        < rows_without_ground_truth(perturbed)
        < rows_without_ground_truth(synthetic)
    )
    expected_sql = """SELECT user_id, post_id, count(*) FILTER (action = 'like') > 0
               FROM {{counted_rows}} WHERE post_id IS NOT NULL GROUP BY ALL
               HAVING min(day) FILTER (action = 'view') >= DATE '2024-01-24'"""
    for data_dir, output_dir, result in (synthetic, sample):
        assert_same_rows([row[:3] for row in result], sql_rows(data_dir, expected_sql))
        _, _, liked, probabilities = zip(*result)
        auc = brute_force.area_under_roc(liked, probabilities)
        assert auc >= 0.57
        assert abs(np.mean(probabilities) - np.mean(liked)) < 0.05
        reported = stored(spark, output_dir / "like_quality", "score")[
            "like_probability"
        ]
        assert reported.area_under_roc == pytest.approx(auc, abs=1e-9)


def test_forecast_beats_previous_week_baseline_without_leakage(spark, run_thrice):
    synthetic, sample, perturbed = run_thrice(
        jobs.active_users_forecast, at("2024-01-24")
    )
    assert rows_without_ground_truth(perturbed) == rows_without_ground_truth(synthetic)
    expected_sql = """SELECT country, event_date, count(DISTINCT user_id) FILTER (day = event_date),
                      count(DISTINCT user_id) FILTER (day = event_date - 7)
               FROM (SELECT *, DATE '2024-01-24' + unnest(range(7))::INTEGER AS event_date FROM {{counted_rows}})
               GROUP BY ALL HAVING bool_or(day BETWEEN DATE '2023-12-27' AND DATE '2024-01-23')"""
    for data_dir, output_dir, result in (synthetic, sample):
        assert_same_rows([row[:4] for row in result], sql_rows(data_dir, expected_sql))
        actual, previous_week, forecast = np.array([row[2:] for row in result]).T
        assert forecast.min() >= 0
        assert np.abs(forecast - actual).sum() < np.abs(previous_week - actual).sum()
        reported = stored(spark, output_dir / "forecast_errors", "method")[
            "forecast_users"
        ]
        assert reported.absolute_error == pytest.approx(np.abs(forecast - actual).sum())


def test_clusters_are_compact_and_deterministic(spark, run_thrice):
    synthetic, sample, reordered = run_thrice(
        jobs.user_behaviour_clusters, at("2024-01-31")
    )
    assert_same_rows(reordered[-1], synthetic[-1])
    expected_sql = """SELECT user_id, count(*) FILTER (action = 'view'), count(*) FILTER (action = 'like'),
                      count(*) FILTER (service = 'messages'), count(DISTINCT day)
               FROM {{counted_rows}} GROUP BY user_id"""
    for data_dir, output_dir, result in (synthetic, sample):
        assert_same_rows([row[:5] for row in result], sql_rows(data_dir, expected_sql))
        points, labels = np.log1p([row[1:5] for row in result]), np.array(
            [row[5] for row in result]
        )
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        distances = brute_force.squared_distances(points, centroids)
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
        assert distances[
            np.arange(len(points)), labels
        ].sum() <= 1.1 * brute_force.min_k_means_cost(points, 5)
        for cluster, row in stored(
            spark, output_dir / "behaviour_clusters", "cluster"
        ).items():
            assert row.users == np.sum(labels == cluster) and row[2:6] == pytest.approx(
                centroids[cluster]
            )


def test_clustering_handles_fewer_points_than_clusters(spark, tmp_path):
    feed = [view(1, "2024-01-10"), view(2, "2024-01-11"), *[view(3, "2024-01-10")] * 9]
    clustered = jobs.user_behaviour_clusters(spark, write_tables(tmp_path, feed))
    assert sorted(rows(clustered.select("user_id", "cluster"))) == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_adjusted_channel_effect_removes_confounding_by_country(spark, tmp_path):
    # Paid users' retention is 10 percentage points lower, and most come from a country where it is 40 lower for all.
    rng, feed = random.Random(0), []
    for user_id in range(6000):
        country = rng.choice(["Loyal", None])
        is_paid = rng.random() < (0.2 if country else 0.8)
        is_retained = rng.random() < (0.7 if country else 0.3) - 0.1 * is_paid
        profile = {
            "source": "ads" if is_paid else "organic",
            "country": country,
            "age": rng.randrange(15, 50),
        }
        feed += [
            view(user_id, day, **profile)
            for day in ("2024-01-20", "2024-01-21")[: 1 + is_retained]
        ]

    effects = {
        row.n_days: row
        for row in jobs.channel_effect_adjusted(
            spark, write_tables(tmp_path, feed)
        ).collect()
    }
    assert set(effects) == {1, 7}
    day_one = effects[1]
    assert day_one.ads_users + day_one.organic_users == 6000
    assert day_one.raw_gap == pytest.approx(-0.34, abs=0.03)
    assert day_one.gap_low < -0.1 < day_one.gap_high < 0
    assert day_one.standard_error == pytest.approx(0.016, abs=0.003)
    assert (effects[7].adjusted_gap, effects[7].remaining_share) == (0, None)
