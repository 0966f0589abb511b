"""Tests for the report metrics on eleven synthetic rows, with expected values computed by hand."""

from datetime import date

import pytest

from footfall.functions.periods import DateRange
from footfall.operators import audience, demographics, retention, weekly
from footfall.plans.report.sections import build_report_tables
from footfall.sources.activity import read_activity
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from tests.comparing import assert_same_rows, rows
from tests.made_up import generate_edge_case_tables, message, view, write_tables

TODAY = date(2024, 1, 31)


def january(day):
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    user2_profile = {"gender": 1, "os": "Android", "country": "B"}
    user3_profile = {
        "source": "organic",
        "gender": 1,
        "age": 39,
        "country": "B",
        "city": "Z",
    }
    feed = [
        view(1, "2024-01-07 23:59:59", 10, age=19),
        view(1, "2024-01-10 00:00:00", 10, age=19),
        view(1, "2024-01-11 09:00:00", 10, age=19),
        view(1, "2024-01-11 09:05:00", 11, age=19),
        view(2, "2024-01-08 00:00:00", 11, source="organic", age=20, **user2_profile),
        view(2, "2024-01-22 12:00:00", 12, age=21, **user2_profile),
        view(
            0, "2024-01-29 08:00:00", 12, source="organic", gender=2, age=40, city="Y"
        ),
        view(4, "2024-01-31 00:00:00", 13, source="organic", age=35, city="Y"),
    ]
    messages = [
        message(1, "2024-01-11 10:00:00", age=19),
        message(3, "2024-01-28 23:59:59", **user3_profile),
        message(3, "2024-01-30 23:59:59", os="Android", **user3_profile),
    ]
    return write_tables(tmp_path_factory.mktemp("eleven"), feed, messages)


@pytest.fixture(scope="module")
def activity(spark, data_dir):
    return read_activity(spark, data_dir)


def test_user_zero_is_excluded_from_segments_but_sets_latest_date(activity):
    assert rows(audience.audience_overlap(activity, TODAY)) == [
        (1, 1, 1, 3, january(29))
    ]


def test_audience_summary_text_includes_all_metrics(activity):
    summary = audience.audience_summary(
        audience.audience_overlap(activity, TODAY)
    ).first()
    assert summary.summary_text.splitlines() == [
        "Audience through 29.01.2024",
        "All users: 3",
        "Feed and messenger: 1 (33%)",
        "Feed alone: 1 (33%)",
        "Messenger alone: 1 (33.3%)",
    ]


def test_breakdowns_include_today_and_count_user_once_per_cell(activity):
    cells = demographics.count_users_by_cell(activity)
    assert rows(demographics.summarise_by_dimension(cells, "gender")) == [
        ("female", 4, 4 / 6),
        ("male", 2, 2 / 6),
    ]
    ages = demographics.summarise_by_dimension(cells, "age").drop("share")
    assert rows(ages) == [("0-19", 1), ("20-24", 1), ("35-39", 3), ("40+", 1)]


def test_age_bucket_edges_are_configurable(activity):
    ages = demographics.summarise_by_dimension(
        demographics.count_users_by_cell(activity, age_edges=[36]), "age"
    )
    assert rows(ages) == [("0-35", 3, 0.5), ("36+", 3, 0.5)]


def test_rankings_merge_cities_with_same_name_and_break_ties_by_name(activity):
    cities = demographics.get_top_categories(
        demographics.count_users_by_cell(activity), "city", n=2
    )
    assert rows(cities) == [("X", 2), ("Y", 2)]


def test_new_users_are_counted_once_per_channel(activity):
    assert rows(weekly.weekly_new_users(activity, TODAY)) == [
        (january(1), "ads", 1),
        (january(8), "organic", 1),
        (january(22), "ads", 1),
        (january(22), "organic", 1),
    ]


@pytest.mark.parametrize(
    ("as_of", "weeks"), [(january(28), 2), (january(29), 3), (TODAY, 3)]
)
def test_weekly_engagement_omits_incomplete_and_empty_weeks(activity, as_of, weeks):
    expected = [
        (january(1), 1, "0.0", 1),
        (january(8), 5, "0.0", 2),
        (january(22), 2, "0.0", 1),
    ]
    assert rows(weekly.weekly_engagement(activity, as_of)) == expected[:weeks]


def test_retention_counts_user_twice_when_active_in_both_services(activity):
    assert rows(
        retention.cohort_retention(activity, TODAY).drop("users", "first_cohort")
    ) == [
        ("ads", january(10), 0, 1.0),
        ("ads", january(10), 1, 2.0),
        ("ads", january(22), 0, 1.0),
        ("organic", january(28), 0, 1.0),
        ("organic", january(28), 2, 1.0),
        ("organic", january(29), 0, 1.0),
    ]


def test_retention_matrix_is_null_for_inactive_days(activity):
    rates = retention.cohort_retention(
        activity, TODAY, sources=["organic"], lookback_days=3
    )
    assert rows(retention.retention_matrix(rates, lookback_days=3)) == [
        ("organic", january(28), "28.01.2024", 1.0, None, 1.0, None),
        ("organic", january(29), "29.01.2024", 1.0, None, None, None),
    ]


def test_longer_lookback_moves_user_to_earlier_cohort(activity):
    rates = retention.cohort_retention(
        activity, TODAY, sources=["ads"], lookback_days=85
    )
    expected = [
        (january(7), 0, 1),
        (january(7), 3, 1),
        (january(7), 4, 2),
        (january(22), 0, 1),
    ]
    assert rows(rates.select("start_date", "n_days", "users")) == expected


def test_retention_backfill_matches_individual_daily_runs(spark, tmp_path):
    activity = read_activity(
        spark, write_tables(tmp_path, **generate_edge_case_tables(seed=1))
    )
    dates = DateRange(january(23), january(26))
    sources = ["organic", "referral"]
    expected = [
        (day, *row)
        for day in dates
        for row in rows(
            retention.cohort_retention(activity, day, sources, 6).drop("first_cohort")
        )
    ]
    assert_same_rows(
        rows(retention.backfill_retention(activity, dates, sources, 6)), expected
    )


def test_report_does_not_require_action_receiver_id_or_received_at(spark, data_dir):
    feed = FEED_ACTIONS.read_in(spark, data_dir).drop("action", "received_at")
    messages = MESSAGE_ACTIONS.read_in(spark, data_dir).drop(
        "receiver_id", "received_at"
    )
    assert list(build_report_tables(feed, messages, TODAY)) == [
        "audience_summary",
        "demographic_report",
        "weekly_new_users",
        "retention_matrix_ads",
        "retention_matrix_organic",
        "weekly_engagement",
    ]
