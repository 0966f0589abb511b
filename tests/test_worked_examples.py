"""Check jobs against hand-computed results, using synthetic rows that cover boundary conditions and ties."""

from datetime import date, datetime, timedelta

import pytest

from footfall.catalog import discover_jobs
from tests.comparing import assert_same_rows, rows
from tests.made_up import ONE_MICROSECOND, at, like, message, view, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, *tables: rows(
        discover_jobs()[job_name](spark, write_tables(tmp_path, *tables))
    )


def january(day, *time_parts):
    return datetime(2024, 1, day, *time_parts) if time_parts else date(2024, 1, day)


def visits(user_id, *days, **overrides):
    return [view(user_id, january(day, 12), **overrides) for day in days]


def test_funnel_allows_ties_and_requires_ordered_steps_within_168_hours(run):
    start, end = january(1, 10), january(8, 10)
    feed = [
        *[view(1, start), like(1, start, 9)],
        *[like(2, start), view(2, start + ONE_MICROSECOND)],
        *[view(3, start), like(3, end - ONE_MICROSECOND)],
        *[view(0, "2024-01-07 23:59:59", action="View"), view(None, start)],
        *[view(5, "2024-01-30"), like(5, "2024-01-31")],
    ]
    messages = [message(1, start), message(2, "2024-01-02"), message(3, end)]
    assert_same_rows(
        run("activation_funnel", feed, messages),
        [(january(1), 4, 3, 2, 1), (january(29), 1, 1, 0, 0)],
    )


def test_events_received_after_monday_11am_cutoff_restate_week(run):
    cutoff = january(8, 11)
    feed = [
        *[view(1, "2024-01-02", 7, received_at=cutoff)] * 2,
        view(2, "2024-01-03", 8, received_at=cutoff + ONE_MICROSECOND),
        view(3, "2024-01-09", 7),
        view(3, "2024-01-04", 7, received_at="2024-01-20"),
        view(None, "2024-01-28", 9, received_at="2024-01-30"),
        view(4, "2024-01-29"),
    ]
    metrics_by_week = {
        1: {"actions": (2, 4, 2), "posts": (1, 2, 1), "new_users": (1, 3, 2)},
        8: {"actions": (1, 1, 0), "posts": (1, 1, 0), "new_users": (1, 0, -1)},
        22: {"actions": (0, 0, 0), "posts": (0, 1, 1), "new_users": (0, 0, 0)},
    }
    expected = [
        (january(day), metric, *values)
        for day, metrics in metrics_by_week.items()
        for metric, values in metrics.items()
    ]
    assert_same_rows(run("weekly_restatements", feed), expected)


def test_five_minute_online_window_is_end_exclusive_and_spans_midnight(run):
    feed = [
        *[
            view(1, "2024-01-10 10:00"),
            view(1, "2024-01-10 10:01"),
            view(2, "2024-01-10 10:06"),
        ],
        *[
            view(1, "2024-01-11 09:00"),
            view(0, "2024-01-11 09:04:59"),
            view(1, "2024-01-11 23:58"),
        ],
    ]
    daily_peaks = run("peak_concurrent_users", feed, [message(2, "2024-01-11 23:55")])
    assert len(daily_peaks) == 91
    assert sorted(row for row in daily_peaks if row[1]) == [
        (january(10), 1, january(10, 10)),
        (january(11), 2, january(11, 9, 4, 59)),
        (january(12), 1, january(12, 0)),
    ]
    assert (january(13), 0, january(13, 0)) in daily_peaks


def test_survival_curve_censors_users_seen_within_two_weeks_and_null_source_wins_ties(
    run,
):
    feed = [
        *visits(1, 16),
        *visits(2, 17),
        *visits(3, 1, 3),
        *visits(4, 10),
        *visits(4, 30, 31, source="organic"),
    ]
    feed += [*visits(5, 2), *visits(5, 2, source=None)]
    assert_same_rows(
        run("user_survival_curve", feed),
        [
            ("ads", 0, 4, 1, 1, 0.75),
            ("ads", 2, 2, 1, 0, 0.375),
            ("ads", 20, 1, 0, 1, 0.375),
            (None, 0, 1, 1, 0, 0.0),
        ],
    )


def test_reply_must_be_strictly_later_and_within_24_hours(run):
    noon, one_day = january(10, 12), timedelta(days=1)
    messages = [
        *[message(1, noon, 2), message(1, noon, 2), message(2, noon + one_day, 1)],
        *[message(3, noon, 4), message(4, noon + one_day + ONE_MICROSECOND, 3)],
        *[message(5, noon, 6), message(6, noon, 5)],
        *[message(7, "2024-01-14 23:59:58.5", 8), message(8, "2024-01-15 00:00:01", 7)],
        *[message(9, noon, 9), message(0, noon, 1), message(1, noon, None)],
    ]
    assert_same_rows(
        run("message_reply_times", [], messages),
        [(january(8), 7, 2, 2 / 7, 2), (january(15), 1, 0, 0.0, None)],
    )


def test_flags_automated_accounts_at_30_events_per_minute_or_20_active_hours_per_date(
    run,
):
    start = january(10, 23, 59, 30)
    one_minute = timedelta(minutes=1)
    feed = [*[view(1, start)] * 29, *[view(2, start)] * 29, view(2, start + one_minute)]
    feed += [view(3, january(12, hour)) for hour in range(20)]
    feed += [view(4, january(12, 5) + timedelta(hours=hours)) for hours in range(20)]
    flagged_accounts = run(
        "automated_accounts",
        feed,
        [message(1, start + one_minute - ONE_MICROSECOND), message(None, start)],
    )
    assert_same_rows(flagged_accounts, [(1, 30, 1, 30, 0.3), (3, 1, 20, 20, 0.2)])


def test_growth_accounting_includes_churn_only_weeks(run):
    assert_same_rows(
        run(
            "weekly_growth_accounting",
            [*visits(1, 1, 14), *visits(2, 7, 22), *visits(0, 28), *visits(3, 29)],
        ),
        [
            (january(1), 2, 2, 0, 0, 0, None),
            (january(8), 1, 0, 1, 0, 1, 0.0),
            (january(15), 0, 0, 0, 0, 1, 0.0),
            (january(22), 2, 1, 0, 1, 0, None),
        ],
    )


def test_segment_transitions_start_and_end_in_inactive_segment(run):
    feed = [*visits(1, 15, 22), *visits(2, 21), *visits(0, 22)]
    assert_same_rows(
        run("weekly_segment_transitions", feed, [message(1, "2024-01-28")]),
        [
            (january(15), "inactive", "only_feed", 2, 1.0),
            (january(22), "only_feed", "both_services", 1, 0.5),
            (january(22), "only_feed", "inactive", 1, 0.5),
        ],
    )


def test_channel_attribution_breaks_ties_by_code_point(run):
    feed = [
        *visits(1, 5),
        *visits(1, 5, source="Tv"),
        *visits(2, 1, source=None),
        *visits(2, 2, 3),
    ]
    assert_same_rows(
        run("channel_attribution", feed), [("Tv", 1, 1, 0, 0.5), ("ads", 2, 1, 2, 1.5)]
    )


def test_adoption_uses_lower_median_and_includes_seven_day_lag(run):
    messages = [
        message(user_id, january(day, 1))
        for user_id, day in [(1, 8), (2, 10), (4, 4), (5, 5)]
    ]
    assert_same_rows(
        run(
            "cross_service_adoption",
            [view(user_id, january(user_id, 9)) for user_id in (1, 2, 3, 4)],
            messages,
        ),
        [
            (january(1), "feed", 3, 2, 1, 7),
            (january(1), "both", 1, 1, 1, 0),
            (january(1), "messages", 1, 0, 0, None),
        ],
    )


def test_cohort_retention_counts_distinct_users_and_zero_fills_through_yesterday(run):
    feed = [*visits(1, 28), *visits(1, 30, 31, source="organic"), *visits(2, 28)]
    assert_same_rows(
        run("registration_cohort_retention", feed, [message(1, "2024-01-30")]),
        [
            ("ads", january(28), 0, 2, 2, 1.0),
            ("ads", january(28), 1, 2, 0, 0.0),
            ("ads", january(28), 2, 2, 1, 0.5),
        ],
    )


def test_longest_streak_breaks_ties_by_earliest_start(run):
    assert_same_rows(
        run("activity_streaks", [*visits(1, 3, 4, 6, 29, 30, 31), *visits(0, 29)]),
        [(1, 5, 3, 2, january(3), 2, 22), (0, 1, 1, 1, january(29), 0, 0)],
    )


def test_rolling_windows_span_exactly_7_and_30_days(run):
    series = run(
        "rolling_active_users", [view(1, "2023-12-31")], [message(1, "2023-12-31")]
    )
    daily_metrics = {row[:2]: row[2:] for row in series}
    assert len(daily_metrics) == 273 and daily_metrics[date(2023, 12, 31), "app"] == (
        1,
        1,
        1,
        1.0,
    )
    assert [daily_metrics[january(day), "feed"] for day in (6, 7, 29, 30)] == [
        (0, 1, 1, 0.0),
        (0, 0, 1, 0.0),
        (0, 0, 1, 0.0),
        (0, 0, 0, None),
    ]


def test_like_is_attributed_to_latest_post_view_as_of_like_time(run):
    likes = [
        like(1, january(10, 12)),
        like(1, "2024-01-01 12:00:01.9"),
        like(1, "2024-01-20", 2),
    ]
    assert_same_rows(
        run("like_attribution", [*visits(1, 1, 1, 10, 11), *likes]),
        [
            (1, 1, january(10, 12), january(10, 12), 0, 2),
            (1, 1, at("2024-01-01 12:00:01.9"), january(1, 12), 1, 1),
            (1, 2, january(20, 0), None, None, 0),
        ],
    )


def test_post_age_counts_complete_24_hour_periods(run):
    published_at = january(10, 18)
    one_day = timedelta(days=1)
    posts = [
        {"post_id": 1, "published_at": published_at},
        {"post_id": 2, "published_at": published_at, "topic": "pets"},
    ]
    feed = [
        view(1, published_at + age)
        for age in (
            -ONE_MICROSECOND,
            0 * ONE_MICROSECOND,
            one_day - ONE_MICROSECOND,
            one_day - ONE_MICROSECOND,
            one_day,
        )
    ]
    assert_same_rows(
        run(
            "post_attention_decay",
            [*feed, like(1, published_at, 2), view(1, published_at, 3)],
            [],
            posts,
        ),
        [(None, 0, 3, 0, 0.75), (None, 1, 1, 0, 1.0), ("pets", 0, 0, 1, None)],
    )


def test_top_posts_break_ties_by_id_and_include_deleted_posts(run):
    feed = [view(1, "2024-01-10", post_id) for post_id in range(1, 18)]
    feed += [
        view(0, "2024-01-10", 17),
        like(2, "2024-01-10", 17),
        like(3, "2024-01-10", 0),
    ]
    top_posts = run(
        "weekly_top_posts", feed, [], [{"post_id": 17, "author_id": 5, "topic": "pets"}]
    )
    tied_rows = [
        (january(8), post_id, post_id + 1, 1, 0, None, None) for post_id in range(1, 15)
    ]
    assert_same_rows(top_posts, [(january(8), 17, 1, 2, 1, 5, "pets"), *tied_rows])


def test_cohort_value_uses_first_source_and_omits_inactive_weeks(run):
    feed = [
        *visits(1, 1, 1),
        *visits(2, 7),
        *visits(2, 21, source="organic"),
        *visits(3, 29),
    ]
    assert_same_rows(
        run(
            "weekly_cohort_value", feed, [message(0, january(29, 0) - ONE_MICROSECOND)]
        ),
        [
            ("ads", january(1), 0, 2, 2, 1.0, 3, 1.5),
            ("ads", january(1), 2, 2, 1, 0.5, 1, 2.0),
            ("ads", january(22), 0, 1, 1, 1.0, 1, 1.0),
        ],
    )


def test_active_days_histogram_spans_28_days_and_deduplicates_across_services(run):
    messages = [message(1, "2024-01-03"), message(1, "2024-01-04")]
    histogram = run(
        "active_days_histogram", [*visits(1, 2, 3, 3, 30, 31), *visits(0, 10)], messages
    )
    assert len(histogram) == 84
    assert_same_rows(
        [bucket for bucket in histogram if bucket[3]],
        [
            *[("feed", 1, 1, 2, 0.5), ("feed", 2, 1, 1, 0.5)],
            *[("messages", 1, 0, 1, 0.0), ("messages", 2, 1, 1, 1.0)],
            *[("app", 1, 1, 2, 0.5), ("app", 2, 0, 1, 0.0), ("app", 3, 1, 1, 0.5)],
        ],
    )


def test_unknown_actions_count_as_other_and_like_rate_is_null_without_views(run):
    feed = [
        *visits(1, 1, 1),
        *visits(1, 2, action="View"),
        *visits(1, 2, action=None),
        *visits(None, 1),
    ]
    feed += [like(0, january(8, 0) - ONE_MICROSECOND), like(1, january(8, 0))]
    messages = [
        message(1, "2024-01-02", 0),
        message(1, "2024-01-02", None),
        message(2, "2024-01-29"),
    ]
    assert_same_rows(
        run("weekly_action_mix", feed, messages),
        [(january(1), 2, 1, 2, 2, 1, 1, 0.5), (january(8), 0, 1, 0, 0, 0, 0, None)],
    )


def test_weekly_publications_count_same_week_actions_before_publish_time(run):
    publications = [
        (1, 5, january(10, 12)),
        (2, 5, january(14, 23)),
        (3, None, january(8, 0)),
        (4, 6, january(29, 0)),
    ]
    posts = [
        {"post_id": post_id, "author_id": author_id, "published_at": time}
        for post_id, author_id, time in publications
    ]
    feed = [
        view(None, "2024-01-08", 1),
        view(1, "2024-01-15", 2),
        view(1, "2024-01-31", 3),
    ]
    assert_same_rows(
        run("weekly_publications", feed, [], posts), [(january(8), 3, 1, 1, 1)]
    )


def test_author_reach_counts_only_viewers_and_excludes_author(run):
    noon = january(10, 12)
    posts = [
        {"post_id": post_id, "author_id": author_id}
        for post_id, author_id in [(1, 5), (2, 5), (3, 6), (4, None)]
    ]
    feed = [
        view(user_id, noon, post_id)
        for user_id, post_id in [(1, 1), (1, 2), (1, 4), (0, 1), (0, 1), (5, 1)]
    ]
    feed += [like(2, noon, 1), view(1, "2024-01-31", 3)]
    messages = [message(0, "2024-01-01", 5), message(2, noon, 5), message(5, noon, 1)]
    assert_same_rows(
        run("author_reach", feed, messages, posts),
        [(5, 2, 4, 1, 2, 1, 1), (6, 1, 0, 0, 0, 0, 0)],
    )


def test_conversation_initiator_breaks_ties_by_lower_user_id(run):
    noon, midnight = january(10, 12), january(11, 0)
    messages = [
        *[message(2, noon, 1), message(1, noon, 2), message(2, midnight, 1)],
        *[message(4, noon, 3), message(4, noon, 3), message(3, "2024-01-31", 4)],
        *[message(5, noon, 5), message(5, noon, 0)],
    ]
    assert_same_rows(
        run("conversation_pairs", [], messages),
        [
            (1, 2, 1, 2, True, noon, midnight, 2, 1),
            (3, 4, 0, 2, False, noon, noon, 1, 4),
        ],
    )


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(run):
    start = january(10, 23, 45)
    end = january(11, 0, 15)
    next_start = january(11, 0, 45) + ONE_MICROSECOND
    feed = [
        view(0, start, 7),
        view(0, start, 7),
        view(0, start, None),
        view(0, next_start, 7),
    ]
    assert_same_rows(
        run("user_sessions", feed, [message(0, end)]),
        [(0, start, end, 1, 3, 1, 1), (0, next_start, next_start, 2, 1, 0, 1)],
    )


def test_tied_session_steps_are_ordered_view_like_other_message(run):
    noon = january(10, 12)
    half_past = january(10, 12, 30)
    feed = [
        like(1, noon),
        view(1, noon),
        view(1, noon, 2),
        view(1, half_past, action="share"),
    ]
    assert_same_rows(
        run(
            "session_step_flows",
            feed,
            [message(1, half_past), message(1, january(10, 13) + ONE_MICROSECOND)],
        ),
        [
            *[
                ("start", "view", 1, 0.5),
                ("start", "message", 1, 0.5),
                ("view", "like", 1, 1.0),
            ],
            *[
                ("like", "other", 1, 1.0),
                ("other", "message", 1, 1.0),
                ("message", "end", 2, 1.0),
            ],
        ],
    )


def test_percentile_ranks_and_top_one_percent_size_round_up(run):
    feed = [
        *(view(user_id, "2024-01-10") for user_id in range(99)),
        *visits(99, 8, 8),
        *visits(100, 8, 9, 14),
    ]
    assert_same_rows(
        run("weekly_activity_distribution", feed, [message(100, "2024-01-08")]),
        [(january(8), 101, 105, 1, 1, 2, 4, 6 / 105, 398 / (101 * 105))],
    )


def test_spelling_audit_normalizes_case_spaces_and_unicode_but_not_tabs(run):
    variants = ["\u00c9", "E\u0301", " \u00e9"]
    feed = [
        view(user_id, "2024-01-10", city=city)
        for user_id, city in enumerate([*variants, "\u00e9\t"])
    ]
    assert_same_rows(
        run("category_spelling_audit", [*feed, feed[0]], [message(9, None, os="IOS")]),
        [
            *[("city", spelling, "\u00e9", 1, " \u00e9") for spelling in variants],
            *[("os", "iOS", "ios", 4, "iOS"), ("os", "IOS", "ios", 1, "iOS")],
        ],
    )


def test_top_cities_break_ties_by_code_point_with_nulls_last(run):
    tied_cities = "Zbcdefghijklmn"
    feed = [view(1, "2024-01-10", city=city) for city in [None, *tied_cities, "o"]]
    messages = [
        message(2, None, city="o"),
        message(3, "2024-02-02", country=None, city="o"),
    ]
    tied_rows = [("A", city, 1, 0.5, rank) for rank, city in enumerate(tied_cities, 2)]
    assert_same_rows(
        run("top_cities_per_country", feed, messages),
        [("A", "o", 2, 1.0, 1), *tied_rows, (None, "o", 1, 1.0, 1)],
    )


def test_attribute_history_uses_latest_row_per_date_and_versions_reverted_values(run):
    feed = [
        *visits(1, 1, 2, 5, 9),
        *visits(1, 2, city="Y"),
        *visits(1, 9, city=None),
        *visits(1, 31, city="Z"),
    ]
    versions = [
        ("X", january(1), january(2)),
        ("Y", january(2), january(5)),
        ("X", january(5), None),
    ]
    assert_same_rows(
        run("user_attribute_history", feed),
        [
            (1, version_number, "ads", "iOS", "A", *version)
            for version_number, version in enumerate(versions, 1)
        ],
    )


def test_channel_retention_statistic_is_null_without_eligible_or_retained_users(run):
    feed = [
        *visits(1, 28, 29),
        *visits(2, 28, 29, 31),
        *visits(5, 28, 29, source="Ads"),
    ]
    feed += [*visits(3, 28, source="organic"), *visits(4, 28, source="organic")]
    unobserved_days = [(day, 0, 0, 0, 0, None, False) for day in range(3, 21)]
    assert_same_rows(
        run("channel_retention_test", feed),
        [(1, 2, 2, 2, 0, 2.0, True), (2, 2, 0, 2, 0, None, False), *unobserved_days],
    )


def test_daily_metric_changes_look_back_before_series_start(run):
    feed = [
        *[view(1, "2023-10-25")] * 2,
        *[view(1, "2023-10-31")] * 4,
        view(0, "2023-11-01"),
    ]
    daily_metrics = {row[:2]: row[2:] for row in run("daily_metric_changes", feed)}
    assert len(daily_metrics) == 455
    assert daily_metrics[date(2023, 11, 1), "views"] == (1, 4, 2, -0.75, -0.5)
    assert daily_metrics[date(2023, 11, 2), "views"] == (0, 1, 0, -1.0, None)
    assert daily_metrics[date(2023, 11, 1), "active_users"] == (1, 1, 1, 0.0, 0.0)
