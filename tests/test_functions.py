"""Test column expressions against Python's built-in arithmetic and formatting."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit

from footfall.functions import bitsets, clock, labels
from footfall.functions.periods import DateRange, get_week_start, week_of
from footfall.functions.profile import age_band, gender_label
from footfall.functions.text import folded
from tests.comparing import rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that casts values to a SQL type, applies a column function and collects the results."""

    def apply_function(function, data_type, values):
        literals = array(
            *[lit(None if value is None else str(value)) for value in values]
        )
        df = spark.range(1).select(explode(literals).alias("text"))
        return [
            row[0] for row in df.select(function(col("text").cast(data_type))).collect()
        ]

    return apply_function


def test_format_percent_rounds_half_to_even(spark):
    ratio = col("id") / 4000
    formatted_df = spark.range(4001).select(
        labels.format_percent(ratio), labels.format_percent(ratio, 1)
    )
    assert rows(formatted_df) == [
        (f"{n / 4000:.0%}", f"{n / 4000:.1%}") for n in range(4001)
    ]


def test_count_labels(evaluate):
    assert evaluate(labels.count_label, "long", [0, 999, 1234567, None]) == [
        "0",
        "999",
        "1 234 567",
        None,
    ]
    counts = [0, 50_000, 150_000, 250_000, 350_000, 5_000_000_000_000]
    assert evaluate(labels.millions_label, "long", counts) == [
        f"{count / 1e6:.1f}" for count in counts
    ]


def test_date_label(evaluate):
    assert evaluate(labels.date_label, "date", ["2024-01-05", None]) == [
        "05.01.2024",
        None,
    ]


def test_invalid_and_null_profile_values_use_fallback_categories(evaluate):
    ages = [-1, 19, 20, 29, 30, 39, 40, 999, None]
    assert (
        evaluate(age_band, "int", ages)
        == "0-19 0-19 20-24 25-29 30-34 35-39 40+ 40+ 40+".split()
    )
    assert evaluate(gender_label, "int", [0, 1, -1, None]) == [
        "male",
        "female",
        "female",
        "female",
    ]


def test_age_band_rejects_unsorted_boundaries(spark):
    with pytest.raises(ValueError):
        age_band(col("age"), [30, 20])


def test_weeks_start_on_monday(evaluate):
    days = [date(2024, 1, 28), date(2024, 1, 29), date(2025, 1, 1), date(1970, 1, 1)]
    mondays = [
        date(2024, 1, 22),
        date(2024, 1, 29),
        date(2024, 12, 30),
        date(1969, 12, 29),
    ]
    assert (
        evaluate(week_of, "date", days)
        == [get_week_start(day) for day in days]
        == mondays
    )


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(1, 400))
def test_preceding_range_ends_on_previous_day(day, days):
    date_range = DateRange.preceding(day, days)
    assert list(date_range) == [
        day - timedelta(days=offset) for offset in range(days, 0, -1)
    ]
    assert DateRange.until(date_range.first, day) == date_range


def test_empty_date_range_is_rejected():
    with pytest.raises(ValueError):
        DateRange.preceding(date(2024, 1, 1), 0)


def test_timestamp_arithmetic_ignores_session_time_zone(evaluate):
    # In the session time zone, the second timestamp falls in a DST gap and the third in a DST overlap.
    strings = [
        "1969-12-31 23:59:59.5",
        "2023-03-12 02:45:00.000001",
        "2023-11-05 01:45:00",
        "9999-12-31 23:59:59",
    ]
    times = [datetime.fromisoformat(text) for text in strings]
    epoch = datetime(1970, 1, 1)

    def seconds_since_epoch(time):
        return clock.seconds_between(clock.moment(epoch), time)

    def round_trip(time):
        return clock.to_wall_clock(clock.to_instant(time))

    assert evaluate(seconds_since_epoch, "timestamp_ntz", times) == [
        (t - epoch) // timedelta(seconds=1) for t in times
    ]
    assert evaluate(round_trip, "timestamp_ntz", times) == times
    bucket_starts = [time.replace(minute=30, second=0, microsecond=0) for time in times]
    assert (
        evaluate(lambda time: clock.time_bucket_start(30, time), "timestamp_ntz", times)
        == bucket_starts
    )


def test_bitset_round_trips_across_word_boundaries(spark):
    members = [0, 1, 62, 63, 64, 127, 128, 149]
    numbers_df = spark.range(1).select(
        explode(lit([*members, 63, None])).alias("number")
    )
    packed_df = numbers_df.agg(bitsets.bitset_agg(col("number"), 150).alias("bits"))
    unpacked_df = packed_df.select(
        bitsets.bitset_members(col("bits"), 150), bitsets.bitset_count(col("bits"))
    )
    assert rows(unpacked_df) == [(members, len(members))]


def test_text_normalization_trims_only_spaces_and_lowercases_unicode(evaluate):
    inputs = [" Ábc ", "\tB", "ΟΔΟΣ", "İ", None]
    assert evaluate(folded, "string", inputs) == ["ábc", "\tb", "οδος", "i̇", None]
