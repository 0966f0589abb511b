"""Helpers for days, weeks and date ranges.

Filters compare the raw ``time`` column with a literal, so Spark applies them at the scan. However, Spark does
not use Parquet statistics for ``timestamp_ntz`` columns, so files are only skipped by date partition pruning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, lit, to_date, trunc

from footfall.functions.clock import start_of_day, moment


def get_week_start(day: date) -> date:
    """Return the Monday on or before a date."""
    return day - timedelta(days=day.weekday())


def to_event_date(time: Column | str = "time") -> Column:
    """Extract the date from a timestamp."""
    return to_date(time)


def week_of(time: Column | str = "time") -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(time), "week")


def before(day: date) -> Column:
    """Check whether ``time`` is before the start of the given day."""
    return col("time") < moment(day)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range from {self.first} to {self.last} holds no date"
            )

    @classmethod
    def preceding(cls, end: date, days: int) -> DateRange:
        """Create a range of ``days`` dates ending the day before ``end``."""
        return cls(end - timedelta(days=days), end - timedelta(days=1))

    @classmethod
    def until(cls, start: date, end: date) -> DateRange:
        """Create a range from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(start, end - timedelta(days=1))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def extended_back(self, days: int) -> DateRange:
        """Return a copy of the range that starts ``days`` days earlier."""
        return DateRange(self.first - timedelta(days=days), self.last)

    def covers(self, date_col: str) -> Column:
        """Check whether a date column falls within the range."""
        return col(date_col).between(self.first, self.last)

    def offset_of(self, time: Column | str = "time") -> Column:
        """Return the number of days from the start of the range to a date or timestamp."""
        return datediff(to_event_date(time), lit(self.first))

    def date_at(self, offset: Column) -> Column:
        """Return the date ``offset`` days after the start of the range."""
        return date_add(lit(self.first), offset.cast("int"))

    def to_frame(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Build a date spine with one row per date, for time series that must include days without activity."""
        return spark.range(0, len(self), numPartitions=1).select(
            self.date_at(col("id")).alias(col_name)
        )


def filter_by_event_date(df: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter to rows whose ``time`` falls within the date range, pruning other ``event_date`` partitions."""
    return _filter_time_range(
        df, "time", "event_date", date_range.first, date_range.last + timedelta(days=1)
    )


def filter_by_received_time(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to rows received in ``[start, end)``, pruning other ``received_date`` partitions."""
    return _filter_time_range(df, "received_at", "received_date", start, end)


def split_into_batches(df: DataFrame, cutoffs: Sequence[date]) -> dict[int, DataFrame]:
    """Split rows by received time at the given cutoffs into batches numbered from 1."""
    bounds = pairwise([None, *sorted(cutoffs), None])
    return {
        batch_id: filter_by_received_time(df, start, end)
        for batch_id, (start, end) in enumerate(bounds, start=1)
    }


def _filter_time_range(
    df: DataFrame, time: str, partition_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter on a timestamp column and its date partition column. Either bound may be None."""
    # The partition date is null for an unpartitioned log, including when it is unioned with a partitioned one.
    partition_date = (
        col(partition_col) if partition_col in df.columns else lit(None).cast("date")
    )
    if start is not None:
        df = df.filter(
            (col(time) >= moment(start))
            & (
                partition_date.isNull()
                | (partition_date >= to_event_date(moment(start)))
            )
        )
    if end is not None:
        df = df.filter(
            (col(time) < moment(end))
            & (partition_date.isNull() | (start_of_day(partition_date) < moment(end)))
        )
    return df
