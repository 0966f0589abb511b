"""Warehouse tables derived from the raw logs: clean events, user-days, a user registry and profile history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from footfall.functions.aggregates import total
from footfall.functions.events import has_user_id
from footfall.functions.periods import before, to_event_date
from footfall.sources.tables import EVENT_KEY

USER_DAY_KEY = ["user_id", "service", "event_date"]
PROFILE_COLUMNS = ["gender", "age", "os", "country", "city"]
TRACKED_ATTRIBUTES = ["source", "os", "country", "city"]


def rejection_reason() -> Column:
    """Return the rejection reason for a row without a user ID or timestamp, or null for a valid row."""
    return when(~has_user_id(), "null_user").when(col("time").isNull(), "null_time")


def filter_valid_rows(activity_df: DataFrame) -> DataFrame:
    """Return the rows that have both a user ID and a timestamp."""
    return activity_df.filter(has_user_id() & col("time").isNotNull())


def filter_rejected_rows(activity_df: DataFrame) -> DataFrame:
    """Return the rows without a user ID or timestamp, with a ``reason`` column added."""
    return activity_df.filter(~has_user_id() | col("time").isNull()).withColumn(
        "reason", rejection_reason()
    )


def deduplicate_events(activity_df: DataFrame) -> DataFrame:
    """Deduplicate by event key, adding each event's date, delivery count and earliest arrival time."""
    return activity_df.groupBy(*EVENT_KEY).agg(
        to_event_date().alias("event_date"),
        count("*").alias("copies"),
        F.min("received_at").alias("first_received_at"),
    )


def count_events_per_date(events_df: DataFrame) -> DataFrame:
    """Count ``events`` per service and event date."""
    return events_df.groupBy("service", "event_date").agg(count("*").alias("events"))


def summarise_merge(
    before_df: DataFrame, incoming_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Count the events that a merge inserted and skipped, per service and event date.

    The inputs are :func:`count_events_per_date` results for the target table before the merge, the incoming
    rows, and the target table after the merge.
    """
    counts_df = (
        before_df.withColumnRenamed("events", "before")
        .unionByName(
            incoming_df.withColumnRenamed("events", "offered"), allowMissingColumns=True
        )
        .unionByName(
            after_df.withColumnRenamed("events", "after"), allowMissingColumns=True
        )
    )
    inserted_count = total("after") - total("before")
    return counts_df.groupBy("service", "event_date").agg(
        total("before").alias("events_before"),
        inserted_count.alias("inserted"),
        (total("offered") - inserted_count).alias("skipped"),
        total("after").alias("events_after"),
    )


def summarise_stored_partitions(activity_df: DataFrame) -> DataFrame:
    """Summarise stored logs per service, arrival date and event date, including the first and last run to add rows."""
    return activity_df.groupBy("service", "received_date", "event_date").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        F.max("received_at").alias("last_received_at"),
        F.min("run").alias("first_run"),
        F.max("run").alias("last_run"),
    )


def user_days(activity_df: DataFrame, load_id: Column | int) -> DataFrame:
    """Aggregate valid rows per user, service and date. ``load_id`` is the number of the load that ingested each row."""
    return (
        filter_valid_rows(activity_df)
        .withColumn("event_date", to_event_date())
        .groupBy(*USER_DAY_KEY)
        .agg(
            count("*").alias("actions"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max(lit(load_id)).alias("last_load"),
        )
    )


def merge_user_days(days: DataFrame) -> DataFrame:
    """Merge partial aggregates from different loads into one row per user, service and date."""
    return days.groupBy(*USER_DAY_KEY).agg(
        F.sum("actions").alias("actions"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("last_load").alias("last_load"),
    )


def build_registry_entries(activity_df: DataFrame) -> DataFrame:
    """Build a candidate registry entry for each distinct combination of user, channel and profile."""
    return (
        filter_valid_rows(activity_df)
        .groupBy("user_id", "source", *PROFILE_COLUMNS)
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .withColumns({"first_source": col("source"), "last_source": col("source")})
        .drop("source")
    )


def merge_registry_entries(entries_df: DataFrame) -> DataFrame:
    """Merge candidate entries into one per user, keeping the first-seen time and channel and the latest profile.

    Ties are broken by the column values, which is why ``last_source`` is kept. The result is therefore
    unaffected by input order or duplicates.
    """
    return (
        entries_df.groupBy("user_id")
        .agg(
            F.min(struct("first_time", "first_source")).alias("first"),
            F.max(struct("last_time", "last_source", *PROFILE_COLUMNS)).alias("last"),
        )
        .select("user_id", "first.*", "last.*")
    )


def user_attribute_history(activity_df: DataFrame, as_of: date) -> DataFrame:
    """Build an SCD Type 2 history of each user's channel, OS and location from the last row of each active day."""
    daily_state_df = (
        activity_df.filter(has_user_id() & before(as_of))
        .groupBy("user_id", to_event_date().alias("valid_from"), *TRACKED_ATTRIBUTES)
        .agg(F.max("time").alias("time"))
        .groupBy("user_id", "valid_from")
        .agg(
            F.max(struct("time", struct(*TRACKED_ATTRIBUTES).alias("state")))[
                "state"
            ].alias("state")
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    return (
        daily_state_df.withColumn(
            "unchanged", col("state").eqNullSafe(lag("state").over(user_window))
        )
        .filter(~col("unchanged"))
        .select(
            "user_id",
            row_number().over(user_window).alias("version"),
            "state.*",
            "valid_from",
            lead("valid_from").over(user_window).alias("valid_to"),
        )
    )
