"""Conversation metrics for the messenger. ``messages`` is the message log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    when,
)

from footfall.functions.aggregates import value_at_or_above_median, explode_rows, total
from footfall.functions.clock import time_bucket_start, span, seconds_between
from footfall.functions.events import is_valid_user_id
from footfall.functions.periods import before, to_event_date, week_of
from footfall.operators.hot_keys import Running, with_preceding_aggregates

USER_PAIR_KEY = ["user_a", "user_b"]


def get_user_pair_messages(messages: DataFrame, as_of: date) -> DataFrame:
    """Return the messages between two different valid users, with the smaller user ID as ``user_a``.

    ``from_a`` is true when ``user_a`` is the sender.
    """
    sender = col("user_id")
    receiver = col("receiver_id")
    is_valid_pair = (
        is_valid_user_id("user_id")
        & is_valid_user_id("receiver_id")
        & (sender != receiver)
    )
    return messages.filter(is_valid_pair & before(as_of)).withColumns(
        {
            "user_a": least(sender, receiver),
            "user_b": greatest(sender, receiver),
            "from_a": sender < receiver,
        }
    )


def conversation_pairs(messages: DataFrame, as_of: date) -> DataFrame:
    """Summarise each user pair: messages per direction, first and last message times, active days and initiator."""
    from_a = col("from_a")
    a_to_b = count_if(from_a)
    b_to_a = count_if(~from_a)
    a_is_initiator = F.min(when(from_a, col("time"))) == F.min("time")
    return (
        get_user_pair_messages(messages, as_of)
        .groupBy(*USER_PAIR_KEY)
        .agg(
            a_to_b.alias("a_to_b"),
            b_to_a.alias("b_to_a"),
            ((a_to_b > 0) & (b_to_a > 0)).alias("mutual"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count_distinct(to_event_date()).alias("active_days"),
            when(a_is_initiator, col("user_a"))
            .otherwise(col("user_b"))
            .alias("opened_by"),
        )
    )


def message_reply_times(
    messages: DataFrame, as_of: date, within_hours: int = 24
) -> DataFrame:
    """Count distinct messages and those answered within ``within_hours`` per week, with the exact median reply time.

    A reply is the next message in the opposite direction. The median is computed from a histogram of reply
    times in seconds, whose size is bounded by ``within_hours``.
    """
    time, wait = col("time"), col("wait")
    deduped_messages = (
        get_user_pair_messages(messages, as_of)
        .groupBy(*USER_PAIR_KEY, "time")
        .agg(
            bool_or("from_a").alias("a_wrote"), bool_or(~col("from_a")).alias("b_wrote")
        )
    )
    next_message_aggs = {
        f"next_from_{side}": Running.min(when(col(f"{side}_wrote"), time))
        for side in "ab"
    }
    with_replies = with_preceding_aggregates(
        deduped_messages,
        USER_PAIR_KEY,
        time,
        time_bucket_start(60),
        next_message_aggs,
        descending=True,
    ).select(
        "time",
        explode_rows(
            {"was_sent": col("a_wrote"), "answer": col("next_from_b")},
            {"was_sent": col("b_wrote"), "answer": col("next_from_a")},
        ),
    )
    is_timely_reply = col("answer") - time <= span(hours=within_hours)
    wait_histogram = (
        with_replies.filter("was_sent")
        .groupBy(
            week_of().alias("event_week"),
            when(is_timely_reply, seconds_between(time, col("answer"))).alias("wait"),
        )
        .agg(count("*").alias("messages"))
    )
    answered_count = total("messages", where=wait.isNotNull())
    return (
        wait_histogram.withColumn(
            "long_wait", value_at_or_above_median(wait, col("messages"), "event_week")
        )
        .groupBy("event_week")
        .agg(
            F.sum("messages").alias("messages"),
            answered_count.alias("answered"),
            (answered_count / F.sum("messages")).alias("answer_rate"),
            F.min("long_wait").alias("median_wait_seconds"),
        )
    )
