"""Expressions that classify log events by service, action type and user id."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

FEED = "feed"
MESSAGES = "messages"
SERVICES = (FEED, MESSAGES)

# Audience segments, based on the services in which a user is active.
SEGMENTS = ("both_services", "only_feed", "only_messages")


def is_feed_event() -> Column:
    """Check whether an activity row comes from the feed log."""
    return col("service") == FEED


def is_message_event() -> Column:
    """Check whether an activity row comes from the message log."""
    return col("service") == MESSAGES


def is_view() -> Column:
    """Check whether the action is ``view`` (exact match)."""
    return col("action") == "view"


def is_like() -> Column:
    """Check whether the action is ``like`` (exact match)."""
    return col("action") == "like"


def has_user_id() -> Column:
    """Check whether the user id is non-null. Most metrics count the placeholder id 0 as one additional user."""
    return col("user_id").isNotNull()


def is_valid_user_id(col_name: str = "user_id") -> Column:
    """Check whether an id identifies a real account. Missing ids are null or 0."""
    return col(col_name) != 0


def service_segment(uses_feed: Column, uses_messages: Column) -> Column:
    """Return a user's segment name, or null if they use neither service."""
    both, only_feed, only_messages = SEGMENTS
    return (
        when(uses_feed & uses_messages, both)
        .when(uses_feed, only_feed)
        .when(uses_messages, only_messages)
    )
