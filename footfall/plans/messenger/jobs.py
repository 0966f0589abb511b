"""Jobs for messenger analytics. They exclude self-messages and messages with a missing ID."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE
from footfall.graph import communities, components, influence, invitations
from footfall.operators import messaging
from footfall.sources.activity import read_activity
from footfall.sources.tables import MESSAGE_ACTIONS


def message_reply_times(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure how many messages get a reply within a day, and their reply times, per week."""
    return messaging.message_reply_times(
        MESSAGE_ACTIONS.read_in(spark, data_dir), report_date
    )


def conversation_pairs(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarise messages per user pair, distinguishing mutual from one-sided conversations."""
    return messaging.conversation_pairs(
        MESSAGE_ACTIONS.read_in(spark, data_dir), report_date
    )


def messenger_components(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find the connected components of the message graph."""
    return components.find_connected_components(
        MESSAGE_ACTIONS.read_in(spark, data_dir), report_date
    )


def messenger_influence(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each user's centrality in the message graph with 20 iterations of PageRank."""
    return influence.compute_pagerank(
        MESSAGE_ACTIONS.read_in(spark, data_dir), report_date
    )


def messenger_communities(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Detect communities of users who mostly message each other."""
    return communities.detect_communities(
        MESSAGE_ACTIONS.read_in(spark, data_dir), report_date
    )


def invitation_chains(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Trace users who joined after receiving a message to the root user and channel of their invitation chain."""
    return invitations.invitation_chains(read_activity(spark, data_dir), report_date)
