"""Invitation graph: each user's inferred inviter and invitation chain."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from footfall.functions.events import is_valid_user_id
from footfall.functions.periods import before
from footfall.sinks.scratch import Scratch


def find_inviters(activity: DataFrame, as_of: date) -> DataFrame:
    """Return each user's first ``source`` and ``inviter_id``.

    The inviter is the sender of the first message the user received, provided it predates the user's first event.
    """
    events = activity.filter(is_valid_user_id() & before(as_of))
    first_events = (
        events.groupBy("user_id", "source")
        .agg(F.min("time").alias("time"))
        .groupBy("user_id")
        .agg(F.min(struct("time", "source")).alias("joined"))
    )
    first_messages = (
        events.filter(col("receiver_id").isNotNull())
        .groupBy(col("receiver_id").alias("user_id"))
        .agg(F.min(struct("time", col("user_id").alias("sender"))).alias("messaged"))
    )
    inviter = when(col("messaged.time") < col("joined.time"), col("messaged.sender"))
    return first_events.join(first_messages, "user_id", "left").select(
        "user_id", "joined.source", inviter.alias("inviter_id")
    )


def invitation_chains(activity: DataFrame, as_of: date) -> DataFrame:
    """Return each user's inviter, chain root, depth in the chain and the root's acquisition source.

    An inviter always joined before the invitee, so chains are acyclic. Roots are resolved by pointer jumping:
    each unresolved user inherits the state of its furthest known ancestor, doubling the distance per iteration.
    """
    has_inviter = col("inviter_id").isNotNull()
    chains = find_inviters(activity, as_of).select(
        "user_id",
        "inviter_id",
        coalesce("inviter_id", "user_id").alias("root_id"),
        has_inviter.cast("int").alias("depth"),
        when(~has_inviter, col("source")).alias("root_source"),
        has_inviter.alias("climbing"),
    )
    with Scratch(activity.sparkSession, "invitations") as scratch:
        while True:
            chains, metrics = scratch.save_and_measure(
                chains, climbing=count_if("climbing")
            )
            if not metrics["climbing"]:
                return scratch.result(chains).drop("climbing")
            scratch.keep_only(chains)
            chains = _advance_to_ancestors(chains)


def _advance_to_ancestors(chains: DataFrame) -> DataFrame:
    advanced = (
        chains.filter("climbing")
        .select(
            "user_id",
            "inviter_id",
            col("root_id").alias("ancestor"),
            col("depth").alias("steps"),
        )
        .join(
            chains.drop("inviter_id").withColumnRenamed("user_id", "ancestor"),
            "ancestor",
        )
        .withColumn("depth", col("steps") + col("depth"))
    )
    return chains.filter(~col("climbing")).unionByName(advanced.select(*chains.columns))
