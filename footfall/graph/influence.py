"""PageRank on the directed sender-to-receiver message graph."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.functions.aggregates import explode_rows, total
from footfall.operators.messaging import get_user_pair_messages
from footfall.sinks.scratch import Scratch, cached

# Each sender's edges are hashed into shards of roughly this size to avoid task skew from bot accounts.
EDGES_PER_SHARD = 100_000
EDGES_PER_PARTITION = 4_000_000

_SHARD_KEY = ["user_id", "shard"]


def compute_pagerank(
    messages: DataFrame,
    as_of: date,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each user's in-degree (``senders``), out-degree (``receivers``) and PageRank ``score``. Scores sum to 1.

    Edges are partitioned once and cached, so each iteration only shuffles scores. A score is the damped sum of
    incoming contributions plus a uniform teleport term. That term is chosen so that the scores sum to 1, which
    also redistributes the scores of dangling nodes (users with no outgoing edges).
    """
    with Scratch(messages.sparkSession, "influence") as scratch:
        edges = scratch.save(
            get_user_pair_messages(messages, as_of)
            .select("user_id", "receiver_id")
            .distinct()
        )
        degrees, counts = scratch.save_and_measure(
            _compute_degrees(edges), users=count("*"), links=total("receivers")
        )
        uniform_score = 1 / max(counts["users"], 1)
        users, score = degrees, lit(uniform_score)
        shards = ceil(col("receivers") / links_per_shard)
        with cached(
            _shard_edges(edges.join(degrees, "user_id"), shards, counts["links"])
        ) as sharded_edges:
            for _ in range(iterations):
                incoming_scores = _sum_incoming_scores(
                    users.withColumn("score", score), sharded_edges, shards
                )
                users, metrics = scratch.save_and_measure(
                    incoming_scores, inflow=total("inflow")
                )
                score = (
                    1 - damping * metrics["inflow"]
                ) * uniform_score + damping * col("inflow")
                scratch.keep_only(edges, degrees, users)
        return scratch.result(users).select(
            "user_id", "senders", "receivers", score.alias("score")
        )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = explode_rows(
        {"user": col("receiver_id"), "incoming": True},
        {"user": col("user_id"), "incoming": False},
    )
    return (
        edges.select(endpoints)
        .groupBy(col("user").alias("user_id"))
        .agg(
            count_if("incoming").alias("senders"),
            count_if(~col("incoming")).alias("receivers"),
        )
    )


def _shard_edges(edges: DataFrame, shards: Column, num_edges: int) -> DataFrame:
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        num_edges // EDGES_PER_PARTITION,
    )
    return (
        edges.select(
            "user_id",
            pmod(xxhash64("receiver_id"), shards).alias("shard"),
            "receiver_id",
        )
        .repartition(num_partitions, *_SHARD_KEY)
        .sortWithinPartitions(*_SHARD_KEY)
    )


def _sum_incoming_scores(
    users: DataFrame, sharded_edges: DataFrame, shards: Column
) -> DataFrame:
    """Return each user's degrees and the sum of the score contributions from their senders."""
    outgoing_contributions = users.filter(col("receivers") > 0).select(
        "user_id",
        explode(sequence(lit(0), shards - 1)).alias("shard"),
        (col("score") / col("receivers")).alias("inflow"),
    )
    incoming_contributions = sharded_edges.join(
        outgoing_contributions, _SHARD_KEY
    ).select(col("receiver_id").alias("user_id"), "inflow")
    return (
        users.select("user_id", "senders", "receivers")
        .unionByName(incoming_contributions, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*[total(name).alias(name) for name in ("senders", "receivers", "inflow")])
    )
