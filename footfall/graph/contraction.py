"""Graph contraction helpers shared by connected components and community detection.

A graph is an edge list of ``node, neighbour, links`` that stores every edge in both directions. A node mapping
is a DataFrame of ``node, into``; nodes that are not listed map to themselves.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from footfall.functions.aggregates import explode_rows
from footfall.operators.hot_keys import join_skewed
from footfall.operators.messaging import USER_PAIR_KEY, get_user_pair_messages


def build_user_graph(messages: DataFrame, as_of: date) -> DataFrame:
    """Build an undirected graph with an edge of weight 1 between two users if either has messaged the other."""
    user_a, user_b = map(col, USER_PAIR_KEY)
    symmetric_edges = explode_rows(
        {"node": user_a, "neighbour": user_b}, {"node": user_b, "neighbour": user_a}
    )
    return (
        get_user_pair_messages(messages, as_of)
        .select(*USER_PAIR_KEY)
        .distinct()
        .select(symmetric_edges, lit(1).cast("long").alias("links"))
    )


def relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node id in ``node_col`` with its mapped id, leaving unmapped ids unchanged."""
    return (
        df.join(mapping.select(col("node").alias(node_col), "into"), node_col, "left")
        .withColumn(node_col, coalesce("into", node_col))
        .select(*df.columns)
    )


def contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    """Merge nodes according to a mapping and sum the edge weights. Edges within a merged node become a self-loop."""
    relabelled = relabel_nodes(
        relabel_nodes(graph, "node", mapping), "neighbour", mapping
    )
    return relabelled.groupBy("node", "neighbour").agg(F.sum("links").alias("links"))


def compose_mappings(
    mapping: DataFrame, next_mappings: Sequence[DataFrame]
) -> DataFrame:
    """Compose node mappings by applying each of ``next_mappings`` in order to the targets of ``mapping``."""
    composed = mapping.withColumnRenamed("into", "end")
    for next_mapping in next_mappings:
        composed = relabel_nodes(composed, "end", next_mapping)
    return composed.withColumnRenamed("end", "into")


def resolve_node_mapping(nodes: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Map every distinct ``node`` to its final id after applying the mappings in order."""
    return compose_mappings(
        nodes.select("node").distinct().withColumn("into", col("node")), mappings
    )


def label_groups(membership: DataFrame, prefix: str) -> DataFrame:
    """Given a mapping that covers all users, return each user's group id (its smallest user id) and group size."""
    groups = membership.groupBy("into").agg(
        F.min("node").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return (
        join_skewed(membership, groups, "into")
        .drop("into")
        .withColumnRenamed("node", "user_id")
    )
