"""Community detection by greedy modularity maximisation."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from footfall.functions.aggregates import total
from footfall.graph.contraction import (
    contract_graph,
    label_groups,
    relabel_nodes,
    resolve_node_mapping,
    build_user_graph,
)
from footfall.sinks.scratch import Scratch


@dataclass(frozen=True)
class _Partitioning:
    """A partitioning of users into communities.

    ``mergers`` is the chain of node mappings from users to communities, and ``graph`` is the community graph.
    ``volumes`` holds each community's volume (the sum of its members' degrees), and ``link_ends`` is their total.
    """

    mergers: tuple[DataFrame, ...]
    graph: DataFrame
    volumes: DataFrame
    link_ends: int
    modularity: float

    @property
    def tables(self) -> tuple[DataFrame, ...]:
        return (*self.mergers, self.graph, self.volumes)


def detect_communities(
    messages: DataFrame, as_of: date, min_gain: float = 0.01
) -> DataFrame:
    """Return each user's community id (the smallest user id in the community) and community size.

    Each user starts in a singleton community. The first phase merges communities with their best neighbours,
    contracting the graph on every iteration. The second moves individual users to their best-connected community
    to correct poor early merges. Each phase stops when an iteration improves modularity by less than ``min_gain``,
    and an iteration that lowers it is discarded. Ties are broken by hashing ids, so the result is deterministic.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, but is {min_gain}")
    with Scratch(messages.sparkSession, "communities") as scratch:
        users = best = _build_partitioning(
            scratch, (), build_user_graph(messages, as_of)
        )
        for step in (
            partial(_merge_communities, scratch),
            partial(_reassign_users, scratch, users),
        ):
            gain = min_gain
            while best.link_ends and gain >= min_gain:
                candidate = step(best)
                gain = candidate.modularity - best.modularity
                best = candidate if gain > 0 else best
                scratch.keep_only(*users.tables, *best.tables)
        membership = scratch.save(resolve_node_mapping(users.volumes, best.mergers))
        return label_groups(scratch.result(membership), "community")


def _merge_communities(scratch: Scratch, division: _Partitioning) -> _Partitioning:
    mapping = scratch.save(_build_merge_mapping(division))
    return _build_partitioning(
        scratch, (*division.mergers, mapping), contract_graph(division.graph, mapping)
    )


def _reassign_users(
    scratch: Scratch, users: _Partitioning, division: _Partitioning
) -> _Partitioning:
    membership = scratch.save(resolve_node_mapping(users.volumes, division.mergers))
    new_membership = scratch.save(_assign_best_communities(users, division, membership))
    return _build_partitioning(
        scratch, (new_membership,), contract_graph(users.graph, new_membership)
    )


def _build_partitioning(
    scratch: Scratch, mappings: tuple[DataFrame, ...], graph: DataFrame
) -> _Partitioning:
    graph = scratch.save(graph)
    node_stats = graph.groupBy("node").agg(
        F.sum("links").alias("volume"),
        total("links", where=col("node") == col("neighbour")).alias("inside"),
    )
    volume = col("volume").cast("decimal(18,0)")
    volumes, metrics = scratch.save_and_measure(
        node_stats,
        ends=total("volume"),
        inside=total("inside"),
        squares=total(volume * volume),
    )
    total_volume = metrics["ends"]
    modularity = (
        metrics["inside"] / total_volume - int(metrics["squares"]) / total_volume**2
        if total_volume
        else 0.0
    )
    return _Partitioning(mappings, graph, volumes, total_volume, modularity)


def _build_merge_mapping(division: _Partitioning) -> DataFrame:
    """Merge mutual best neighbours, and merge each community that no other selected into its best neighbour.

    The second rule lets a hub absorb all its small neighbours in one iteration. Neither rule collapses a long chain.
    """
    node = col("node")
    neighbour = col("neighbour")
    partner = col("partner")
    gain = (
        col("links")
        - col("volume").cast("double") * col("neighbour_volume") / division.link_ends
    )
    tie_break = xxhash64(least(node, neighbour), greatest(node, neighbour))
    best_partners = (
        division.graph.filter(node != neighbour)
        .join(_select_volumes(division, "node", "volume"), "node")
        .join(_select_volumes(division, "neighbour", "neighbour_volume"), "neighbour")
        .filter(gain > 0)
        .groupBy("node")
        .agg(F.max(struct(gain, tie_break, "neighbour"))["neighbour"].alias("partner"))
    )
    mutual_pairs = (
        best_partners.groupBy(
            greatest(node, partner).alias("node"), least(node, partner).alias("into")
        )
        .agg(count("*").alias("choices"))
        .filter(col("choices") == 2)
        .drop("choices")
    )
    unselected = best_partners.join(
        best_partners.select(partner.alias("node")).distinct(), "node", "left_anti"
    )
    return mutual_pairs.unionByName(
        relabel_nodes(unselected, "partner", mutual_pairs).withColumnRenamed(
            "partner", "into"
        )
    )


def _assign_best_communities(
    users: _Partitioning, division: _Partitioning, membership: DataFrame
) -> DataFrame:
    """Map each user to the community with the highest modularity gain, holding all other assignments fixed."""
    current_communities = membership.select(
        "node", col("into").alias("neighbour"), lit(True).alias("is_own")
    )
    candidates = (
        relabel_nodes(users.graph, "neighbour", membership)
        .unionByName(current_communities, allowMissingColumns=True)
        .groupBy("node", "neighbour")
        .agg(total("links").alias("links"), (count("is_own") > 0).alias("is_own"))
        .join(_select_volumes(users, "node", "degree"), "node")
        .join(_select_volumes(division, "neighbour", "volume"), "neighbour")
    )
    volume_without_user = col("volume") - when(col("is_own"), col("degree")).otherwise(
        0
    )
    gain = col("links") - col("degree") / division.link_ends * volume_without_user
    return candidates.groupBy("node").agg(
        F.max(struct(gain, "is_own", "neighbour"))["neighbour"].alias("into")
    )


def _select_volumes(
    division: _Partitioning, join_key: str, volume_col: str
) -> DataFrame:
    return division.volumes.select(
        col("node").alias(join_key), col("volume").alias(volume_col)
    )
