"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, xxhash64

from footfall.graph.contraction import (
    contract_graph,
    compose_mappings,
    label_groups,
    resolve_node_mapping,
    build_user_graph,
)
from footfall.sinks.scratch import Scratch


def find_connected_components(messages: DataFrame, as_of: date) -> DataFrame:
    """Return each user's component id (the smallest user id in the component) and component size."""
    with Scratch(messages.sparkSession, "components") as scratch:
        user_graph, metrics = scratch.save_and_measure(
            build_user_graph(messages, as_of), edges=count("*")
        )
        _, mappings = coarsen_graph(user_graph, metrics["edges"], 0, scratch)
        membership = scratch.save(resolve_node_mapping(user_graph, mappings))
        return label_groups(scratch.result(membership), "component")


def coarsen_graph(
    input_graph: DataFrame, num_edges: int, max_edges: int, scratch: Scratch
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract a graph until at most ``max_edges`` edges remain. Return the contracted graph and the node mappings.

    In each iteration, every node points to the lowest-hash node among itself and its neighbours, and nodes with
    the same target after two hops are merged. Hashing randomises the node order, so even a long chain of consecutive
    ids shrinks substantially per iteration. All scratch tables except the input graph and the results are deleted.
    """
    graph, mappings = input_graph, []
    while num_edges > max_edges:
        min_neighbours = scratch.save(_find_min_hash_neighbours(graph))
        mappings.append(
            scratch.save(compose_mappings(min_neighbours, [min_neighbours]))
        )
        remaining_edges = contract_graph(graph, mappings[-1]).filter(
            col("node") != col("neighbour")
        )
        graph, metrics = scratch.save_and_measure(remaining_edges, edges=count("*"))
        num_edges = metrics["edges"]
        scratch.keep_only(input_graph, graph, *mappings)
    return graph, mappings


def _find_min_hash_neighbours(graph: DataFrame) -> DataFrame:
    neighbour_hash = xxhash64("neighbour")
    return (
        graph.filter(neighbour_hash < xxhash64("node"))
        .groupBy("node")
        .agg(min_by("neighbour", neighbour_hash).alias("into"))
    )
