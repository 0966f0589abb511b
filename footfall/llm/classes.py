"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from footfall.functions.aggregates import explode_rows
from footfall.graph.components import coarsen_graph
from footfall.graph.contraction import resolve_node_mapping
from footfall.llm.workers import ship_library
from footfall.sinks.scratch import Scratch


def linked_classes(
    edges: DataFrame, scratch: Scratch, max_task_edges: int
) -> DataFrame:
    """Map each node of a ``node, neighbour`` edge list to its component's representative, ``into``.

    The graph is contracted across the cluster until at most ``max_task_edges`` edges remain, then finished in
    a single task. The returned mapping is saved in ``scratch``.
    """
    ship_library(edges.sparkSession)
    node = col("node")
    neighbour = col("neighbour")
    symmetric_edges = explode_rows(
        {"node": node, "neighbour": neighbour}, {"node": neighbour, "neighbour": node}
    )
    with Scratch(edges.sparkSession, "classes") as pass_scratch:
        graph, metrics = pass_scratch.save_and_measure(
            edges.select(symmetric_edges, lit(1).alias("links")), edges=count("*")
        )
        coarse_graph, mappings = coarsen_graph(
            graph, metrics["edges"], 2 * max_task_edges, pass_scratch
        )
        final_mapping = (
            coarse_graph.select("node", "neighbour")
            .coalesce(1)
            .mapInArrow(_finish, "node long, into long")
        )
        return scratch.save(
            resolve_node_mapping(graph, [*mappings, final_mapping])
            if mappings
            else final_mapping
        )


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *[np.vstack(batch.columns) for batch in batches]]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "into": nodes[
                label_connected_components(len(nodes), *indices.reshape(2, -1))
            ],
        }
    )
