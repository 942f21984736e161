"""Distributed connected components for graphs too large to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.llm.arrays import columns_to_numpy, component_roots
from corretaje.llm.tasks import Columns, map_partitions
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize_step

EDGE_BATCH_SIZE = 500_000

_EDGE_SCHEMA = "node long, root long"


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges with the same connectivity that link each node directly to the smallest node in its component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = nodes[component_roots(len(nodes), *node_indices.reshape(edges.shape))]
    return np.stack([nodes, roots])[:, nodes != roots]


def _contract_edges(edges: DataFrame, edges_at_once: int) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = np.zeros((2, 0), np.int64)
        for batch in batches:
            buffer = np.concatenate(
                [buffer, columns_to_numpy(batch, "node", "root")], axis=1
            )
            if buffer.shape[1] >= edges_at_once:
                # The last node may have more edges in the next batch, so carry its edge over to merge with them.
                star_edges = _to_star_edges(buffer)
                is_pending = star_edges[0] == buffer[0, -1]
                yield star_edges[:, ~is_pending]
                buffer = star_edges[:, is_pending]
        yield _to_star_edges(buffer)

    return map_partitions(edges, contract_partition, _EDGE_SCHEMA)


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another root."""
    endpoints = edges.select("node", F.lit(1).alias("is_leaf")).union(
        edges.select("root", F.lit(0))
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("is_leaf") + F.max(1 - F.col("is_leaf"))).alias("roles")
    )
    return role_counts.where(F.col("roles") > 1).count() == 0


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return (node, root) for each non-root node, given an edge list of two integer columns.

    The root is the smallest node in the component. The algorithm alternates the small-star and large-star steps of
    Kiveris et al. (2014). The small-star step also merges any other connected edges in the same task, so few iterations
    are needed. The edges of a large component are never grouped by its root, which avoids skew.
    """
    stars = _contract_edges(
        edges.toDF("node", "root").where(F.col("node") != F.col("root")), edges_at_once
    )
    while True:
        stars = materialize_step(
            _contract_edges(
                stars.repartition("node").sortWithinPartitions("node"), edges_at_once
            )
        )
        if _has_converged(stars):
            return stars
        parents = stars.groupBy("node").agg(F.min("root").alias("above"))
        stars = attach(stars, parents, {"node": "root"}).select(
            "node", F.coalesce("above", "root").alias("root")
        )


def label_duplicate_groups(groups: DataFrame, link_results: DataFrame) -> DataFrame:
    """Return (key, n_links, component_id, component) for each group of identical rows.

    `groups` has columns (key, copies, first_id). Each row of `link_results` connects a `key` to a `root` and adds
    `links` to that key's link count. Exact duplicates count as linked to each other. `component` uniquely identifies a
    component, even if several share a `component_id`.
    """
    roots = connected_components(link_results.select("key", "root")).withColumnRenamed(
        "node", "key"
    )
    link_counts = link_results.groupBy("key").agg(F.sum("links").alias("links"))
    labelled = groups.join(roots, "key", "left").withColumn(
        "component", F.coalesce("root", "key")
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    with_counts = labelled.join(link_counts, "key", "left").select(
        "key", "component", n_links.alias("n_links")
    )
    return attach(with_counts, component_ids, ["component"])
