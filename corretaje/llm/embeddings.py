"""Near-duplicate vector detection by cosine similarity.

Identical vectors are deduplicated into one point. NN-descent generates candidate links between points, and each link is
verified in double precision.

Points with more links than fit in a neighbour list form dense clusters (the `crowd` column), each represented by its
centroid and its members' angles to that centroid. Members within half the threshold angle are all linked to each other,
so they are only counted. The rest are compared with members at a similar angle, in tiles that emit counts, not pairs.
"""

from collections.abc import Iterator
from functools import partial
from math import acos
from warnings import warn

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.llm.arrays import (
    columns_to_numpy,
    from_lists,
    offsets_to_row_indices,
    component_roots,
    to_binary,
    to_lists,
)
from corretaje.llm.components import connected_components, label_duplicate_groups
from corretaje.llm.nn_descent import (
    SKETCH_DTYPE,
    SKETCH_ERROR,
    NNDescentConfig,
    find_links,
)
from corretaje.llm.tasks import Columns, map_batches
from corretaje.operators.joins import attach, flag_matches, semi_join
from corretaje.sources.workspace import materialize_step

POINTS_PER_TILE = 1024

# Tolerance well above the floating-point error of a computed angle.
_ANGLE_MARGIN = 1e-6
_LINK_RESULT_SCHEMA = "key long, root long, links long"


def _normalize_vectors(batch: pa.RecordBatch) -> Iterator[Columns]:
    values, offsets = from_lists(batch["embedding"])
    values = values.to_numpy().astype(np.float64)
    rows = offsets_to_row_indices(offsets)
    # Scale first so that squaring very large or small components does not overflow or underflow.
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[rows]
    sketches = to_binary(values.astype(SKETCH_DTYPE), offsets)
    yield batch["key"], batch["copies"], batch["first_id"], to_lists(
        values, offsets
    ), sketches


def _build_distinct_points(rows: DataFrame) -> DataFrame:
    deduplicated = (
        rows.where(F.isnotnull("key"))
        .groupBy("key")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            F.first("embedding").alias("embedding"),
        )
    )
    schema = "key long, copies long, first_id long, unit array<double>, sketch binary"
    return materialize_step(map_batches(deduplicated, _normalize_vectors, schema))


def _dot_product(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _verify_pairs(pairs: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Return link results for both endpoints of each pair (key, other) whose exact similarity meets the threshold."""
    endpoints = points.select("key", "copies", "unit")
    joined = attach(
        attach(pairs, endpoints, ["key"]),
        endpoints.toDF("other", "other_copies", "other_unit"),
        ["other"],
    )
    verified = joined.where(_dot_product("unit", "other_unit") >= threshold)
    endpoint_rows = F.stack(
        F.lit(2), "key", "other", "other_copies", "other", "other", "copies"
    )
    return verified.select(endpoint_rows.alias("key", "root", "links"))


def _compare_tiles(threshold: float, batch: pa.RecordBatch) -> Iterator[Columns]:
    for tile, other_tile, is_same in zip(
        batch["points"], batch["other_points"], batch["is_same"].to_pylist()
    ):
        points = (
            tile.values
            if is_same
            else pa.concat_arrays([tile.values, other_tile.values])
        )
        keys, copies = columns_to_numpy(points, "key", "copies")
        vectors = points.field("unit").flatten().to_numpy().reshape(len(points), -1)
        right_offset = 0 if is_same else len(tile)
        left, right = np.nonzero(
            vectors[: len(tile)] @ vectors[right_offset:].T >= threshold
        )
        right += right_offset
        left, right = left[left < right], right[left < right]
        link_counts = np.zeros(len(keys), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = keys[component_roots(len(keys), left, right)]
        yield keys[link_counts > 0], roots[link_counts > 0], link_counts[
            link_counts > 0
        ]


def _tiled_findings(
    members: DataFrame, threshold: float, tile_points: int
) -> DataFrame:
    """Return link results for members of the same cluster at most two shells apart, unless both are in shell 0."""
    shell_cols = ["crowd", "shell"]
    tile_counts = materialize_step(
        members.groupBy(shell_cols).agg(
            F.ceil(F.count("*") / tile_points).alias("tiles")
        )
    )
    tiles = materialize_step(
        attach(members, tile_counts, shell_cols, "inner")
        .groupBy(*shell_cols, F.pmod("key", "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("key", "copies", "unit")).alias("points"))
    )
    other_shell = F.explode(
        F.sequence(F.greatest("shell", F.lit(1)), F.col("shell") + 2)
    ).alias("other_shell")
    join_keys = {"crowd": "crowd", "shell": "other_shell"}
    is_same_shell = F.col("shell") == F.col("other_shell")
    tile_pairs = attach(
        tiles.select(*shell_cols, "tile", other_shell), tile_counts, join_keys, "inner"
    ).withColumn(
        "other_tile",
        F.explode(
            F.sequence(
                F.when(is_same_shell, F.col("tile")).otherwise(0), F.col("tiles") - 1
            )
        ),
    )
    other_tiles = tiles.withColumnRenamed("points", "other_points")
    joined = attach(
        attach(tile_pairs, tiles, [*shell_cols, "tile"]),
        other_tiles,
        {**join_keys, "tile": "other_tile"},
    )
    is_same = (is_same_shell & (F.col("tile") == F.col("other_tile"))).alias("is_same")
    return map_batches(
        joined.select("points", "other_points", is_same),
        partial(_compare_tiles, threshold),
        _LINK_RESULT_SCHEMA,
    )


def assign_dense_clusters(
    points: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Add each point's cluster (`crowd`) and `shell`: its angle to the centroid, binned by half the threshold angle."""
    roots = connected_components(edges).toDF("key", "crowd")
    members = materialize_step(
        points.join(roots, "key", "left").withColumn(
            "crowd", F.coalesce("crowd", "key")
        )
    )
    dim_means = (
        members.select("crowd", F.posexplode("unit"))
        .groupBy("crowd", "pos")
        .agg(F.avg("col").alias("mean"))
    )
    mean_vector = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    centroids = dim_means.groupBy("crowd").agg(mean_vector.alias("mean"))
    cosine = F.coalesce(
        F.try_divide(
            _dot_product("unit", "mean"), F.sqrt(_dot_product("mean", "mean"))
        ),
        F.lit(0.0),
    )
    angle = F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))
    shell = F.floor(
        2 * (angle + _ANGLE_MARGIN) / (acos(np.clip(threshold, -1, 1)) + _ANGLE_MARGIN)
    )
    return materialize_step(
        attach(members, centroids, ["crowd"]).withColumn("shell", shell).drop("mean")
    )


def _dense_cluster_links(
    members: DataFrame, threshold: float, tile_points: int
) -> DataFrame:
    core = members.where(F.col("shell") == 0)
    core_stats = core.groupBy("crowd").agg(
        F.min("key").alias("root"), F.sum("copies").alias("rows")
    )
    core_links = attach(core, core_stats, ["crowd"]).select(
        "key", "root", (F.col("rows") - F.col("copies")).alias("links")
    )
    return core_links.union(_tiled_findings(members, threshold, tile_points))


def _links_from_graph(
    points: DataFrame,
    graph: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
    tile_points: int,
) -> DataFrame:
    def get_candidate_edges(neighbour_lists: DataFrame) -> DataFrame:
        edges = neighbour_lists.select("key", F.inline("neighbours"))
        return edges.where(F.col("similarity") >= threshold - SKETCH_ERROR).select(
            "key", "other"
        )

    saturated = graph.where(F.col("links") == descent.max_neighbours)
    pairs = get_candidate_edges(graph).select(
        F.greatest("key", "other").alias("key"), F.least("key", "other").alias("other")
    )
    if saturated.isEmpty():
        return _verify_pairs(pairs.distinct(), points, threshold)
    flagged_pairs = flag_matches(
        flag_matches(pairs, saturated, ["key"], "first"),
        saturated,
        {"key": "other"},
        "second",
    )
    sparse_pairs = (
        flagged_pairs.where(~F.col("first") | ~F.col("second"))
        .select("key", "other")
        .distinct()
    )
    cluster_edges = get_candidate_edges(saturated).union(
        saturated.select("key", F.explode("bridges"))
    )
    members = assign_dense_clusters(
        semi_join(points.select("key", "copies", "unit"), saturated, ["key"]),
        cluster_edges,
        threshold,
    )
    return _verify_pairs(sparse_pairs, points, threshold).union(
        _dense_cluster_links(members, threshold, tile_points)
    )


def _brute_force_links(
    points: DataFrame, threshold: float, tile_points: int
) -> DataFrame:
    """Return exact link results by comparing all pairs of points with the same dimension."""
    members = points.select(
        "key", "copies", "unit", F.size("unit").alias("crowd"), F.lit(1).alias("shell")
    )
    return materialize_step(_tiled_findings(members, threshold, tile_points))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    descent: NNDescentConfig = NNDescentConfig(),
    tile_points: int = POINTS_PER_TILE,
) -> DataFrame:
    """Link vectors (vec_id, embedding) with cosine similarity of at least `threshold`, using approximate search.

    Pairs below the threshold are never linked. Returns one row per input row with `vec_id`, `n_links` (the number of
    other rows it links to directly), `component_id` (the smallest id in its connected component), `kept` (whether that
    id is its own) and the search's `audited_recall`, which is null if the audit used a sample that contained no links.
    If NN-descent runs out of iterations below the target recall, this warns and falls back to a brute-force comparison,
    which takes quadratic time but is exact.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked, nor are vectors
    of different dimensions. A repeated row is treated like any other duplicate, and `component_id` is null only if all
    ids in the component are null. Other columns are ignored, and empty input produces an empty result.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    key = F.when(
        is_finite & F.exists(embedding, lambda value: value != 0), F.xxhash64(embedding)
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        key.alias("key"),
        embedding.alias("embedding"),
    )

    points = _build_distinct_points(rows)
    verify_links = partial(
        _links_from_graph,
        points,
        threshold=threshold,
        descent=descent,
        tile_points=tile_points,
    )
    link_results, recall = find_links(
        points.drop("first_id"), threshold, descent, verify_links
    )
    if recall is not None and recall < descent.recall:
        warn(
            f"The descent ended with a recall of only {recall:.6f}, so all vectors are compared",
            stacklevel=2,
        )
        link_results = _brute_force_links(points, threshold, tile_points)
        recall = 1.0
    labels = label_duplicate_groups(
        points.select("key", "copies", "first_id"), link_results
    )
    component_id = F.coalesce("component_id", "vec_id")
    return attach(rows.drop("embedding"), labels, ["key"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )
