"""Approximate nearest-neighbour graph of unit vectors, built with NN-descent (Dong, Charikar and Li, 2011).

Random-hyperplane LSH seeds the neighbour lists. Each iteration runs a local join that compares the forward and reverse
neighbours of each vector, and every vector keeps its best candidates. A list that fills up with *links* (neighbours
above the similarity threshold) doubles in capacity. Recall against a brute-force sample decides when to stop.

Vectors are shuffled as half-precision *sketches*, so similarities here have an error of up to SKETCH_ERROR.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import acos, ceil, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.llm.arrays import (
    columns_to_numpy,
    from_binary,
    from_lists,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    component_roots,
    concat_ranges,
    segment_sums,
    to_lists,
)
from corretaje.llm.tasks import Columns, map_batches, map_groups
from corretaje.operators.joins import attach, semi_join
from corretaje.sources.workspace import materialize_step

SKETCH_DTYPE = np.float16
# The relative rounding error per component is at most 2^-11, so a dot product of unit vectors is off by at most 2^-10.
SKETCH_ERROR = 0.0011

# Candidate kinds: existing neighbour, new candidate, or bridge (only records that two saturated vectors are connected).
_LISTED, _OFFERED, _BRIDGE = range(3)
# Number of below-threshold candidates that a vector receives from one group.
_CANDIDATES_PER_JOIN = 3
_ROW_BATCH_SIZE = 500
# Approximate number of probes and points in each cell of the brute-force comparison.
_PROBES_AT_ONCE = 8000
_POINTS_AT_ONCE = 8000
_CANDIDATE_SCHEMA = "key long, other long, similarity float, kind int"
_GRAPH_SCHEMA = (
    "key long, neighbours array<struct<other:long,similarity:float,is_new:boolean>>, bridges array<long>, "
    "links long, new_links long, floor float"
)


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Neighbour lists start with `neighbours` entries and grow to `max_neighbours`. A vector with that many links is
    *saturated*, and links among saturated vectors are counted rather than listed. Seeding uses `tables` LSH tables with
    buckets of about `bucket_size` vectors. One vector in `probe_every`, and at least `probes` in total, is sampled as a
    *probe* and compared with all others. The search stops once both saturated and unsaturated probes reach `recall` and
    an iteration adds less than a `tolerance` fraction of new links. An iteration reseeds if the measured recall, or the
    LSH collision probability of an isolated pair, is below `recall`.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    tables: int = 12
    bucket_size: int = 256
    probes: int = 2000
    recall: float = 0.98
    tolerance: float = 0.002
    max_passes: int = 20
    probe_every: int = 50


def _matrices_by_dimension(
    sketches: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    values, offsets = from_binary(sketches, SKETCH_DTYPE)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, values[concat_ranges(offsets[rows], dims[rows])].astype(
            np.float32
        ).reshape(-1, dim)


def _hyperplane_buckets(
    tables: range, bits: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for rows, vectors in _matrices_by_dimension(batch["sketch"]):
        for table in tables:
            rng = np.random.default_rng([table, vectors.shape[1]])
            sign_bits = vectors @ rng.standard_normal((vectors.shape[1], bits)) > 0
            yield mix64(
                sign_bits @ (1 << np.arange(bits)) + rng.integers(2**62)
            ), batch["key"].take(rows)


def _num_hash_bits(num_points: int, descent: NNDescentConfig) -> int:
    return ceil(log2(max(num_points / descent.bucket_size, 1)))


def _collision_probability(
    num_points: int, threshold: float, descent: NNDescentConfig, seed_rounds: int
) -> float:
    """Return the probability that a pair at the threshold has shared an LSH bucket.

    Unlike sampled recall, this also covers links that are too rare for any probe to detect.
    """
    per_table_probability = (
        1 - acos(np.clip(threshold, -1, 1)) / pi
    ) ** _num_hash_bits(num_points, descent)
    return 1 - (1 - per_table_probability) ** (seed_rounds * descent.tables)


def _seed_groups(
    points: DataFrame, num_points: int, descent: NNDescentConfig, seed_round: int
) -> DataFrame:
    """Return (group, key, is_new), grouping vectors by LSH bucket. Oversized buckets are split by salting."""
    tables = range(seed_round * descent.tables, (seed_round + 1) * descent.tables)
    bits = _num_hash_bits(num_points, descent)
    hashed = map_batches(
        points, partial(_hyperplane_buckets, tables, bits), "bucket long, key long"
    )
    salt_counts = hashed.groupBy("bucket").agg(
        F.ceil(F.count("*") / (2 * descent.bucket_size)).alias("parts")
    )
    salt = F.pmod(F.xxhash64("bucket", "key"), F.coalesce("parts", F.lit(1)))
    joined = attach(hashed, salt_counts.where(F.col("parts") > 1), ["bucket"])
    return joined.select(
        F.xxhash64("bucket", salt).alias("group"), "key", F.lit(True).alias("is_new")
    )


def _neighbour_groups(graph: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return (group, key, is_new), grouping each vector with its neighbours and its nearest reverse neighbours."""
    unsaturated = graph.where(F.col("links") < descent.max_neighbours)
    edges = unsaturated.select("key", F.inline("neighbours"))
    rank = F.row_number().over(
        Window.partitionBy("other").orderBy(F.desc("similarity"), "key")
    )
    reverse_edges = edges.withColumn("place", rank).where(
        F.col("place") <= descent.neighbours
    )
    # A saturated vector accepts no candidates, but its neighbours are still compared with its new reverse neighbours.
    saturated = semi_join(
        graph.where(F.col("links") == descent.max_neighbours),
        reverse_edges.where("is_new"),
        {"other": "key"},
    )
    return (
        edges.union(saturated.select("key", F.inline("neighbours")))
        .select(F.col("key").alias("group"), F.col("other").alias("key"), "is_new")
        .union(reverse_edges.select("other", "key", "is_new"))
        .union(unsaturated.select("key", "key", F.lit(False)))
    )


def _local_joins(
    threshold: float, descent: NNDescentConfig, members: pa.Table
) -> Iterator[Columns]:
    """Compare the vectors within each group and yield candidates and bridges.

    A vector's candidates are its links plus a few more, limited to those above its list's minimum similarity (`floor`).
    """
    groups, keys, is_new, min_similarities = columns_to_numpy(
        members, "group", "key", "is_new", "floor"
    )
    values, offsets = from_binary(members["sketch"], SKETCH_DTYPE)
    values = values.astype(np.float32)
    candidates, roots = [], np.arange(len(keys))
    for start, end in pairwise(run_offsets(groups).tolist()):
        size = end - start
        vectors = values[offsets[start] : offsets[end]].reshape(size, -1)
        scores = np.where(
            keys[start:end, None] == keys[start:end], -np.inf, vectors @ vectors.T
        )
        link_counts = np.count_nonzero(scores >= threshold, axis=1)
        top_k = np.minimum(
            link_counts + _CANDIDATES_PER_JOIN, min(descent.max_neighbours, size)
        )
        cutoffs = np.sort(scores, axis=1)[np.arange(size), -top_k]
        is_new_pair = is_new[start:end, None] | is_new[start:end]
        left, right = np.nonzero(
            (scores >= cutoffs[:, None])
            & (scores > min_similarities[start:end, None])
            & is_new_pair
        )
        candidates.append((start + left, start + right, scores[left, right]))
        # A saturated vector accepts no candidates, so it needs a bridge even for a single link.
        if (
            link_counts.max() > 1
            or link_counts[np.isposinf(min_similarities[start:end])].any()
        ):
            roots[start:end] = start + component_roots(
                size, *np.nonzero(scores >= threshold)
            )
    left, right, similarity = map(np.concatenate, zip(*candidates))
    distinct = np.unique(mix64(keys[left]) + keys[right], return_index=True)[1]
    yield keys[left[distinct]], keys[right[distinct]], similarity[distinct], np.full(
        len(distinct), _OFFERED
    )
    bridged = np.flatnonzero(keys[roots] != keys)
    yield keys[bridged], keys[roots[bridged]], np.ones(
        len(bridged), np.float32
    ), np.full(len(bridged), _BRIDGE)


def _update_neighbour_lists(
    threshold: float, descent: NNDescentConfig, offers: pa.Table
) -> Iterator[Columns]:
    keys, other_keys, similarity, kinds = columns_to_numpy(
        offers, "key", "other", "similarity", "kind"
    )
    key_offsets = run_offsets(keys)
    rows = offsets_to_row_indices(key_offsets)
    row_boundaries = np.arange(len(key_offsets))
    order = np.lexsort((kinds, other_keys, rows))
    distinct = order[
        run_offsets(rows[order], other_keys[order], kinds[order] == _BRIDGE)[:-1]
    ]
    bridges = distinct[kinds[distinct] == _BRIDGE]
    ranked = distinct[kinds[distinct] != _BRIDGE]
    ranked = ranked[np.lexsort((-similarity[ranked], rows[ranked]))]

    offsets = np.searchsorted(rows[ranked], row_boundaries)
    link_counts = segment_sums(similarity[ranked] >= threshold, offsets).clip(
        max=descent.max_neighbours
    )
    doublings = (
        np.ceil(np.log2((link_counts + 1) / descent.neighbours))
        .clip(min=0)
        .astype(np.int64)
    )
    capacity = (descent.neighbours << doublings).clip(max=descent.max_neighbours)
    top_k = ranked[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), capacity))]

    offsets = np.searchsorted(rows[top_k], row_boundaries)
    is_saturated = link_counts == descent.max_neighbours
    is_new = kinds[top_k] == _OFFERED
    min_similarity = np.where(
        np.diff(offsets) == capacity,
        np.append(similarity[top_k], 0)[offsets[1:] - 1],
        -np.inf,
    )
    entries = pa.StructArray.from_arrays(
        [other_keys[top_k], similarity[top_k], is_new],
        ["other", "similarity", "is_new"],
    )
    yield (
        keys[key_offsets[:-1]],
        to_lists(entries, offsets),
        to_lists(other_keys[bridges], np.searchsorted(rows[bridges], row_boundaries)),
        link_counts,
        np.where(
            is_saturated,
            0,
            segment_sums(is_new & (similarity[top_k] >= threshold), offsets),
        ),
        np.where(is_saturated, np.inf, min_similarity).astype(np.float32),
    )


def _refine_graph(
    points: DataFrame,
    graph: DataFrame | None,
    groups: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
) -> DataFrame:
    default_floor = F.lit(-np.inf).cast("float")
    if graph is None:
        points = points.withColumn("floor", default_floor)
    else:
        points = points.join(graph, "key", "left").select(
            "key", "sketch", F.coalesce("floor", default_floor).alias("floor")
        )
    members = attach(groups, points, ["key"], "inner")
    candidates = map_groups(
        members, "group", partial(_local_joins, threshold, descent), _CANDIDATE_SCHEMA
    )
    if graph is not None:
        existing = graph.select("key", F.inline("neighbours")).select(
            "key", "other", "similarity", F.lit(_LISTED)
        )
        bridges = graph.select(
            "key", F.explode("bridges"), F.lit(1).cast("float"), F.lit(_BRIDGE)
        )
        candidates = candidates.union(existing).union(bridges)
    return materialize_step(
        map_groups(
            candidates,
            "key",
            partial(_update_neighbour_lists, threshold, descent),
            _GRAPH_SCHEMA,
        )
    )


def _unit_vectors(
    points: pa.RecordBatch | pa.Table, rows: np.ndarray, dim: int
) -> np.ndarray:
    vectors = points["unit"].take(rows)
    values, _ = from_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return values.to_numpy().reshape(-1, dim)


def _probe_links(probes: pa.Table, batch: pa.Table, threshold: float) -> Columns:
    probes_by_dim = {
        vectors.shape[1]: (rows, vectors)
        for rows, vectors in _matrices_by_dimension(probes["sketch"])
    }
    keys, (near_counts, expected_links) = probes["key"].to_numpy(), np.zeros(
        (2, len(probes)), np.int64
    )
    other_keys, copies = columns_to_numpy(batch, "key", "copies")
    for start in range(0, len(batch), _ROW_BATCH_SIZE):
        for other_rows, vectors in _matrices_by_dimension(
            batch["sketch"].slice(start, _ROW_BATCH_SIZE)
        ):
            if (dim := vectors.shape[1]) in probes_by_dim:
                (rows, probe_vectors), other_rows = (
                    probes_by_dim[dim],
                    start + other_rows,
                )
                is_near = (probe_vectors @ vectors.T >= threshold - SKETCH_ERROR) & (
                    keys[rows, None] != other_keys[other_rows]
                )
                probe_mask = is_near.any(axis=1)
                other_mask = is_near.any(axis=0)
                rows, other_rows, is_near = (
                    rows[probe_mask],
                    other_rows[other_mask],
                    is_near[np.ix_(probe_mask, other_mask)],
                )
                is_link = is_near & (
                    _unit_vectors(probes, rows, dim)
                    @ _unit_vectors(batch, other_rows, dim).T
                    >= threshold
                )
                near_counts[rows] += np.count_nonzero(is_near, axis=1)
                expected_links[rows] += is_link @ copies[other_rows]
    return (
        keys[near_counts > 0],
        near_counts[near_counts > 0],
        expected_links[near_counts > 0],
    )


def _scan_probe_cells(threshold: float, cells: pa.Table) -> Iterator[Columns]:
    for start, end in pairwise(run_offsets(cells["cell"].to_numpy()).tolist()):
        is_probe = cells["is_probe"][start:end].to_numpy()
        if is_probe.any() and not is_probe.all():
            probes_and_points = (
                cells[start:end].filter(mask).combine_chunks()
                for mask in (is_probe, ~is_probe)
            )
            yield _probe_links(*probes_and_points, threshold)


def _ground_truth_links(
    points: DataFrame, num_points: int, num_probes: int, threshold: float
) -> DataFrame:
    """Count, by brute force, each probe's matches by sketch (`near`) and the rows that it should link to (`due`).

    Keys are hashes, so the lowest keys form a random sample. Probe and point blocks are cross joined in a single job.
    """

    def assign_block(num_blocks: int) -> Column:
        return F.pmod("key", F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    num_probe_blocks = max(ceil(num_probes / _PROBES_AT_ONCE), 1)
    num_point_blocks = max(ceil(num_points / _POINTS_AT_ONCE), 1)
    sample = points.where(
        F.col("key") / 2.0**64 + 0.5 <= num_probes / max(num_points, 1)
    )
    probe_blocks = sample.select(
        "*",
        F.lit(True),
        assign_block(num_probe_blocks),
        explode_blocks(num_point_blocks),
    )
    point_blocks = points.select(
        "*",
        F.lit(False),
        explode_blocks(num_probe_blocks),
        assign_block(num_point_blocks),
    )
    grid = probe_blocks.union(point_blocks).toDF(*points.columns, "is_probe", "x", "y")
    cells = grid.withColumn("cell", F.col("x") * num_point_blocks + F.col("y"))
    counts = map_groups(
        cells,
        "cell",
        partial(_scan_probe_cells, threshold),
        "key long, near long, due long",
    )
    totals = counts.groupBy("key").agg(
        F.sum("near").alias("near"), F.sum("due").alias("due")
    )
    return materialize_step(totals.where(F.col("due") > 0))


def _estimate_list_recall(
    graph: DataFrame, ground_truth: DataFrame, descent: NNDescentConfig
) -> float:
    """Return the mean recall of the neighbour lists of unsaturated probes, or 1 if there are no such probes."""
    probe_recall = F.least(F.coalesce("links", F.lit(0)) / F.col("near"), F.lit(1.0))
    unsaturated = ground_truth.where(F.col("near") < descent.max_neighbours)
    return (
        unsaturated.join(graph, "key", "left")
        .agg(F.coalesce(F.avg(probe_recall), F.lit(1.0)))
        .first()[0]
    )


def _estimate_recall(
    matches: DataFrame, ground_truth: DataFrame, descent: NNDescentConfig
) -> float | None:
    """Return the mean link recall of the saturated or the unsaturated probes, whichever is lower."""
    link_counts = matches.groupBy("key").agg(F.sum("links").alias("links"))
    probe_recall = F.least(F.coalesce("links", F.lit(0)) / F.col("due"), F.lit(1.0))
    by_saturation = ground_truth.join(link_counts, "key", "left").groupBy(
        F.col("near") < descent.max_neighbours
    )
    return (
        by_saturation.agg(F.avg(probe_recall).alias("recall"))
        .agg(F.min("recall"))
        .first()[0]
    )


def find_links(
    points: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
    verify: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, float | None]:
    """Return verified matches for distinct points (key, copies, unit, sketch) and their recall, even if below target.

    Each graph row has a `key`, its `neighbours`, the number of those that are `links`, and `bridges` to connected keys.
    `verify` converts the graph into matches, whose `links` sum to the number of rows that each `key` links to.
    The recall is None (unknown) if no probe has a link and not every point is a probe.
    """
    num_points = points.count()
    sketches = points.select("key", "sketch")
    sketch_threshold = threshold - SKETCH_ERROR
    num_probes = min(
        max(descent.probes, ceil(num_points / descent.probe_every)), num_points
    )
    ground_truth = _ground_truth_links(points, num_points, num_probes, threshold)
    graph = _refine_graph(
        sketches,
        None,
        _seed_groups(sketches, num_points, descent, 0),
        sketch_threshold,
        descent,
    )
    seed_rounds = 1
    for iteration in range(descent.max_passes + 1):
        is_last = iteration == descent.max_passes
        is_low_recall = (
            _collision_probability(num_points, threshold, descent, seed_rounds)
            < descent.recall
            or _estimate_list_recall(graph, ground_truth, descent) < descent.recall
        )
        is_growing = (
            not iteration
            or graph.agg(
                F.sum("new_links") > descent.tolerance * F.sum("links")
            ).first()[0]
        )
        if is_last or not (is_low_recall or is_growing):
            matches = materialize_step(verify(graph))
            recall = _estimate_recall(matches, ground_truth, descent)
            is_low_recall = recall is not None and recall < descent.recall
            if is_last or not is_low_recall:
                break
        groups = _neighbour_groups(graph, descent)
        if is_low_recall:
            groups = groups.union(
                _seed_groups(sketches, num_points, descent, seed_rounds)
            )
            seed_rounds = seed_rounds + 1
        graph = _refine_graph(sketches, graph, groups, sketch_threshold, descent)
    return matches, 1.0 if recall is None and num_probes == num_points else recall
