"""Exact Jaccard similarity self-join on word shingles, using dual-tree traversal of signature trees.

1. Texts with identical shingles are deduplicated into one set. Shingles that occur in exactly the same sets are merged
   into one weighted *atom*, and those unique to one set are only counted. No text is shuffled.
2. Prefix filtering: a set's *prefix* is its rarest atoms, up to the point where the remainder cannot meet the
   threshold. Similar sets share a prefix atom, so sets are grouped by their most frequent one into size-bounded trees.
3. Spark joins the roots: two trees are a candidate pair if they share a prefix atom that still allows enough overlap.
4. Tasks traverse each candidate pair down to the leaves and emit link counts and a spanning forest, never the matching
   pairs themselves.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.llm.arrays import (
    columns_to_numpy,
    from_lists,
    sort_and_group,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    component_roots,
    concat_ranges,
    segment_sums,
    to_lists,
)
from corretaje.llm.components import label_duplicate_groups
from corretaje.llm.postings import (
    BucketPartitioner,
    map_buckets,
    pack_records,
    packed_schema,
    compute_set_keys,
    profile_corpus,
)
from corretaje.llm.signature_trees import (
    build_tree,
    build_leaf_bitmaps,
    find_similar_leaves,
)
from corretaje.llm.tasks import (
    Columns,
    nest_row,
    map_batches,
    map_text_slices,
    deduplicate_by_key,
    unnest_row,
)
from corretaje.llm.words import SHINGLE_WORDS, count_shingles
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize_step

MAX_TREE_LEAVES = 512
MAX_TREE_SHINGLES = 1 << 18

_POSTING_LAYOUT = {"shingle": np.int64, "key": np.int64}
_ATOM_WEIGHT_LAYOUT = {
    "key": np.int64,
    "rarity": np.uint8,
    "atom": np.int64,
    "weight": np.int32,
}
# Rarity is log2 of the number of sets containing a shingle. Common shingles, whose counts are estimated, sort last.
_COMMON_RARITY = 64


def _emit_postings(
    routing: BucketPartitioner, width: int, batch: pa.RecordBatch
) -> Columns:
    sets, _ = count_shingles(batch["text"], width)
    keys, rows = np.unique(compute_set_keys(sets), return_index=True)
    sizes = np.diff(sets.offsets)[rows]
    shingles = sets.values[concat_ranges(sets.offsets[rows], sizes)]
    keys = np.repeat(keys, sizes)
    return pack_records(
        _POSTING_LAYOUT, routing.bucket_of(shingles, keys), shingles, keys
    )


def _emit_atom_weights(
    routing: BucketPartitioner, shingles: np.ndarray, keys: np.ndarray
) -> Columns:
    """Count the shingles per (set, atom) in this bucket. An atom's id is a hash of the sets that contain it."""
    shared_indices = routing.maybe_shared(shingles, keys)
    order, offsets = sort_and_group(shingles[shared_indices], keys[shared_indices])
    unique_indices = shared_indices[order[offsets[:-1]]]
    shingles = shingles[unique_indices]
    keys = keys[unique_indices]

    offsets = run_offsets(shingles)
    set_counts = np.diff(offsets)
    commonness = routing.commonness(shingles)
    atoms = np.where(
        commonness, shingles, np.repeat(segment_sums(mix64(keys), offsets), set_counts)
    )
    rarity = np.where(
        commonness,
        _COMMON_RARITY + np.log2(commonness + 1),
        np.repeat(np.log2(set_counts), set_counts),
    )
    order, offsets = sort_and_group(keys, atoms)
    rows = order[offsets[:-1]]
    return pack_records(
        _ATOM_WEIGHT_LAYOUT,
        keys[rows] % routing.buckets,
        keys[rows],
        rarity[rows],
        atoms[rows],
        np.diff(offsets),
    )


def _build_atom_lists(
    keys: np.ndarray, rarity: np.ndarray, atoms: np.ndarray, weights: np.ndarray
) -> Columns:
    """Return each set's atoms, rarest first, with their `reach`: the total weight of that atom and all later ones."""
    order, offsets = sort_and_group(keys, rarity, atoms)
    rows = order[offsets[:-1]]
    weights = segment_sums(weights[order], offsets)
    offsets = run_offsets(keys[rows])
    cumulative_weights = np.cumsum(weights)
    reach = (
        cumulative_weights[offsets[1:] - 1][offsets_to_row_indices(offsets)]
        - cumulative_weights
        + weights
    )
    return (
        keys[rows[offsets[:-1]]],
        to_lists(atoms[rows], offsets),
        to_lists(reach, offsets),
    )


def _meets_threshold(overlap: Column, total: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= total * threshold.numerator


def _build_leaves(
    texts: DataFrame,
    sets: DataFrame,
    routing: BucketPartitioner,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the sets with enough shared shingles to possibly meet the threshold, along with their atoms."""
    postings = map_text_slices(
        texts.select("text"),
        partial(_emit_postings, routing, width),
        packed_schema(_POSTING_LAYOUT),
    )
    atom_weights = map_buckets(
        postings,
        _POSTING_LAYOUT,
        partial(_emit_atom_weights, routing),
        packed_schema(_ATOM_WEIGHT_LAYOUT),
        routing.tasks,
    )
    schema = "key long, atoms array<long>, reach array<long>"
    atom_lists = map_buckets(
        atom_weights, _ATOM_WEIGHT_LAYOUT, _build_atom_lists, schema, routing.tasks
    )
    candidates = atom_lists.join(sets.drop("first_id"), "key").withColumn(
        "shared", F.col("reach")[0]
    )
    return materialize_step(
        candidates.where(_meets_threshold(F.col("shared"), F.col("size"), threshold))
    )


def _explode_prefixes(leaves: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per (leaf, prefix atom), with that atom's reach."""
    atoms = F.arrays_zip(F.col("atoms").alias("atom"), "reach")
    prefix = F.filter(
        atoms, lambda atom: _meets_threshold(atom["reach"], F.col("size"), threshold)
    )
    return leaves.select(*leaves.drop("atoms", "reach").columns, F.inline(prefix))


def _assign_trees(
    leaves: DataFrame, threshold: Fraction, tree_leaves: int
) -> DataFrame:
    """Assign each leaf a `tree`. Large near-duplicate groups span several trees; isolated leaves are dropped."""
    prefixes = _explode_prefixes(leaves, threshold).select("key", "shared", "atom")
    atom_counts = prefixes.groupBy("atom").count().where(F.col("count") > 1)
    anchors = (
        attach(prefixes, atom_counts, ["atom"], "inner")
        .groupBy("key", "shared")
        .agg(F.max(F.struct("count", "atom"))["atom"].alias("anchor"))
    )
    num_trees = F.ceil(
        F.greatest(F.count("*") / tree_leaves, F.sum("shared") / MAX_TREE_SHINGLES)
    )
    with_tree_counts = attach(
        anchors, anchors.groupBy("anchor").agg(num_trees.alias("trees")), ["anchor"]
    )
    assignments = with_tree_counts.select(
        "key", F.xxhash64("anchor", F.pmod("key", "trees")).alias("tree")
    )
    return materialize_step(leaves.join(assignments, "key"))


def _candidate_tree_pairs(assigned_leaves: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (tree, other) pairs that cannot be pruned at the root.

    The overlap of two sets is bounded above by the reach of their first common atom.
    """
    roots = (
        _explode_prefixes(assigned_leaves, threshold)
        .groupBy("atom", "tree")
        .agg(
            F.max("reach").alias("reach"),
            F.min("size").alias("smallest"),
            F.count("*").alias("leaves"),
        )
    )
    other_roots = roots.select(
        "atom", F.struct("tree", "reach", "smallest").alias("other")
    )
    overlap = F.least("reach", "other.reach")
    union = (
        F.greatest("smallest", overlap)
        + F.greatest("other.smallest", overlap)
        - overlap
    )
    is_ordered = (F.col("tree") < F.col("other.tree")) | (
        F.col("tree") == F.col("other.tree")
    ) & (F.col("leaves") > 1)
    pairs = attach(
        roots,
        other_roots,
        ["atom"],
        "inner",
        where=is_ordered & _meets_threshold(overlap, union, threshold),
    )
    return pairs.select("tree", F.col("other.tree").alias("other")).distinct()


def _traverse_tree_pairs(
    threshold: Fraction, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """For each tree pair, yield every linked set with its local component root and the number of rows it links to."""
    leaves, tree_offsets = from_lists(batch["leaves"])
    keys, sizes, copies = columns_to_numpy(leaves, "key", "size", "copies")
    atoms, offsets = from_lists(leaves.field("atoms"))
    atoms = atoms.to_numpy()
    reach = leaves.field("reach").flatten().to_numpy()
    weights = reach - np.append(reach[1:], 0)
    weights[offsets[1:] - 1] = reach[offsets[1:] - 1]

    roots = keys.copy()
    link_counts = np.zeros(len(keys), np.int64)
    for start, first_size, end in zip(
        tree_offsets, batch["in_first"].to_pylist(), tree_offsets[1:]
    ):
        atom_slice = slice(offsets[start], offsets[end])
        bitmaps = build_leaf_bitmaps(
            atoms[atom_slice], weights[atom_slice], offsets[start : end + 1]
        )
        first_tree = build_tree(bitmaps[:first_size], sizes[start : start + first_size])
        if start + first_size == end:
            left, right = find_similar_leaves(first_tree, first_tree, threshold)
        else:
            second_tree = build_tree(
                bitmaps[first_size:], sizes[start + first_size : end]
            )
            left, right = find_similar_leaves(first_tree, second_tree, threshold)
            right += first_size
        roots[start:end] = keys[start + component_roots(end - start, left, right)]
        np.add.at(link_counts, start + left, copies[start + right])
        np.add.at(link_counts, start + right, copies[start + left])
    yield keys[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]


def _compute_links(assigned_leaves: DataFrame, threshold: Fraction) -> DataFrame:
    # Sort leaves by size band, then by rarest atom, so that similar leaves are adjacent and node bounds stay tight.
    size_band = F.floor(F.log(1.25, "size")).alias("band")
    leaf = F.struct(
        size_band,
        F.col("atoms")[0].alias("rarest"),
        "size",
        "key",
        "copies",
        "atoms",
        "reach",
    )
    trees = assigned_leaves.groupBy("tree").agg(
        F.sort_array(F.collect_list(leaf)).alias("leaves")
    )
    pairs = attach(
        _candidate_tree_pairs(assigned_leaves, threshold), trees, ["tree"], "inner"
    )
    pairs = attach(pairs, trees.toDF("other", "other_leaves"), ["other"], "inner")
    pair_leaves = F.when(F.col("tree") == F.col("other"), F.col("leaves")).otherwise(
        F.concat("leaves", "other_leaves")
    )
    work_items = pairs.select(
        pair_leaves.alias("leaves"), F.size("leaves").alias("in_first")
    )
    return materialize_step(
        map_batches(
            work_items,
            partial(_traverse_tree_pairs, threshold),
            "key long, root long, links long",
        )
    )


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _label_documents(
    docs: DataFrame, threshold: float, width: int, tree_leaves: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _row_key().alias("row_key"),
        "text",
    )
    profiles, routing = profile_corpus(texts, width)
    sets = (
        profiles.where(F.col("n_shingles") > 0)
        .groupBy(F.col("set_key").alias("key"))
        .agg(
            F.max("n_shingles").alias("size"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
        )
    )
    assigned_leaves = _assign_trees(
        _build_leaves(texts, sets, routing, width, ratio), ratio, tree_leaves
    )
    return attach(
        profiles,
        label_duplicate_groups(sets, _compute_links(assigned_leaves, ratio)),
        {"key": "set_key"},
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    tree_leaves: int = MAX_TREE_LEAVES,
) -> DataFrame:
    """Link all documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component,
    including its own) and `n_links` (the number of other rows it links to directly). There are no false negatives,
    barring 64-bit hash collisions. `tree_leaves` controls the work per task and never affects the result.

    A text shorter than `shingle_words` words forms a single shingle. Null or blank text has no shingles and no links.
    Rows are compared by text only, so a duplicate row is treated like any other exact match. `component_id` is null
    only if every id in the component is null. Other columns are ignored. Empty input yields an empty result.
    """
    return _label_documents(docs, threshold, shingle_words, tree_leaves).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id (nulls last) in each `jaccard_join` component.

    Rows without words are kept, but rows with the same id and text are always deduplicated.
    """
    retained_keys = (
        _label_documents(docs, threshold, shingle_words, MAX_TREE_LEAVES)
        .groupBy(F.coalesce("component", "row_key"))
        .agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"].alias(
                "row_key"
            )
        )
        .select("row_key")
    )
    return unnest_row(
        deduplicate_by_key(nest_row(docs, row_key=_row_key()), "row_key").join(
            retained_keys, "row_key", "left_semi"
        )
    )
