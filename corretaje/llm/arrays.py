"""NumPy and Arrow primitives for use inside Spark tasks.

Ragged arrays are stored as a flat array plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment (2^64 divided by the golden ratio) and the multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer. The result is signed to fit Spark's long type."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def make_salts(count: int) -> np.ndarray:
    """Generate deterministic pseudorandom 64-bit salts for deriving multiple hash functions from one."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[[0, size]] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sort_and_group(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows (first column as primary key) and the group offsets in that order."""
    order = np.lexsort(columns[::-1])
    return order, run_offsets(*(column[order] for column in columns))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. Integer sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given undirected edges (`src`, `dst`)."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column. Nulls become empty rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's raw bytes into a binary column, which Spark transfers much faster than an array column."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and offsets of an array column. Nulls become empty rows."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in column.cast(pa.large_binary()).to_pylist()
    ]


def columns_to_numpy(
    batch: pa.Table | pa.RecordBatch | pa.StructArray, *names: str
) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    get_column = batch.field if isinstance(batch, pa.StructArray) else batch.column
    return [get_column(name).to_numpy(zero_copy_only=False) for name in names]
