"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the first node clockwise whose shard is not full.
The ring has a fixed number of cells, and keys are assigned in cell order. Allocation therefore needs only the key count
per cell, and each row looks up its shard by its row number within its cell.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.llm.arrays import columns_to_numpy, mix64, make_salts
from corretaje.llm.tasks import nest_row, unnest_row
from corretaje.operators.ordering import add_group_row_number

RING_CELLS = 1 << 16
VIRTUAL_NODES = 256


def build_hash_ring(
    num_shards: int, virtual_nodes: int, cells: int
) -> list[tuple[float, int]]:
    """Return (position, shard) for all virtual nodes, clockwise. A shard's positions are independent of other shards."""
    hashes = mix64(np.add.outer(make_salts(num_shards), np.arange(virtual_nodes))).view(
        np.uint64
    )
    return sorted(
        (position, shard)
        for shard, row in enumerate((hashes / 2**64 * cells).tolist())
        for position in row
    )


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, the capacities sum to `num_rows`, so every shard is filled."""
    if slack:
        return [ceil(num_rows * (1 + slack) / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_key_ranges(
    cell_counts: Mapping[int, int], ring: list[tuple[float, int]], capacities: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield key ranges as (cell, first, last, shard, first slot): at most one per cell, plus one per shard."""
    loads = [0] * len(capacities)
    node = 0
    for cell, count in sorted(cell_counts.items()):
        # Nodes skipped for the previous cell are still full, so there is no need to revisit them.
        node = max(node, bisect_left(ring, (cell,)))
        assigned = 0
        while assigned < count:
            shard = ring[node % len(ring)][1]
            if range_size := min(count - assigned, capacities[shard] - loads[shard]):
                yield cell, assigned + 1, assigned + range_size, shard, loads[shard]
                assigned += range_size
                loads[shard] += range_size
            else:
                node += 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    cells: int = RING_CELLS,
) -> DataFrame:
    """Add or replace `shard` (zero-based) and `slot` (the row's zero-based, contiguous index within its shard).

    No shard gets more than `1 + slack` times the mean row count, rounded up. Without slack, row counts differ by at
    most one; with more slack, fewer rows move when a shard is added. Keep `cells` well above
    `num_shards * virtual_nodes` and constant between runs. It bounds the data that is collected and broadcast.

    Null is treated as a regular key. Rows with the same key start in the same cell and overflow like other rows, in no
    particular order, so even a hot key cannot skew the shards. Empty input gives an empty result.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Need at least one shard and one virtual node, and a slack that is not negative"
        )
    hashed = nest_row(
        df, position=F.xxhash64(key), cell=F.pmod(F.xxhash64(key), F.lit(cells))
    )
    cell_ids, cell_sizes = columns_to_numpy(
        hashed.groupBy("cell").count().toArrow(), "cell", "count"
    )
    cell_counts = dict(zip(cell_ids.tolist(), cell_sizes.tolist()))
    key_ranges = _allocate_key_ranges(
        cell_counts,
        build_hash_ring(num_shards, virtual_nodes, cells),
        compute_shard_capacities(sum(cell_counts.values()), num_shards, slack),
    )

    column_names = ["for_cell", "first", "last", "shard", "first_slot"]
    range_table = pa.table(
        list(np.array(list(key_ranges), np.int64).reshape(-1, len(column_names)).T),
        column_names,
    )
    join_condition = (F.col("cell") == F.col("for_cell")) & F.col("number").between(
        F.col("first"), F.col("last")
    )
    numbered = add_group_row_number(hashed, ["cell"], ["position"], "number")
    assigned = numbered.join(
        F.broadcast(df.sparkSession.createDataFrame(range_table)), join_condition
    )
    return unnest_row(
        assigned,
        shard=F.col("shard").cast("int"),
        slot=F.expr("first_slot + number - first"),
    )
