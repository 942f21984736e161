from bisect import bisect_left
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from corretaje.llm.queries import document_shards
from corretaje.llm.sharding import (
    RING_CELLS,
    VIRTUAL_NODES,
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from corretaje.operators import ordering
from tests.building import values
from tests.llm.texts import documents, make_edge_case_rows


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in counts for n in range(counts[shard])
    }


@pytest.mark.parametrize("slack", [0, 0.02])
def test_assignment_matches_sequential_consistent_hashing(spark, slack):
    sharded_rows = (
        assign_shards(spark.range(3000), 7, "id", slack)
        .withColumn("hash", F.xxhash64("id"))
        .collect()
    )
    nodes = build_hash_ring(7, VIRTUAL_NODES, RING_CELLS)
    capacities = compute_shard_capacities(3000, 7, slack)
    loads = Counter()
    for row in sorted(sharded_rows, key=lambda row: (row.hash % RING_CELLS, row.hash)):
        start = bisect_left(nodes, (row.hash % RING_CELLS,))
        shard = next(
            shard
            for _, shard in nodes[start:] + nodes
            if loads[shard] < capacities[shard]
        )
        assert (row.shard, row.slot) == (shard, loads[shard])
        loads[shard] += 1
    assert loads.total() == 3000


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        values(assign_shards(spark.range(40_000), num_shards, "id"), "id", "shard")
        for num_shards in (40, 41)
    )
    assert len(set(before) - set(after)) < 0.07 * 40_000


def test_shards_are_balanced_with_edge_case_rows_and_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 50)
    rows = [*make_edge_case_rows(), *[(3, "again")] * 200, *[(None, None)] * 60]
    docs = documents(spark, rows).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(docs, 9)
    assert sharded_df.columns == [*docs.columns, "slot"]
    actual = sharded_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_balanced_and_contiguous(actual, 9)


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(spark, size):
    actual = assign_shards(spark.range(size), 40, "id").collect()
    assert len(actual) == size
    assert_balanced_and_contiguous(actual, 40)


def test_shard_query_returns_metadata_for_each_record(spark, sample, sample_texts):
    actual = sorted(document_shards(spark, sample).collect())
    assert_balanced_and_contiguous(actual, 40)
    encoded_texts = [text.encode() for text in sample_texts]
    assert [row[:4] for row in actual] == [
        (n, len(text) + 16, crc32(text), "rows") for n, text in enumerate(encoded_texts)
    ]
