import re
from random import Random

import pyarrow as pa
import pytest

from corretaje.llm.components import connected_components
from corretaje.llm.tasks import map_groups
from corretaje.llm.words import hash_shingles
from tests.building import values
from tests.llm.graphs import components_and_degrees
from tests.llm.texts import EDGE_CASE_TEXTS


@pytest.mark.parametrize("width", [1, 5])
def test_shingle_hashes_match_if_and_only_if_words_match(width):
    varied_length_text = " ".join(
        "x" * size + suffix for size in range(80) for suffix in ("a", "b", "\x00")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        varied_length_text,
        varied_length_text.upper(),
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        None,
    ]
    expected = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        expected.append(
            [
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            ]
        )

    hashes, offsets = hash_shingles(pa.array(["skipped", *texts])[1:], width)
    assert (offsets[1:] - offsets[:-1]).tolist() == [len(row) for row in expected]
    all_shingles = [shingle for row in expected for shingle in row]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    group_sizes = {key: key % 11 + 1 for key in range(40)}
    df = spark.createDataFrame(
        [(key,) for key, size in group_sizes.items() for _ in range(size)], "key long"
    )
    counts_df = map_groups(
        df,
        "key",
        lambda table: [table["key"].value_counts().flatten()],
        "key long, size long",
    )
    assert values(counts_df) == list(group_sizes.items())


def test_finds_connected_components_spanning_multiple_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    chain = Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (7, 7),
        (160, 161),
        (161, 160),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_at_once=40
    )
    expected = components_and_degrees(range(300), edges)
    assert values(components_df) == [
        (node, root) for node, (root, _) in enumerate(expected) if node != root
    ]
