import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest

from corretaje.llm import postings, signature_trees
from corretaje.llm.jaccard import drop_near_duplicates, jaccard_join
from corretaje.llm.queries import near_duplicate_documents
from corretaje.llm.signature_trees import (
    build_tree,
    build_leaf_bitmaps,
    find_similar_leaves,
)
from corretaje.statements import get_sql_statement
from tests.building import values
from tests.llm.graphs import components_and_degrees
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    random_words,
)


def brute_force_near_duplicates(rows: list[tuple], percent: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    labels = components_and_degrees(ids, edges)
    return Counter(
        (doc_id, len(shingles), *label)
        for doc_id, shingles, label in zip(ids, shingle_sets, labels)
    )


def make_corpus() -> list[tuple]:
    rng = Random(2)
    base, sliding_source, boilerplate, long_doc = (
        random_words(rng, count) for count in (120, 400, 60, 120_000)
    )
    texts = [
        base[:104],
        base[:84],
        base[:83],
        long_doc,
        long_doc[9000:],
        [word.upper() for word in base],
        *[base] * 30,
    ]
    texts += [sliding_source[start : start + 100] for start in range(0, 300, 9)]
    texts += [boilerplate + random_words(rng, rng.randrange(20)) for _ in range(40)]
    for _ in range(90):
        variant = list(base)
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(120)] = rng.choice("xyz")
        texts.append(variant)
    rng.shuffle(texts)
    return make_edge_case_rows(*map(" ".join, texts), "A", "a b", "a  B", "a b c")


@pytest.mark.parametrize(
    "percent, tree_leaves, common_from", [(80, 512, 1000), (80, 7, 4), (55, 20, 30)]
)
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, percent, tree_leaves, common_from
):
    monkeypatch.setattr(postings, "MIN_COMMON_TEXTS", common_from)
    rows = make_corpus()
    joined_df = jaccard_join(
        documents(spark, rows), percent / 100, tree_leaves=tree_leaves
    )
    assert Counter(map(tuple, joined_df.collect())) == brute_force_near_duplicates(
        rows, percent
    )


def test_near_duplicate_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = sorted(
            conn.sql(get_sql_statement(near_duplicate_documents)).fetchall()
        )
    assert values(near_duplicate_documents(spark, sample)) == expected
    assert any(degree for *_, degree in expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = " ".join(random_words(Random(3), 100))
    rows = [
        (None, text),
        (9, text),
        *[(4, text + " more")] * 2,
        (4, "other"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row[:2] for row in values(deduplicated_df, "doc_id", "text")] == [
        (4, "other"),
        rows[2],
        *rows[5:],
    ]


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_traversal_prunes_dissimilar_branches(monkeypatch):
    comparison_counts = []
    may_be_similar = signature_trees._may_be_similar

    def spy_may_be_similar(a, b, left, right, threshold):
        comparison_counts.append(len(left))
        return may_be_similar(a, b, left, right, threshold)

    monkeypatch.setattr(signature_trees, "_may_be_similar", spy_may_be_similar)
    tree = build_tree(
        build_leaf_bitmaps(np.arange(256) // 2, np.full(256, 9), np.arange(257)),
        np.full(256, 10),
    )
    assert sorted(zip(*find_similar_leaves(tree, tree, Fraction(4, 5)))) == [
        (leaf, leaf + 1) for leaf in range(0, 256, 2)
    ]
    assert sum(comparison_counts) < 256 * 4
