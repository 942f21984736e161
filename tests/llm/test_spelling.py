"""Tests for spelling variant detection. All words defined in this module are synthetic."""

from itertools import permutations, product
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corretaje.llm import spelling
from corretaje.llm.kd_trees import (
    DIMENSIONS,
    Planes,
    build_covering_tree,
    letter_counts,
    range_search,
    build_tight_tree,
)
from corretaje.llm.queries import spelling_variants
from corretaje.llm.spelling import (
    count_words,
    group_variants,
    find_near_pairs,
    extract_words,
)
from corretaje.statements import get_sql_statement
from tests.building import values
from tests.llm.texts import documents, with_conflicting_columns


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, word, other)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) - len(shorter) == 1 and shorter in deletions


def brute_force_spelling_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def letters(words: list[str]) -> np.ndarray:
    return np.array([list(map(ord, word)) for word in words], np.uint32)


def random_words(rng: Random, alphabet: str, length: int, count: int) -> list[str]:
    return sorted({"".join(rng.choices(alphabet, k=length)) for _ in range(count)})


def flatten_pairs(batches) -> list[tuple]:
    return sorted(
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    )


@pytest.mark.parametrize("surplus, deficit", [(0, 0), (1, 0), (1, 1)])
def test_range_search_matches_brute_force(surplus, deficit):
    rng = Random(1)
    vector_sets = [
        np.unique(letter_counts(letters(random_words(rng, "abcdefé", n, 400))), axis=0)
        for n in (5, 6)
    ]
    vectors = np.concatenate(vector_sets).astype(np.int16)
    points = Planes.dividing(vectors).points(vectors)
    vectors = vectors[np.argsort(points)]
    tree = build_tight_tree(np.sort(points))
    pairwise_surplus = (vectors[:, None] - vectors).clip(min=0).sum(axis=2)
    expected = np.nonzero(
        (pairwise_surplus <= surplus) & (pairwise_surplus.T <= deficit)
    )
    assert flatten_pairs(range_search(tree, tree, surplus, deficit)) == flatten_pairs(
        [expected]
    )


def test_every_point_maps_to_one_cell_even_if_not_sampled():
    points = np.unique(np.random.default_rng(2).integers(0, 2**64, 2000, np.uint64))
    assignments = flatten_pairs(
        range_search(
            build_tight_tree(points), build_covering_tree(points[700:900], 10), 0, 0
        )
    )
    assert [point for point, _ in assignments] == list(range(len(points)))
    assert len({cell for _, cell in assignments}) >= 20


@pytest.mark.parametrize(
    "length, other_length", [(1, 1), (2, 1), (5, 5), (6, 5), (7, 6)]
)
def test_each_near_pair_is_returned_exactly_once(length, other_length):
    words, others = (
        random_words(Random(size), "abñ", size, 200) for size in (length, other_length)
    )
    expected = [
        (a, b)
        for a, b in product(range(len(words)), range(len(others)))
        if is_one_edit_apart(words[a], others[b])
    ]
    assert (
        flatten_pairs(find_near_pairs(letters(words), letters(others)))
        == expected
        != []
    )


@pytest.mark.parametrize(
    "cell_words, sampled_words",
    [(spelling.CELL_WORDS, spelling.SAMPLED_WORDS), (12, 300)],
)
def test_variants_match_brute_force_regardless_of_cell_size(
    spark, monkeypatch, cell_words, sampled_words
):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "SAMPLED_WORDS", sampled_words)
    rng = Random(3)
    # The first two letters map to the same dimension, and the anagrams cannot be split across cells.
    words = [
        word
        for length in range(1, 8)
        for word in random_words(rng, "a±cÿ😀", length, 120)
    ]
    words += [
        *map("".join, permutations("acdef")),
        "x" * 5000,
        "x" * 4999,
        "x" * 70 + "y" + "x" * 4929,
    ]
    counts = {word: rng.choice([3, 3, 6, 12, 13, 50, 200]) for word in words}
    actual = values(
        group_variants(
            spark.createDataFrame(list(counts.items()), "word string, n int")
        )
    )
    assert actual == brute_force_spelling_variants(counts)
    assert any(correction and root != correction for _, correction, root, *_ in actual)


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    st.text(min_size=1, max_size=120),
    st.sampled_from([2, 3, 5, 64, 255, 256, 257]),
    st.integers(),
)
def test_finds_edits_in_any_alphabet_despite_dimension_collisions(
    alphabet, length, seed
):
    rng = Random(seed)
    alphabet = alphabet + "a" + chr(ord("a") + DIMENSIONS)
    variants = ["".join(rng.choices(alphabet, k=length)), "a" * length]
    for _ in range(40):
        word = rng.choice(variants)
        pos = rng.randrange(len(word) + 1)
        variants.append(
            word[:pos]
            + rng.choice(["", *rng.choices(alphabet, k=3), alphabet[-1]])
            + word[pos + 1 :]
        )
    words, shorter_words = (
        sorted({word for word in variants if len(word) == n} | {"a" * n})
        for n in (length, length - 1)
    )
    for others in (words, shorter_words):
        expected = [
            (i, j)
            for i, word in enumerate(words)
            for j, other in enumerate(others)
            if is_one_edit_apart(word, other)
        ]
        assert (
            flatten_pairs(find_near_pairs(letters(words), letters(others))) == expected
        )


def test_handles_edge_case_words_and_ties(spark):
    rows = [
        (None, 9),
        ("", 9),
        ("hausa", None),
        ("hausi", 0),
        ("hause", 1),
        ("hause", 2),
        ("house", 6),
        ("haute", 6),
    ]
    assert values(
        group_variants(
            with_conflicting_columns(spark.createDataFrame(rows, "word string, n long"))
        )
    ) == [
        ("hause", "haute", "haute", 3, 2, 6),
        ("haute", None, "haute", 6, 1, None),
        ("house", None, "house", 6, 1, None),
    ]


def test_word_counts_cover_full_text_and_lowercase_only_ascii(spark):
    duplicate_rows = [(1, "ÉCOLE, école;Ecole9ecole")] * 3
    docs = documents(
        spark,
        [
            *duplicate_rows,
            (2, None),
            (3, ""),
            (None, "tiny " * 300_000 + "LAtest " * 3 + "twice twice"),
        ],
    )
    word_counts = values(count_words(extract_words(docs.withColumn("word", docs.text))))
    assert word_counts == [("ecole", 6), ("latest", 3), ("École", 3), ("école", 3)]


def test_spelling_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = sorted(conn.sql(get_sql_statement(spelling_variants)).fetchall())
    assert values(spelling_variants(spark, sample)) == expected
    assert any(correction for _, correction, *_ in expected)


def test_empty_input_returns_no_words(spark):
    assert (
        group_variants(count_words(extract_words(documents(spark, [])))).collect() == []
    )
