import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from corretaje.llm import postings
from corretaje.llm.compact_windows import cartesian_windows
from corretaje.llm.passages import PassageMatchConfig, remove_repeated_passages
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    random_words,
)


def build_cartesian_tree(
    hashes: list[int], start: int, end: int, length: int
) -> list[tuple]:
    """Recursively list the nodes whose subtree spans at least `length` hashes, each with its range of passage starts."""
    if end - start < length:
        return []
    root = min(range(start, end), key=hashes.__getitem__)
    node = root, max(start, root - length + 1), min(root, end - length) + 1
    return [
        *build_cartesian_tree(hashes, start, root, length),
        node,
        *build_cartesian_tree(hashes, root + 1, end, length),
    ]


def find_exact_repeats(texts: list[list[str]], length: int) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram of `length` words that occurs in an earlier text."""
    first_doc_by_ngram, repeats = {}, []
    for doc_index, text in enumerate(texts):
        starts = range(len(text) - length + 1)
        repeated_starts = [
            i
            for i in starts
            if first_doc_by_ngram.setdefault(tuple(text[i : i + length]), doc_index)
            < doc_index
        ]
        repeats.append({pos for i in repeated_starts for pos in range(i, i + length)})
    return repeats


def find_near_repeats(
    texts: list[list[str]], length: int = 50, margin: int = 5
) -> list[set[int]]:
    """Like `find_exact_repeats`, but allow one word substitution, insertion or deletion at least `margin` words from either end."""
    seen = set()
    repeats = []
    edit_positions = range(margin, length - margin)
    for text in texts:
        ngrams = [tuple(text[i : i + length]) for i in range(len(text) - length + 1)]
        matched_positions = set()
        for i, ngram in enumerate(ngrams):
            variants = [
                ngram,
                *(ngram[:pos] + (None,) + ngram[pos:] for pos in edit_positions),
            ]
            variants += [
                ngram[:pos] + replacement + ngram[pos + 1 :]
                for pos in edit_positions
                for replacement in [(), (None,)]
            ]
            if not seen.isdisjoint(map(hash, variants)):
                matched_positions.update(range(i, i + length))
        repeats.append(matched_positions)
        for size in (length - 1, length, length + 1):
            for ngram in (
                tuple(text[i : i + size]) for i in range(len(text) - size + 1)
            ):
                seen.update(
                    map(
                        hash,
                        [
                            ngram,
                            *(
                                ngram[:pos] + (None,) + ngram[pos + 1 :]
                                for pos in range(size)
                            ),
                        ],
                    )
                )
    return repeats


def collect_removed_positions(
    spark, texts: list[list[str]], config: PassageMatchConfig = PassageMatchConfig()
) -> list[set[int]]:
    result = sorted(
        remove_repeated_passages(
            documents(spark, enumerate(map(" ".join, texts))), config
        ).collect()
    )
    removed_positions = [
        {pos for start, end in row.removed_spans for pos in range(start, end)}
        for row in result
    ]
    for row, text, removed in zip(result, texts, removed_positions, strict=True):
        assert row.text.split() == [
            word for pos, word in enumerate(text) if pos not in removed
        ]
        assert row.removed_words == len(removed)
    return removed_positions


@pytest.mark.parametrize("length, distinct", [(1, 50), (5, 3), (13, 1), (46, 10**9)])
def test_windows_match_cartesian_tree_nodes(length, distinct):
    rng = Random(length)
    rows = [
        [rng.randrange(distinct) for _ in range(size)]
        for size in (0, 300, length - 1, length, 77, 0)
    ]
    actual = cartesian_windows(
        np.array(sum(rows, [])), np.cumsum([0, *map(len, rows)]), length
    )
    expected = [
        (n, *node)
        for n, row in enumerate(rows)
        for node in build_cartesian_tree(row, 0, len(row), length)
    ]
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize("similarity, common_from", [(1.0, 4), (0.8, 1000)])
def test_removes_all_exact_repeats_in_overlapping_excerpts(
    spark, monkeypatch, similarity, common_from
):
    monkeypatch.setattr(postings, "MIN_COMMON_TEXTS", common_from)
    rng = Random(4)
    sources = [random_words(rng, 130) for _ in range(25)]
    lines = [random_words(rng, 14) for _ in range(4)]
    texts = []
    for doc_index in range(300):
        text = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(80)
            size = rng.randrange(20, 50 if doc_index < 150 else 75)
            text += (
                random_words(rng, rng.choice([0, 7, 230]))
                + rng.choice(sources)[start : start + size]
            )
        texts.append(text + sum(rng.choices(lines, k=rng.randrange(6)), []))

    actual = collect_removed_positions(
        spark, texts, PassageMatchConfig(similarity=similarity)
    )
    expected = find_exact_repeats(texts, 50)
    assert sum(map(bool, expected)) > 40
    assert all(map(set.issuperset, actual, expected))
    assert similarity < 1 or actual == expected


def test_removes_near_duplicates_and_keeps_short_or_low_similarity_matches(spark):
    rng = Random(5)
    passage = random_words(rng, 200)
    long_passage = random_words(rng, 150_000)
    edited = (
        passage[:60]
        + ["changed"]
        + passage[61:110]
        + ["added"]
        + passage[110:160]
        + passage[161:]
    )
    heavily_edited = [
        word if pos % 12 else "changed" for pos, word in enumerate(passage)
    ]
    passages = [
        passage * 2,
        edited,
        heavily_edited,
        passage[:49],
        passage[100:150],
        long_passage,
        long_passage[70_000:100_000],
    ]
    actual = collect_removed_positions(
        spark,
        [random_words(rng, 30) + text + random_words(rng, 30) for text in passages],
    )
    assert actual == [
        set(range(30, 30 + size)) for size in (0, 200, 0, 0, 50, 0, 30_000)
    ]


def test_earlier_fragments_do_not_mask_near_duplicates(spark):
    rng, fragments, full_texts = Random(7), [], []
    for _ in range(20):
        passage = random_words(rng, 80)
        fragments += [
            random_words(rng, 15) + passage[:40],
            passage[40:] + random_words(rng, 15),
        ]
        full_texts += [passage, passage[:40] + ["changed"] + passage[41:]]
    baseline = collect_removed_positions(spark, full_texts)
    actual = collect_removed_positions(spark, fragments + full_texts)
    assert set(range(80)) in baseline and not any(
        actual[: len(fragments)] + actual[len(fragments) :: 2]
    )
    assert all(map(set.issuperset, actual[len(fragments) :], baseline))


def test_removes_chained_near_duplicates(spark):
    rng, texts = Random(8), []
    for _ in range(20):
        passage = random_words(rng, 80)
        edited = passage[:34] + ["changed"] + passage[35:]
        texts += [passage, edited, edited[:45] + ["changed"] + edited[46:]]
    actual = collect_removed_positions(spark, texts)
    assert not any(actual[::3]) and all(
        removed >= set(range(30, 50)) for removed in actual[2::3]
    )


def test_finds_single_match_in_any_tile(spark, monkeypatch):
    monkeypatch.setattr("corretaje.llm.contested_passages.TILE", 4)
    rng, distractors, full_texts = Random(9), [], []
    for _ in range(10):
        passage = random_words(rng, 80)
        # Each distractor has two substituted words in every 50-word window.
        distractors += [
            [
                f"x{n}" if pos % 25 == 5 + n % 15 else word
                for pos, word in enumerate(passage)
            ]
            for n in range(60)
        ]
        full_texts += [passage, passage[:49] + ["changed"] + passage[50:]]
    baseline = collect_removed_positions(spark, full_texts)
    actual = collect_removed_positions(spark, distractors + full_texts)
    assert any(baseline) and not any(
        actual[: len(distractors)] + actual[len(distractors) :: 2]
    )
    assert all(
        required <= removed <= set(range(5, 80))
        for required, removed in zip(baseline, actual[len(distractors) :])
    )


def test_near_duplicate_recall_is_high_with_fragments_and_chained_edits(spark):
    rng, texts = Random(10), []
    for _ in range(25):
        variants = [random_words(rng, 130)]
        texts += [
            variants[0][i : i + 35] + random_words(rng, 20) for i in range(0, 100, 25)
        ]
        for _ in range(10):
            edited = list(rng.choice(variants))
            for i in rng.sample(range(120), 3):
                edited[i : i + 1] = rng.choice(
                    [[], random_words(rng, 1), [edited[i], *random_words(rng, 1)]]
                )
            variants.append(edited)
        texts += [
            random_words(rng, 9) + text + random_words(rng, 9)
            for text in rng.sample(variants, len(variants))
        ]

    actual = collect_removed_positions(spark, texts)
    exact_repeats = find_exact_repeats(texts, 50)
    near_only_repeats = [
        near - exact for near, exact in zip(find_near_repeats(texts), exact_repeats)
    ]
    assert all(map(set.issuperset, actual, exact_repeats))
    assert (
        sum(len(removed & near) for removed, near in zip(actual, near_only_repeats))
        >= 0.97 * sum(map(len, near_only_repeats))
        > 5000
    )
    assert not any(
        removed and not shared
        for removed, shared in zip(actual, find_exact_repeats(texts, 24))
    )


def test_identical_texts_are_emptied_except_for_lowest_doc_id(spark):
    rng = Random(11)
    long_text, short_text = (" ".join(random_words(rng, size)) for size in (50, 49))
    rows = [
        (doc_id, text)
        for doc_id in rng.sample(range(3, 300), 297)
        for text in (long_text, short_text)
    ]
    result = remove_repeated_passages(
        documents(spark, [*rows, (4, f"{long_text} more")])
    ).collect()
    text_counts = Counter(row.text for row in result)
    assert text_counts == {long_text: 1, "": 296, short_text: 297, "more": 1}
    assert [row.doc_id for row in result if row.text == long_text] == [3]


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    passage = " ".join(random_words(Random(6), 60))
    duplicate = "Intró.\n" + passage.upper().replace(" ", "\t ") + " \nEnd.\n"
    unchanged = [*make_edge_case_rows(), (100, passage), (100, passage)]
    docs = documents(
        spark, [*unchanged, (101, duplicate), (101, duplicate), (None, passage)]
    )
    result_df = remove_repeated_passages(docs.withColumn("Removed_Words", docs.text))
    assert result_df.columns == [*docs.columns, "removed_words", "removed_spans"]
    expected = [
        *((*row, 0) for row in unchanged),
        *[(101, "Intró.\nEnd.\n", 60)] * 2,
        (None, "", 60),
    ]
    rows = result_df.collect()
    assert Counter(
        (row.doc_id, row.text, row.removed_words) for row in rows
    ) == Counter(expected)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_removes_repeats_from_sample_without_modifying_unrelated_documents(
    spark, sample_texts
):
    texts = [
        [word.decode() for word in re.findall(rb"\S+", text.encode().lower())]
        for text in sample_texts
    ]
    actual = collect_removed_positions(spark, texts)
    expected = find_exact_repeats(texts, 50)
    assert all(map(set.issuperset, actual, expected))
    assert not any(
        removed and not shared
        for removed, shared in zip(actual, find_exact_repeats(texts, 24))
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
