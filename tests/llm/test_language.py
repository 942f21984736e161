from collections import Counter
from math import log2
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corretaje.llm.kneser_ney import iter_ngrams, compute_surprisals, symbol_bits
from corretaje.llm.language import fit_language_models, identify_language
from corretaje.llm.queries import document_languages, train_language_models, read_table
from tests.building import values
from tests.llm.texts import documents, make_edge_case_rows


def trigrams(text: str) -> list[str]:
    padded = "  " + "".join(word + " " for word in text.split())
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def kneser_ney(counts: Counter, ngram: str) -> float:
    """Return the n-gram's Kneser-Ney probability using the standard recursive definition."""
    if not ngram:
        return 2.0 ** -symbol_bits(3)
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def learnt(spark, sample):
    return train_language_models(read_table(spark, sample, "documents"))


def test_entropy_matches_reference_and_ties_break_by_language_name(spark):
    training_texts = [
        "the cat sat on the mat",
        "that hat is on the cat",
        "the cat sat on the mat",
    ]
    rows = [
        *((text, lang) for text in training_texts for lang in "ba"),
        (None, "c"),
        ("123", "d"),
        ("zzz", None),
    ]
    fitted = fit_language_models(
        spark.createDataFrame(rows, "text string, lang string"), order=3
    )
    assert fitted.languages == ["a", "b"]

    counts = Counter(ngram for text in set(training_texts) for ngram in trigrams(text))
    (row,) = identify_language(
        documents(spark, [(1, "The THIN cats, 42 zoo!")]), fitted
    ).collect()
    expected = np.mean(
        [-log2(kneser_ney(counts, ngram)) for ngram in trigrams("the thin cats zoo")]
    )
    assert (row.lang_pred, row.entropy) == ("a", pytest.approx(expected, abs=1e-3))


@pytest.mark.parametrize("context", ["the", "qqq", "a"])
def test_conditional_probabilities_sum_to_one(learnt, context):
    bits = symbol_bits(learnt.order)
    ((_, hashes, _),) = iter_ngrams(pa.array([context]), learnt.order)
    for surprisals in compute_surprisals(
        learnt.models, (hashes[-1] >> bits << bits) + np.arange(1 << bits), learnt.order
    ):
        assert np.exp2(-surprisals).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_documents_are_classified_correctly_and_rarely_rejected(spark, sample):
    rows = (
        document_languages(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.96
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_handles_edge_case_rows_and_unknown_languages(spark, learnt, sample_texts):
    # Synthetic gibberish made of random letters and spaces.
    noise = "".join(Random(10).choices("abcdefghijklmnopqrstuvwxyz ", k=600))
    mixed_text = sample_texts[0] * 150 + sample_texts[150] * 4000
    rows = make_edge_case_rows(
        "12 ... 34", noise, "слово " * 40, sample_texts[150].upper(), mixed_text
    )
    docs = documents(spark, rows).withColumn("score", F.lit("old"))
    predictions = identify_language(docs, learnt).collect()
    assert [row[:2] for row in predictions] == rows
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (learnt.languages if has_letter else ["und"])
        assert 0 <= row.score <= (0.5 if row.rejected else 1) and (
            has_letter or row.rejected
        )
    assert [row.rejected for row in predictions[-8:-4]] == [True, True, True, False]
    assert [row.lang_pred for row in predictions[-5:-3]] == ["en", "en"]


def test_held_out_labels_are_excluded_from_training(spark):
    rows = [
        (n, "some words", "hidden" if crc32(b"%d" % n) % 5 == 0 else "shown")
        for n in range(40)
    ]
    docs = spark.createDataFrame(
        [*rows, (None, "more words", "hidden")], "doc_id long, text string, lang string"
    )
    assert train_language_models(docs).languages == ["shown"]


def test_documents_per_language_limits_training_rows(spark, sample, learnt):
    limited = fit_language_models(
        read_table(spark, sample, "documents"), documents_per_language=20
    )
    assert limited.languages == learnt.languages
    assert all(
        len(small[-1].hashes) < len(full[-1].hashes)
        for small, full in zip(limited.models, learnt.models)
    )


def test_model_retains_all_training_ngrams(spark):
    # Synthetic text of random ideographs, with over two million distinct n-grams in total.
    text = "".join(map(chr, Random(1).choices(range(0x4E00, 0x9000), k=700_000)))
    fitted = fit_language_models(
        spark.createDataFrame(
            [(text, "big"), ("a tiny one", "small")], "text string, lang string"
        )
    )
    assert [len(model[-1].hashes) for model in fitted.models] == [len(text) + 1, 11]


@pytest.mark.parametrize("at_once", [1, 7, 1000])
def test_ngrams_are_independent_of_batch_size(monkeypatch, at_once):
    def collect_ngrams() -> list[tuple]:
        batches = iter_ngrams(pa.array([text for _, text in make_edge_case_rows()]), 4)
        return [
            pair
            for rows, hashes, offsets in batches
            for pair in zip(np.repeat(rows, np.diff(offsets)), hashes)
        ]

    expected = collect_ngrams()
    monkeypatch.setattr("corretaje.llm.kneser_ney.NGRAMS_AT_ONCE", at_once)
    assert collect_ngrams() == expected


def test_language_is_undetermined_without_training_labels(spark, learnt):
    empty_models = fit_language_models(
        spark.createDataFrame([], "text string, lang string")
    )
    predictions_df = identify_language(documents(spark, [(1, "words")]), empty_models)
    assert values(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0, True)
    ]
    assert identify_language(documents(spark, []), learnt).collect() == []
