from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corretaje.llm.fingerprints import (
    NUM_SAMPLES,
    add_fingerprints,
    fingerprint_similarity,
    compute_signatures,
)
from tests.llm.texts import documents, make_edge_case_rows, random_words


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [3]),
        ([5, 1], [1, 5]),
        ([1, 1, 0], [0, 1, 1]),
        ([400, 2, 7, 0], [250, 9, 7, 30]),
        ([1] * 99, [2] * 99),
    ],
)
def test_collision_rate_approximates_weighted_jaccard_similarity(first, second):
    texts = [
        "".join(f"term{term} " * weight for term, weight in enumerate(term_weights))
        for term_weights in (first, second)
    ]
    signatures = compute_signatures(pa.array(texts), 4000, 1)
    expected = sum(map(min, first, second)) / sum(map(max, first, second))
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.025)


def test_multiword_shingles_are_sensitive_to_word_order():
    texts = pa.array(["a b c d e f", "f e d c b a"])
    assert [
        (first == second).mean()
        for first, second in (compute_signatures(texts, 64, width) for width in (1, 2))
    ] == [1, 0]


def test_fingerprint_covers_full_text_and_is_independent_of_other_rows(spark):
    words = random_words(Random(9), 200_000)
    rows = make_edge_case_rows(" ".join(words), " ".join(words[:100_000]))
    docs_df = documents(spark, rows).withColumn("fingerprint", F.lit(0))
    fingerprinted_df = add_fingerprints(docs_df)
    assert fingerprinted_df.columns == docs_df.columns

    signatures = {
        text: compute_signatures(pa.array([text], pa.string()), NUM_SAMPLES, 1)[0]
        for _, text in rows
    }
    full_signature = signatures[" ".join(words)]
    actual = fingerprinted_df.select(
        "doc_id",
        "text",
        "fingerprint",
        fingerprint_similarity("fingerprint", F.lit(full_signature.tobytes())),
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            doc_id,
            text,
            signatures[text].tobytes(),
            (signatures[text] == full_signature).mean(),
        )
        for doc_id, text in rows
    )
    assert 0.3 < (signatures[" ".join(words[:100_000])] == full_signature).mean() < 0.7
    assert not signatures[None].any() and not signatures[" "].any()


def test_empty_input_returns_no_rows(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
