import json
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from corretaje.llm import bpe, token_counts, vocabularies
from corretaje.llm.queries import document_token_counts, encoding_digests
from corretaje.llm.token_counts import count_batch_tokens, count_tokens
from corretaje.llm.transducer import Transducer, parse_piece_ranks
from corretaje.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    make_batch_encoder,
    load_tokenizer,
    read_tokenizer_file,
)
from tests.building import values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_edge_case_rows

WORD_MODEL = "word_bpe_49k.json"
BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TEXT_LISTS = strategies.lists(
    strategies.text() | strategies.text("ab e\n'sT. é́", max_size=300), min_size=1
)


def concatenate_tokens(tokens: list[str]) -> list[str]:
    """Join random tokens without separators to build texts that greedy longest-match tokenization often gets wrong."""
    rng = Random(7)
    return ["".join(rng.choices(tokens, k=rng.randrange(1, 40))) for _ in range(1500)]


@pytest.fixture(scope="module", params=[WORD_MODEL, BYTE_MODEL])
def codecs(request):
    content = read_tokenizer_file(request.param)
    return bpe.BpeCodec(content), load_tokenizer(content)


@pytest.fixture(scope="module")
def counters():
    content = read_tokenizer_file(PIECE_MODEL)
    return Transducer(parse_piece_ranks(content)), SentencePieceProcessor(
        model_proto=content
    )


def assert_same_encoding(codecs, texts: list[str | None]) -> None:
    codec, reference = codecs
    expected = make_batch_encoder(reference)([text or "" for text in texts])
    ids, decoded = codec.round_trip(pa.array(texts, pa.string()))
    assert [
        np.frombuffer(row, TOKEN_ID_DTYPE).tolist() for row in ids.to_pylist()
    ] == expected
    assert decoded.to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def assert_same_counts(counters, texts: list[str]) -> None:
    transducer, reference = counters
    assert count_batch_tokens(transducer, texts).tolist() == [
        len(ids) for ids in reference.encode(texts)
    ]


def test_codec_matches_reference_tokenizer(codecs):
    tokens = [
        codecs[1].decode([token_id]).strip().removesuffix("</w>")
        for token_id in range(0, 49_000, 3)
    ]
    assert_same_encoding(
        codecs, [*EDGE_CASE_TEXTS, *concatenate_tokens(tokens), "ab" * 100_000]
    )
    assert_same_encoding(
        codecs, [symbol * size for symbol in "a.- \n" for size in range(70)]
    )
    assert_same_encoding(codecs, [None])


@settings(deadline=None)
@given(TEXT_LISTS)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(codecs, texts):
    assert_same_encoding(codecs, texts)


def test_results_are_correct_after_cache_reset(
    codecs, counters, sample_texts, monkeypatch
):
    monkeypatch.setattr(vocabularies, "MAX_CACHED_IDS", 10)
    monkeypatch.setattr(bpe, "MAX_KNOWN_PAIRS", 10)
    monkeypatch.setattr(token_counts, "MAX_STATES", 10)
    for start in (0, 5):
        assert_same_encoding(codecs, sample_texts[start : start + 10])
        assert_same_counts(counters, sample_texts[start : start + 10])


def test_counts_match_sentencepiece(counters):
    pieces = [counters[1].id_to_piece(token_id) for token_id in range(259, 32_000)]
    assert_same_counts(
        counters, [*filter(None, EDGE_CASE_TEXTS), "", *concatenate_tokens(pieces)]
    )
    assert_same_counts(
        counters, [symbol * size + "x" for symbol in "a= " for size in range(270)]
    )


def test_counts_are_exact_for_long_runs_that_depend_on_start_offset(counters):
    assert_same_counts(
        counters,
        [
            prefix + pattern * 100_000
            for prefix in ("", "x", "xy!")
            for pattern in ("a", " ", "-", "abc")
        ],
    )


@settings(deadline=None)
@given(TEXT_LISTS)
def test_counts_match_sentencepiece_on_arbitrary_text(counters, texts):
    assert_same_counts(counters, texts)


def test_edge_case_rows_are_encoded_decoded_and_counted_per_row(spark, counters):
    rows = make_edge_case_rows("long text " * 300_000)
    reference = load_tokenizer(read_tokenizer_file(BYTE_MODEL))
    docs = documents(spark, rows).selectExpr("*", "1 AS ids", "2 AS n_tokens")
    result_df = count_tokens(
        bpe.decode(bpe.encode(docs, BYTE_MODEL), BYTE_MODEL), PIECE_MODEL
    )
    assert result_df.columns == [*docs.columns, "decoded"]
    actual = result_df.collect()
    assert [row[:2] for row in actual] == rows
    for row in actual:
        assert row.decoded == (row.text or "")
        assert [np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()] == make_batch_encoder(
            reference
        )([row.decoded])
        assert row.n_tokens == len(counters[1].encode(row.decoded))


def test_empty_input_returns_no_tokens(spark):
    assert (
        count_tokens(
            bpe.round_trip(documents(spark, []), WORD_MODEL), PIECE_MODEL
        ).collect()
        == []
    )


def test_digest_and_count_queries_match_reference_tokenizers(
    spark, sample, sample_texts, counters
):
    reference = load_tokenizer(read_tokenizer_file(WORD_MODEL))
    encoded = make_batch_encoder(reference)(sample_texts)
    assert values(encoding_digests(spark, sample)) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, TOKEN_ID_DTYPE)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (ids, text) in enumerate(
            zip(encoded, reference.decode_batch(encoded, skip_special_tokens=False))
        )
    ]
    assert values(document_token_counts(spark, sample)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, (text, ids) in enumerate(
            zip(sample_texts, counters[1].encode(sample_texts))
        )
    ]


def test_rejects_tokenizer_that_cannot_be_applied_per_word(spark, tmp_path):
    spec = json.loads(read_tokenizer_file(BYTE_MODEL))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tokenizer_path := tmp_path / "prefixed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="prefix"):
        bpe.encode(documents(spark, []), str(tokenizer_path))
