from collections import Counter
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corretaje.llm import content_chunks
from corretaje.llm.content_chunks import (
    ChunkedText,
    find_chunk_boundaries,
    iter_chunked_texts,
    rolling_hashes,
    summarise,
)
from corretaje.llm.infilling import InfillConfig, fill_in_middle, restore_text
from corretaje.llm.queries import infill_digests
from corretaje.statements import get_sql_statement
from tests.building import values
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    random_words,
)

MARKERS = InfillConfig().markers


def reference_infill(
    doc_id: int | None, text: str | None, config: InfillConfig
) -> tuple:
    text, digest = text or "", sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, sampling_hash, order_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or any(marker in text for marker in config.markers)
        or sampling_hash % 100 >= config.percent
    ):
        return len(text), "plain", None, None, text
    start, end = sorted(split_hash % (len(text) + 1) for split_hash in split_hashes)
    segments = dict(
        zip(
            "psm",
            map(
                str.__add__, config.markers, [text[:start], text[end:], text[start:end]]
            ),
        )
    )
    form = "spm" if order_hash % 100 < config.suffix_first_percent else "psm"
    return (
        len(text),
        form,
        start,
        end - start,
        "".join(segments[segment_key] for segment_key in form),
    )


def test_rolling_hashes_match_bytewise_reference():
    data = np.frombuffer(Random(1).randbytes(300), np.uint8)
    expected = [0]
    for byte in data:
        expected.append(
            (2 * expected[-1] + int(rolling_hashes(np.array([byte]))[0])) % 2**16
        )
    assert rolling_hashes(data).tolist() == expected[1:]


@pytest.mark.parametrize("size", [1, 15, 16, 1000])
def test_chunk_boundaries_are_independent_of_hash_block_size(monkeypatch, size):
    data = np.frombuffer(Random(1).randbytes(20_000), np.uint8)
    offsets = np.array([0, 20_000])
    expected = find_chunk_boundaries(data, offsets).tolist()
    monkeypatch.setattr(content_chunks, "HASHED_AT_ONCE", size)
    assert (
        find_chunk_boundaries(data, offsets).tolist() == expected and len(expected) > 20
    )


@pytest.mark.parametrize("byte", range(0, 256, 5))
def test_chunk_size_and_count_are_bounded_for_repeated_bytes(byte):
    boundaries = find_chunk_boundaries(
        np.full(50_000, byte, np.uint8), np.array([0, 0, 7, 50_000])
    )
    assert {0, 7, 50_000} <= set(boundaries) and len(boundaries) < 40
    assert (
        0 < np.diff(boundaries).min()
        and np.diff(boundaries).max() <= content_chunks.MAX_CHUNK_BYTES
    )


def test_shared_passage_hits_summary_cache_at_any_offset():
    passage = " ".join(random_words(Random(2), 5000))
    summarise.cache_clear()
    list(iter_chunked_texts(pa.array([passage]), MARKERS))
    initial_misses = summarise.cache_info().misses
    list(
        iter_chunked_texts(
            pa.array([f"é{passage}", f"A longer lead. {passage} The end."]), MARKERS
        )
    )
    assert initial_misses > 40 and summarise.cache_info().misses <= initial_misses + 6


@pytest.mark.parametrize("size", [1, 2, 3, 5])
@pytest.mark.parametrize("text", ["añ😀<S>z", "añ😀<Sz>", "<<M>", "<P", "日本語"])
def test_merged_summaries_are_independent_of_chunk_boundaries(text, size):
    content = text.encode()
    chunks = [
        content[offset : offset + size] for offset in range(0, len(content), size)
    ]
    chunked = ChunkedText(chunks, tuple(marker.encode() for marker in MARKERS))
    assert (chunked.units, chunked.has_marker) == (
        len(text),
        any(marker in text for marker in MARKERS),
    )
    assert all(
        chunked.bytes_of(num_chars) == len(text[:num_chars].encode())
        for num_chars in range(len(text) + 1)
    )


TEXT_SEGMENTS = st.builds(
    str.__mul__,
    st.text(max_size=12) | st.text("<PSM>", max_size=3),
    st.sampled_from([1, 1, 683]),
)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.lists(TEXT_SEGMENTS, max_size=6).map("".join), max_size=5),
    st.integers(0, 10**6),
)
def test_chunked_text_lengths_and_offsets_match_python_strings(texts, split_seed):
    batch = pa.array(["a row before <P", *texts], pa.string())[1:]
    for text, chunked in zip(
        (text or "" for text in texts), iter_chunked_texts(batch, MARKERS), strict=True
    ):
        split_index = split_seed % (len(text) + 1)
        assert (chunked.units, chunked.has_marker) == (
            len(text),
            any(marker in text for marker in MARKERS),
        )
        assert chunked.bytes_of(split_index) == len(text[:split_index].encode())


@pytest.mark.parametrize(
    "rule", [InfillConfig(), InfillConfig(7, 100, 50, ("<|pre|>", "«suf»", "\x00"))]
)
def test_edge_case_rows_match_reference_and_round_trip(spark, rule):
    rng = Random(3)
    adversarial_texts = [
        "".join(rng.choices(["<", "P", "S>", "M", ">", "é", "😀"], k=n % 12))
        for n in range(300)
    ]
    rows = make_edge_case_rows(
        *adversarial_texts,
        "añ😀 " * 700_000,
        *(f"{' '.join(random_words(rng, 300 + n))}<M>" for n in range(40)),
    )
    docs_df = documents(spark, rows)
    result = (
        fill_in_middle(docs_df.withColumn("Form", docs_df.text), rule)
        .withColumn("back", restore_text(rule=rule))
        .collect()
    )
    compared_columns = [
        "doc_id",
        "text",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
    ]
    actual = Counter(tuple(row[name] for name in compared_columns) for row in result)
    assert actual == Counter((*row, *reference_infill(*row, rule)) for row in rows)
    assert {row.form for row in result} == {"plain", "psm", "spm"}
    assert all(
        row.back == (row.text or "")
        and all(row[name] == name for name in CONFLICTING_COLUMNS)
        for row in result
    )


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<M>"), ("", "b", "c"), ("aba", "c", "d"), ("ab", "bc", "d")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillConfig(markers=markers)


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(get_sql_statement(infill_digests))
        result_df = infill_digests(spark, sample)
        assert (result_df.columns, values(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
