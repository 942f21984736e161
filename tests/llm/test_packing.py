from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest

from corretaje.llm import packing_plan
from corretaje.llm.packing import tokenize_and_split, pack_pieces, build_sequences
from corretaje.llm.packing_plan import (
    non_negative_least_squares,
    plan_packs,
    plan_sequences,
)
from corretaje.llm.queries import (
    PACKING_TOKENIZER,
    packed_documents,
    build_packing_manifest,
)
from corretaje.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    make_batch_encoder,
    load_tokenizer,
    read_tokenizer_file,
)
from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns


def encode_with_eos(texts: list[str | None]) -> list[list[int]]:
    encode = make_batch_encoder(load_tokenizer(read_tokenizer_file(PACKING_TOKENIZER)))
    return [[*ids, 1] for ids in encode([text or "" for text in texts])]


def get_validated_sequence_lengths(pieces: list, window: int) -> list[int]:
    """Return the sequence lengths, asserting that sequences are numbered from 0, have no gaps and fit the window."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return list(sequence_lengths.values())


@pytest.mark.parametrize("shape", [(12, 5), (8, 40)])
def test_nnls_solution_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(8)
    for _ in range(30):
        matrix = rng.random(shape)
        target = rng.normal(1, 1, shape[0])
        solution = non_negative_least_squares(matrix, target)
        gradient = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and gradient.max() < 1e-6
            and abs(gradient @ solution) < 1e-6
        )


@pytest.mark.parametrize("window", [1, 7, 300, 2048])
def test_plan_covers_length_histogram_exactly(window):
    rng = Random(window)
    for max_count in (1, 40, 10**11):
        histogram = {
            rng.randint(1, window): rng.randint(1, max_count)
            for _ in range(rng.choice([3, 300]))
        }
        packed_counts = Counter()
        for padding, content, repeats in plan_packs(histogram, window):
            assert repeats > 0 and 0 <= padding == window - sum(
                length * count for length, count in content
            )
            for length, count in content:
                packed_counts[length] += count * repeats
        assert packed_counts == histogram


def test_solver_finds_perfect_packing_missed_by_greedy():
    assert (
        sum(repeats for *_, repeats in plan_packs({44: 3000, 32: 3000, 24: 3000}, 100))
        == 3000
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = make_edge_case_rows("long text " * 20_000, "a" + " a" * 62)
    window = 64
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_and_split(documents(spark, rows), PACKING_TOKENIZER, 1, window)
        ),
        window,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_df, 0, window).collect()
    }
    get_validated_sequence_lengths(pieces, window)

    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_ID_DTYPE)
        assert (
            len(ids) == window
            and not ids[sum(sequences[piece.sequence_id].lengths) :].any()
        )
        actual[
            piece.doc_id,
            piece.start,
            piece.doc_tokens,
            *ids[piece.offset : piece.offset + piece.length],
        ] += 1
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + window])
        for (doc_id, _), ids in zip(rows, encode_with_eos([text for _, text in rows]))
        for start in range(0, len(ids), window)
    )


def test_packing_query_checksums_each_token_once_with_low_padding(
    spark, sample, sample_texts
):
    pieces = packed_documents(spark, sample).collect()
    expected = encode_with_eos(sample_texts)
    sequence_lengths = get_validated_sequence_lengths(pieces, 2048)
    assert (
        sum(sequence_lengths)
        == sum(map(len, expected))
        > 0.98 * 2048 * len(sequence_lengths)
    )
    assert len({(piece.doc_id, piece.start) for piece in pieces}) == len(pieces)
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            np.array(
                expected[piece.doc_id][piece.start :][: piece.length], TOKEN_ID_DTYPE
            )
        )


def brute_force_min_sequences(
    lengths: list[int], window: int, capacities: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences by trying every assignment of pieces to sequences."""
    if not lengths:
        return len(capacities)
    length, *remaining = lengths
    candidates = [
        (*capacities[:i], capacity - length, *capacities[i + 1 :])
        for i, capacity in enumerate((*capacities, window))
    ]
    return min(
        brute_force_min_sequences(remaining, window, state)
        for state in {tuple(sorted(state)) for state in candidates if min(state) >= 0}
    )


def test_small_plans_are_within_one_sequence_of_optimal():
    rng, optimality_gaps = Random(1), Counter()
    for _ in range(150):
        lengths = sorted((rng.randint(3, 20) for _ in range(8)), reverse=True)
        optimality_gaps[
            sum(pack.repeats for pack in plan_packs(Counter(lengths), 24))
            - brute_force_min_sequences(lengths, 24)
        ] += 1
    assert set(optimality_gaps) <= {0, 1} and optimality_gaps[0] >= 140


def test_splits_only_least_filled_packs_and_only_to_save_a_sequence():
    histogram = {100: 50, 99: 50, 60: 50}
    assert plan_sequences(histogram, 100, 0.01).cut_lengths == [60]
    assert plan_sequences(histogram, 100, 0.2).cut_lengths == []
    assert plan_sequences({60: 2}, 100, 0).cut_lengths == []


@pytest.mark.parametrize("lengths", [[700], [1100], range(600, 1501)], ids=str)
def test_poorly_fitting_pieces_are_split_and_repacked_by_solver(monkeypatch, lengths):
    original_drawn = packing_plan._drawn
    solver_packs = []

    def spy_drawn(*args):
        solver_packs.extend(packs := list(original_drawn(*args)))
        return packs

    monkeypatch.setattr(packing_plan, "_drawn", spy_drawn)
    histogram = Counter(Random(2).choices(lengths, k=10_000))
    plan = plan_sequences(histogram, 2048, 0.01)
    n_sequences = sum(pack.repeats for pack in plan.packs)
    assert sum(histogram.elements()) >= 0.99 * 2048 * n_sequences
    assert sum(pack.repeats for pack in solver_packs) > 0.8 * n_sequences

    packed_counts = Counter()
    for padding, content, repeats in plan.packs:
        assert 0 <= padding == 2048 - sum(length * count for length, count in content)
        packed_counts.update(
            [length for length, count in content for _ in range(count * repeats)]
        )
    assert Counter(map(sum, plan.cuts.elements())) == histogram
    assert (
        Counter(length for parts in plan.cuts.elements() for length in parts)
        == packed_counts
    )


def test_documents_just_over_half_a_window_are_split_to_fill_sequences(spark):
    texts = [
        " ".join(Random(n).choices(["a", "the", "of"], k=1100 + n % 3))
        for n in range(90)
    ] + ["a " * 5000, None]
    expected = encode_with_eos(texts)
    pieces = build_packing_manifest(documents(spark, list(enumerate(texts)))).collect()
    assert len(get_validated_sequence_lengths(pieces, 2048)) == -(
        -sum(map(len, expected)) // 2048
    )

    covered_tokens = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (covered_tokens[doc_id], len(expected[doc_id]))
        assert checksum == crc32(
            np.array(expected[doc_id][start : start + length], TOKEN_ID_DTYPE)
        )
        covered_tokens[doc_id] += length
    assert covered_tokens == dict(enumerate(map(len, expected)))


def test_splitting_duplicate_rows_preserves_extra_columns(spark):
    rows = [(None, 0, 5, np.arange(2, 7, dtype=TOKEN_ID_DTYPE).tobytes(), "p", "s")] * 8
    schema = (
        "doc_id long, start long, length long, ids binary, position string, skip string"
    )
    packed_df = pack_pieces(spark.createDataFrame(rows, schema), 8, max_padding=0)
    assert {(piece.position, piece.skip) for piece in packed_df.collect()} == {
        ("p", "s")
    }
    sequences = [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in sorted(build_sequences(packed_df, 0, 8).collect())
    ]
    assert sorted(np.concatenate(sequences)) == sorted([2, 3, 4, 5, 6] * 8)
    for piece in packed_df.collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert ids.tolist() == list(
            range(2 + piece.start, 2 + piece.start + piece.length)
        )


def test_empty_input_returns_no_pieces(spark):
    assert build_packing_manifest(documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 9])
def test_null_or_oversized_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, start long, length long"
            ),
            8,
        )
