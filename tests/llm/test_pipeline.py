from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corretaje.llm.queries import PACKING_TOKENIZER
from corretaje.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    make_batch_encoder,
    load_tokenizer,
    read_tokenizer_file,
)
from tests.llm.texts import CONFLICTING_COLUMNS

# The shared conflicting column names, plus the columns added by the operators in each stage.
EXTRA_COLUMNS = [
    *CONFLICTING_COLUMNS,
    "score",
    "rejected",
    "component_id",
    "removed_words",
    "rank",
    "length",
    "ids",
]


@pytest.fixture
def stage_inputs(monkeypatch) -> list:
    """Capture each stage's input documents, sorted by `doc_id`. The list is populated when the pipeline runs."""
    inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, output_dir):
            inputs.append(docs.toArrow().sort_by("doc_id"))
            return stage(spark, docs, output_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return inputs


def test_pipeline_applies_each_stage(
    spark, sample, sample_texts, tmp_path, stage_inputs
):
    rng = Random(13)
    original, prefix, suffix = (
        " ".join(rng.choices(sample_texts[253].split(), k=300)) for _ in range(3)
    )
    # Synthetic duplicates, excerpts and texts in no known language.
    synthetic_texts = [
        original,
        original,
        original + " the",
        f"{prefix}\n{original}\n{suffix}",
        " ".join(original.split()[:70]),
    ]
    synthetic_texts += [None, "", "1 2 3", "слово " * 50]
    synthetic_texts.append(" ".join(rng.choices(sample_texts[253].split(), k=200_000)))
    table = pq.read_table(f"{sample}/documents.parquet")
    synthetic_rows = [
        {"doc_id": 2000 + n, "text": text, "n_chars": len(text or "")}
        for n, text in enumerate(synthetic_texts)
    ]
    table = pa.concat_tables(
        [
            table,
            pa.Table.from_pylist([*synthetic_rows, synthetic_rows[0]], table.schema),
        ]
    )
    input_table = pa.table(
        [*table.columns, *[table["doc_id"]] * len(EXTRA_COLUMNS)],
        [*table.column_names, *EXTRA_COLUMNS],
    )
    pq.write_table(input_table, tmp_path / "documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert all(docs.column_names == input_table.column_names for docs in stage_inputs)
    ids_by_stage = [docs["doc_id"].to_pylist() for docs in stage_inputs]
    retained_indices = [
        [doc_id - 2000 for doc_id in stage_ids if doc_id >= 2000]
        for stage_ids in ids_by_stage[1:]
    ]
    assert retained_indices == [[0, 0, 1, 2, 3, 4, 9], [0, 3, 4, 9], [0, 3, 9]]
    assert len(ids_by_stage[1]) > 0.98 * len(sample_texts)

    final_rows = stage_inputs[-1].to_pylist()
    assert final_rows[-2]["text"] == f"{prefix}\n{suffix}"
    assert all(
        row["n_chars"] == len(row["text"]) and row[name] == row["doc_id"]
        for row in final_rows
        for name in EXTRA_COLUMNS
    )
    encoded = make_batch_encoder(
        load_tokenizer(read_tokenizer_file(PACKING_TOKENIZER))
    )([row["text"] for row in final_rows])
    assert {piece.doc_id: piece.doc_tokens - 1 for piece in pieces} == dict(
        zip(ids_by_stage[-1], map(len, encoded))
    )

    outputs = {
        name: pq.read_table(tmp_path / "out" / name).to_pylist()
        for name in ("pieces", "sequences")
    }
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist()
        for row in outputs["sequences"]
    }
    tokens_by_doc = {doc_id: [] for doc_id in ids_by_stage[-1]}
    for piece in sorted(outputs["pieces"], key=lambda piece: piece["start"]):
        tokens_by_doc[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]]
    decode = load_tokenizer(read_tokenizer_file(PACKING_TOKENIZER)).decode
    assert [decode(tokens[:-1], False) for tokens in tokens_by_doc.values()] == [
        row["text"] for row in final_rows
    ]


def test_language_filter_warns_and_keeps_unlabeled_corpus(spark):
    rows = [
        (1, "some words", None),
        (None, "more words", None),
        (2, None, None),
        (3, "1 2 3", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="No language"):
        assert (
            corpus_pipeline.keep_known_languages(spark, docs, "").collect() == rows[:2]
        )


def test_empty_corpus_returns_no_sequences(spark, sample, tmp_path):
    pq.write_table(
        pq.read_schema(f"{sample}/documents.parquet").empty_table(),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
