"""Language identification with character n-gram models and calibrated rejection of out-of-distribution text.

Each text is assigned the language whose model gives the lowest cross-entropy, in bits per character. It is rejected if
that exceeds a threshold calibrated on held-out documents, adjusted for the higher variance of short texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.llm.arrays import columns_to_numpy, segment_sums
from corretaje.llm.kneser_ney import (
    NgramModel,
    estimate_level,
    iter_ngrams,
    compute_surprisals,
    symbol_bits,
)
from corretaje.llm.tasks import (
    Columns,
    nest_row,
    apply_text_udf,
    map_batches,
    deduplicate_by_key,
    unnest_row,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Texts are hashed into this many folds, and one fold is held out for calibration.
_NUM_FOLDS = 10
# Beyond roughly this many characters, entropy varies more with topic than with sampling noise.
_SATURATION_LENGTH = 200
# Four standard deviations of per-character surprisal. Lower bound on the margin for when the held-out set is small.
_MIN_MARGIN = 8.0
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, entropy double, characters long"
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, their baseline bits per character (`usual`), and the rejection `margin` above baseline."""

    order: int
    languages: list[str]
    models: list[NgramModel]
    usual: np.ndarray
    margin: float = _MIN_MARGIN


def _entropy_scale(char_counts: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / char_counts.clip(min=1) + 1 / _SATURATION_LENGTH)


def _predict(fitted: LanguageModels, texts: pa.Array) -> Columns:
    total_bits = np.zeros((len(texts), max(len(fitted.models), 1)))
    char_counts = np.zeros(len(texts), np.int64)
    for rows, hashes, offsets in iter_ngrams(texts, fitted.order):
        codes, unique_hashes = pd.factorize(hashes)
        sort_order = np.argsort(unique_hashes)
        inverse_order = np.argsort(sort_order)
        np.add.at(char_counts, rows, np.diff(offsets))
        for language_id, surprisals in enumerate(
            compute_surprisals(fitted.models, unique_hashes[sort_order], fitted.order)
        ):
            # Sum as integers so that the result does not depend on the other rows in the batch.
            millibits = np.rint(surprisals * 1000).astype(np.int64)[inverse_order]
            np.add.at(
                total_bits[:, language_id],
                rows,
                segment_sums(millibits.take(codes), offsets) / 1000,
            )

    entropies = total_bits / char_counts.clip(min=1)[:, None]
    best_ids = entropies.argmin(axis=1)
    entropy = entropies.min(axis=1)
    is_unknown = (char_counts == 0) | (not fitted.models)
    threshold = np.append(fitted.usual, np.inf)[
        best_ids
    ] + fitted.margin * _entropy_scale(char_counts)
    # Softmax over all languages plus a reject class whose entropy equals the rejection threshold.
    logits = (entropy[:, None] - np.column_stack([entropies, threshold])) * np.sqrt(
        char_counts.clip(min=1)
    )[:, None]
    score = np.where(is_unknown, 0, np.exp2(-np.logaddexp2.reduce(logits, axis=1)))
    labels = pa.array([*fitted.languages, UNDETERMINED]).take(
        np.where(is_unknown, len(fitted.languages), best_ids)
    )
    return (
        labels,
        score,
        is_unknown | (entropy > threshold),
        pa.array(entropy, mask=is_unknown),
        char_counts,
    )


def identify_language(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Predict each document's language from its full `text` only, adding or replacing these columns:

    - `lang_pred`: the best-fitting language, with ties broken alphabetically;
    - `score`: confidence from 0 to 1, relative to the other languages and to rejection; below 0.5 for a rejected text;
    - `rejected`: whether even the best language exceeds its rejection threshold;
    - `entropy` and `characters`: its cross-entropy in bits per character, and the count of letters and word boundaries.

    Null text, text without letters, and any text when no language was trained is labelled `und`, scored 0 and rejected.
    All rows, including duplicates, and all other columns are preserved. Empty input yields an empty result.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(fitted)
    predictions = nest_row(
        docs,
        result=apply_text_udf(
            lambda texts: _predict(broadcast_models.value, texts),
            _PREDICTION_SCHEMA,
            "text",
        ),
    )
    return unnest_row(
        predictions,
        **{
            name: F.col("result")[name]
            for name in predictions.schema["result"].dataType.names
        },
    )


def _count_ngrams(order: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    groups = batch["group"].to_numpy()
    for group in np.unique(groups):
        partial_counts = [
            pc.value_counts(hashes)
            for _, hashes, _ in iter_ngrams(
                batch["text"].filter(groups == group), order
            )
        ]
        if partial_counts:
            counts = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield np.full(len(totals), group), *columns_to_numpy(
                totals, "values", "counts_sum"
            )


def _kneser_ney_counts(sample: DataFrame, order: int) -> pa.Table:
    """Count n-grams per (language, length, hash) in the full sample (`all`) and excluding held-out texts (`rest`)."""
    group = F.col("language") * 2 + F.col("held_out").cast("int")
    grouped = sample.select(group.alias("group"), "text")
    partial_counts = map_batches(
        grouped, partial(_count_ngrams, order), "group int, longest long, times long"
    )
    top_order_counts = partial_counts.groupBy(
        F.shiftright("group", 1).alias("language"), "longest"
    ).agg(
        F.sum("times").alias("all"),
        F.sum(F.col("times") * (1 - F.col("group") % 2)).alias("rest"),
    )

    def suffix_hash(length: int):
        return F.col("longest").bitwiseAND(
            (1 << symbol_bits(order) * min(length, order)) - 1
        )

    def adjusted_count(name: str):
        return F.sum(
            F.when(F.col("length") == order, F.col(name)).otherwise(
                F.least(name, F.lit(1))
            )
        ).alias(name)

    suffixes = [
        F.struct(
            F.lit(length).alias("length"),
            suffix_hash(length).alias("hash"),
            suffix_hash(length + 1).alias("longer"),
        )
        for length in range(1, order + 1)
    ]
    counts = (
        top_order_counts.select("language", "all", "rest", F.inline(F.array(*suffixes)))
        .groupBy("language", "length", "hash", "longer")
        .agg(F.sum("all").alias("all"), F.sum("rest").alias("rest"))
        .groupBy("language", "length", "hash")
        .agg(adjusted_count("all"), adjusted_count("rest"))
    )
    return counts.toArrow().sort_by(
        [(name, "ascending") for name in ("language", "length", "hash")]
    )


def _estimate_models(
    counts: pa.Table, count_column: str, languages: list[str], order: int
) -> LanguageModels:
    """Estimate a model for each language with at least one n-gram. The models are uncalibrated and reject nothing."""
    language_ids, lengths, hashes, ngram_counts = columns_to_numpy(
        counts, "language", "length", "hash", count_column
    )
    offsets = np.searchsorted(
        language_ids * order + lengths - 1, np.arange(len(languages) * order + 1)
    )
    level_slices = map(slice, offsets, offsets[1:])
    levels = [
        estimate_level(
            hashes[level_slice], ngram_counts[level_slice], symbol_bits(order)
        )
        for level_slice in level_slices
    ]
    models = {
        name: levels[language_id * order : (language_id + 1) * order]
        for language_id, name in enumerate(languages)
    }
    models = {name: model for name, model in models.items() if len(model[0].hashes)}
    return LanguageModels(
        order, list(models), list(models.values()), np.full(len(models), np.inf)
    )


def _calibrate(
    fitted: LanguageModels, holdout_predictions: pa.Table, false_rejection_rate: float
) -> LanguageModels:
    labels, entropies, char_counts = columns_to_numpy(
        holdout_predictions, "lang_pred", "entropy", "characters"
    )
    if not len(labels):
        return fitted
    median_entropy = pd.Series(entropies).groupby(labels).median()
    residuals = (entropies - median_entropy[labels].to_numpy()) / _entropy_scale(
        char_counts
    )
    margin = max(
        np.quantile(residuals, 1 - false_rejection_rate, method="higher"), _MIN_MARGIN
    )
    return replace(
        fitted,
        usual=median_entropy.reindex(fitted.languages, fill_value=np.inf).to_numpy(),
        margin=margin,
    )


def fit_language_models(
    labelled: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.0005,
    documents_per_language: int = 20_000,
) -> LanguageModels:
    """Fit a character n-gram model of the given `order` for each `lang` in the labelled documents (text, lang).

    The rejection threshold is calibrated to approximately `false_rejection_rate` on a 10% holdout set, scored by
    models trained without it. A language with no held-out text rejects nothing.

    A language with more than `documents_per_language` distinct texts is downsampled by hash to about that many. This is
    the only bound on model size, as no n-grams are pruned. Rows with a null text or language are skipped, as are
    languages whose texts have no letters. Duplicate rows count once. Empty input yields no languages.
    """
    if not 2 <= order <= 7:
        raise ValueError("The order must be from 2 to 7")
    valid_docs = labelled.select(
        "text", F.col("lang").cast("string").alias("lang")
    ).dropna()
    doc_counts = sorted(
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return LanguageModels(order, [], [], np.zeros(0))
    languages = [name for name, _ in doc_counts]
    language_id = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    sample_fraction = F.lit(
        [documents_per_language / count for _, count in doc_counts]
    )[language_id]
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)) == 0
    sampled_docs = valid_docs.where(
        F.xxhash64("text") / 2.0**64 + 0.5 <= sample_fraction
    ).withColumn("key", F.xxhash64("text", "lang"))
    sample = sampled_docs.select(
        "key",
        "text",
        "lang",
        language_id.alias("language"),
        is_held_out.alias("held_out"),
    )

    counts = _kneser_ney_counts(deduplicate_by_key(sample, "key"), order)
    train_split_models = _estimate_models(counts, "rest", languages, order)
    holdout_predictions = identify_language(
        sample.where(
            F.col("held_out") & F.col("lang").isin(train_split_models.languages)
        ),
        train_split_models,
    )
    holdout_predictions = (
        holdout_predictions.where(~F.col("rejected"))
        .select("lang_pred", "entropy", "characters")
        .distinct()
    )
    return _calibrate(
        _estimate_models(counts, "all", languages, order),
        holdout_predictions.toArrow(),
        false_rejection_rate,
    )
