"""Document fingerprinting with improved consistent weighted sampling (Ioffe, 2010).

A text is treated as a bag of terms weighted by term frequency. Each sample selects a term and a quantised level below
its weight, such that two texts produce the same sample with probability equal to their generalised Jaccard similarity:
the sum of the minimum weights divided by the sum of the maximum weights. A fingerprint is a vector of these samples.
"""

from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName
from corretaje.llm.arrays import mix64, make_salts, to_binary
from corretaje.llm.tasks import apply_text_udf
from corretaje.llm.words import count_shingles

NUM_SAMPLES = 64

_SAMPLE_DTYPE = np.dtype("<u4")
_NUM_QUANTILES = 1 << 16
# Keeps every log rank positive, so that its float bit pattern sorts in the same order as its value.
_RANK_SHIFT = np.float32(64)


@cache
def _gamma_quantiles() -> tuple[np.ndarray, np.ndarray]:
    """Return equiprobable Gamma(2, 1) quantiles and their logarithms. Indexing them by a hash draws a variate."""
    grid = np.linspace(0, 4, _NUM_QUANTILES) ** 2
    values = np.interp(
        (np.arange(_NUM_QUANTILES) + 0.5) / _NUM_QUANTILES,
        1 - (1 + grid) * np.exp(-grid),
        grid,
    )
    return values.astype(np.float32), np.log(values).astype(np.float32)


def _draw_sample(
    terms: np.ndarray, log_weights: np.ndarray, salt: np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weighted term's level and rank for one sample. The variates depend on the term, not its weight."""
    gamma, log_gamma = _gamma_quantiles()
    hash_bits = mix64(terms + salt).view(np.uint16).reshape(-1, 4)
    step = gamma.take(hash_bits[:, 0])
    phase = hash_bits[:, 1] * np.float32(1 / _NUM_QUANTILES)
    levels = np.floor(log_weights / step + phase)
    return (
        levels,
        log_gamma.take(hash_bits[:, 2]) - step * (levels - phase + 1) + _RANK_SHIFT,
    )


def compute_signatures(texts: pa.Array, samples: int, term_words: int) -> np.ndarray:
    """Return a signature matrix with one row of samples per text. A text without words gets a row of zeros."""
    (terms, offsets), weights = count_shingles(texts, term_words)
    # Sample each distinct (term, weight) pair once per batch. Sorting the pairs makes tie-breaking deterministic.
    codes, uniques = pd.factorize(terms + weights, sort=True)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    terms = terms[unique_indices]
    log_weights = np.log(weights[unique_indices]).astype(np.float32)
    positions = np.arange(len(unique_indices))

    nonempty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(texts), samples), _SAMPLE_DTYPE)
    for sample, salt in enumerate(make_salts(samples)):
        levels, ranks = _draw_sample(terms, log_weights, salt)
        packed_ranks = ranks.view(np.int32).astype(np.int64) << 32 | positions
        min_indices = (
            np.minimum.reduceat(packed_ranks.take(codes), offsets[nonempty_rows])
            & 0xFFFFFFFF
        )
        signatures[nonempty_rows, sample] = mix64(
            terms[min_indices] + levels[min_indices].astype(np.int64)
        ).astype(_SAMPLE_DTYPE)
    return signatures


def _fingerprint_batch(samples: int, term_words: int, texts: pa.Array) -> pa.Array:
    return to_binary(
        compute_signatures(texts, samples, term_words).reshape(-1),
        np.arange(len(texts) + 1) * samples,
    )


def fingerprint(
    text: ColumnOrName, samples: int = NUM_SAMPLES, term_words: int = 1
) -> Column:
    """Return the binary fingerprint of the full text, with four bytes per sample.

    A term is a shingle of `term_words` words. The fingerprint depends only on the bag of terms, so identical texts have
    identical fingerprints in any table. Null and blank texts get an all-zero fingerprint.
    """
    return apply_text_udf(
        partial(_fingerprint_batch, samples, term_words), "binary", text
    )


def add_fingerprints(
    docs: DataFrame, samples: int = NUM_SAMPLES, term_words: int = 1
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text`.

    All rows, including duplicates, and all other columns are preserved. Empty input yields an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint("text", samples, term_words))


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples in two fingerprints.

    The standard error is at most 0.5 / sqrt(samples). The result is null if either fingerprint is null.
    """
    sample_bytes = _SAMPLE_DTYPE.itemsize
    starts = F.sequence(F.lit(1), F.length(first), F.lit(sample_bytes))
    matches = F.transform(
        starts,
        lambda start: F.substring(first, start, sample_bytes)
        == F.substring(second, start, sample_bytes),
    )
    return (
        F.aggregate(matches, F.lit(0), lambda acc, is_match: acc + is_match.cast("int"))
        * sample_bytes
        / F.length(first)
    )
