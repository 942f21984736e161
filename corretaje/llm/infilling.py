"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), used to train a model on text infilling.

Each document is split into prefix, middle and suffix, and the middle is moved to the end, with a sentinel marker before
each part. Split points are seeded by the document id, so results are deterministic across partitionings and retries.
They are located by summing cached counts of content-defined chunks. Python returns only the offsets, and Spark reorders
the parts. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName, as_column
from corretaje.llm.content_chunks import iter_chunked_texts
from corretaje.llm.tasks import Columns, nest_row, apply_text_udf, unnest_row

# Output formats: unchanged, prefix-suffix-middle, or suffix-prefix-middle.
PLAIN = "plain"
PSM = "psm"
SPM = "spm"

_SPLIT_SCHEMA = "units long, has_marker boolean, prefix_end long, middle_end long, prefix_end_byte long, middle_end_byte long"


@dataclass(frozen=True)
class InfillConfig:
    """Settings for the FIM transformation.

    `percent` of the documents are transformed, and `suffix_first_percent` of those use the SPM format. `markers` are
    the sentinels for the prefix, suffix and middle. Change `seed` to get different split points, e.g. for each epoch.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("Percentages must be from 0 to 100")
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            right.startswith(left[offset:])
            for left, right in pairs
            for offset in range(1, len(left))
        ):
            raise ValueError("Markers must not overlap, or a text could not be rebuilt")


def _random_draws(rule: InfillConfig) -> list[Column]:
    """Return four independent pseudorandom 32-bit integers per document, or nulls if `doc_id` is null."""
    digest = F.sha2(
        F.concat(F.lit(f"{rule.seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]


def _find_split_points(
    rule: InfillConfig, texts: pa.Array, *draws: pa.Array
) -> Columns:
    rows = []
    for text, *random_values in zip(
        iter_chunked_texts(texts, rule.markers),
        *(draw.fill_null(0).to_pylist() for draw in draws),
    ):
        split_points = sorted(value % (text.units + 1) for value in random_values)
        rows.append(
            (
                text.units,
                text.has_marker,
                *split_points,
                *map(text.bytes_of, split_points),
            )
        )
    lengths, has_marker, *offsets = np.array(rows, np.int64).T
    return lengths, has_marker > 0, *offsets


def _parts() -> list[Column]:
    """Return the prefix, middle and suffix. Slicing by byte offset saves Spark from recounting code points."""
    content = F.col("content")
    boundaries = [
        F.lit(0),
        F.col("cuts.prefix_end_byte"),
        F.col("cuts.middle_end_byte"),
        F.length(content),
    ]
    return [
        F.substring(content, start + 1, end - start).cast("string")
        for start, end in zip(boundaries, boundaries[1:])
    ]


def fill_in_middle(docs: DataFrame, rule: InfillConfig = InfillConfig()) -> DataFrame:
    """Apply the FIM transformation to each document (doc_id, text), adding or replacing these columns:

    - `n`: the length of the full text in code points;
    - `form`: `psm` for prefix, suffix, middle, each preceded by its marker; `spm` with the suffix first; or `plain`;
    - `prefix_chars` and `middle_chars`: the part lengths in code points, either of which may be zero; null if plain;
    - `output`: the training text, from which `restore_text` recovers the original.

    A text stays plain if it is not sampled, is empty, contains a marker or has a null id. Null text is treated as
    empty. All rows and other columns are preserved, and duplicate rows produce identical output. Empty input yields an
    empty result.
    """
    first_draw, second_draw, selection_draw, spm_draw = _random_draws(rule)
    splits = apply_text_udf(
        partial(_find_split_points, rule),
        _SPLIT_SCHEMA,
        "text",
        first_draw,
        second_draw,
    )
    docs_with_splits = nest_row(
        docs,
        cuts=splits,
        chosen=selection_draw,
        suffix_first=spm_draw,
        content=F.col("text").cast("binary"),
    )

    is_fim = (
        (F.col("cuts.units") > 0)
        & ~F.col("cuts.has_marker")
        & (F.col("chosen") % 100 < rule.percent)
    )
    is_spm = F.col("suffix_first") % 100 < rule.suffix_first_percent
    prefix, middle, suffix = _parts()
    prefix, suffix, middle = (
        (F.lit(marker), part)
        for marker, part in zip(rule.markers, (prefix, suffix, middle))
    )
    reordered = F.when(is_spm, F.concat(*suffix, *prefix, *middle)).otherwise(
        F.concat(*prefix, *suffix, *middle)
    )
    return unnest_row(
        docs_with_splits,
        n=F.col("cuts.units"),
        form=F.when(is_fim, F.when(is_spm, SPM).otherwise(PSM)).otherwise(PLAIN),
        prefix_chars=F.when(is_fim, F.col("cuts.prefix_end")),
        middle_chars=F.when(
            is_fim, F.col("cuts.middle_end") - F.col("cuts.prefix_end")
        ),
        output=F.when(is_fim, reordered).otherwise(F.coalesce("row.text", F.lit(""))),
    )


def restore_text(
    output: ColumnOrName = "output",
    form: ColumnOrName = "form",
    rule: InfillConfig = InfillConfig(),
) -> Column:
    """Reconstruct the original text from only the `output` and `form` columns of `fill_in_middle`."""
    prefix_marker, suffix_marker, middle_marker = rule.markers

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_marker, 1), start_marker, -1
        )

    middle = F.substring_index(output, middle_marker, -1)
    return (
        F.when(
            as_column(form) == PSM,
            F.concat(
                extract_between(prefix_marker, suffix_marker),
                middle,
                extract_between(suffix_marker, middle_marker),
            ),
        )
        .when(
            as_column(form) == SPM,
            F.concat(
                extract_between(prefix_marker, middle_marker),
                middle,
                extract_between(suffix_marker, prefix_marker),
            ),
        )
        .otherwise(as_column(output))
    )
