"""Synthetic text data for tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic edge cases: null, whitespace, special tokens, Unicode, control characters and long repeats.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's THEY'RE we'll 'd x's",
    "one  two   three\n\nfour\r\n five \n",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> b  <|endoftext|> <s></s><unk><0x41>",
    "é ́ Å İstanbul ΟΔΟΣ ẞ ﬁn",
    "a  b  c  　d \u0085 e\x1c \x1ff​ g  ",
    "日本語の文 한국어 русский \U0001f600\U0010ffff",
    "nul\x00 \x00\x00 del\x7f ▁ ▁▁x �",
    "12345 6.78 ½ ٣٤ !!!???... ----- ====",
    "a" * 3001,
    "ab" * 1500 + " " * 777 + "x",
    "\n" * 300,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "row_key",
    "doc",
    "count",
    "number",
    "first",
    "cell",
    "result",
    "host",
    "paths",
    "a.b c",
]


def random_words(rng: Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**7)}" for _ in range(count)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
            num_partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Return the edge-case texts with unique ids, followed by a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [*rows, rows[5], (5, "another text"), (None, "no id")]
