"""Track which tables each load file was written to, and report on purges of those files."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import any_of
from corretaje.functions.text import like


def build_file_inventory(
    receipts: DataFrame,
    transactions: DataFrame,
    movements: DataFrame,
    lines: DataFrame,
    portfolio: DataFrame,
) -> DataFrame:
    """Return each file's row count per table and its load times. The portfolio stores the file name in `modif_source`."""
    sources = {
        "n_receipts": receipts,
        "n_transactions": transactions.withColumn("createdate", F.lit(None)),
        "n_movements": movements,
        "n_lines": lines,
        "n_portfolio": portfolio.withColumnRenamed("modif_source", "batchname"),
    }
    tagged = [
        df.select("batchname", "createdate", F.lit(count_col).alias("source"))
        for count_col, df in sources.items()
    ]
    return (
        reduce(DataFrame.union, tagged)
        .where(F.col("batchname").isNotNull())
        .groupBy("batchname")
        .agg(
            *(
                F.count_if(F.col("source") == count_col).alias(count_col)
                for count_col in sources
            ),
            F.min("createdate").alias("first_seen"),
            F.max("createdate").alias("last_seen"),
        )
    )


def matches_file_patterns(
    patterns: Sequence[str], file_name: str = "batchname"
) -> Column:
    return any_of(like(file_name, pattern) for pattern in patterns)


def purge_request_key(patterns: Sequence[str]) -> Column:
    """Build an order-independent key from the patterns, which a rerun uses to look up the first run's results."""
    return F.lit("\n".join(sorted(set(patterns))))


def tag_purge_effects(
    table: str, df: DataFrame, *, is_deleted: bool, file_name: str = "batchname"
) -> DataFrame:
    """Tag rows as deleted from or restored to a table by a purge, as input to `count_effects_per_file`."""
    return df.select(F.lit(table), file_name, F.lit(is_deleted)).toDF(
        "table_name", "batchname", "is_deleted"
    )


def count_effects_per_file(effects: Sequence[DataFrame]) -> DataFrame:
    counts = F.count_if("is_deleted").alias("n_deleted"), F.count_if(
        ~F.col("is_deleted")
    ).alias("n_restored")
    return (
        reduce(DataFrame.union, effects).groupBy("table_name", "batchname").agg(*counts)
    )


def _summarise_table_purge(
    table: str, deleted_df: DataFrame, after_df: DataFrame, weight: Column
) -> DataFrame:
    """Count deleted and remaining rows in a single aggregation. Returns one row, even for an empty table."""
    remaining = after_df.select(
        weight.alias("n_after"), F.lit(0).alias("n_deleted"), "batchname"
    )
    combined = remaining.union(deleted_df.select(F.lit(0), weight, F.lit(None)))
    n_deleted, n_after = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("n_deleted", "n_after")
    )
    return combined.agg(
        F.lit(table).alias("table_name"),
        (n_deleted + n_after).alias("n_before"),
        n_deleted.alias("n_deleted"),
        n_after.alias("n_after"),
        F.count_distinct(F.when(F.col("n_after") > 0, F.col("batchname"))).alias(
            "n_batches_after"
        ),
    )


def summarise_purge(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], is_purged: Column
) -> DataFrame:
    """Return each table's row counts before and after a purge, and the number of remaining files.

    Nested assignments are reported as a separate table. Rows that the purge restored from history are included in the
    count before the purge.
    """
    summaries = []
    for table in before:
        dfs = before[table].where(is_purged), after[table]
        deleted_df, after_df = (
            df.withColumnRenamed("modif_source", "batchname") for df in dfs
        )
        summaries.append(_summarise_table_purge(table, deleted_df, after_df, F.lit(1)))
        if "assignments" in deleted_df.columns:
            summaries.append(
                _summarise_table_purge(
                    "assignments",
                    deleted_df,
                    after_df,
                    F.array_size("assignments.setnumber"),
                )
            )
    return reduce(DataFrame.union, summaries)
