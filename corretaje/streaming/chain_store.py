"""Storage for the load chain events and summaries of a stream.

A chain may have too many events to fit in one row of Spark's state store. Events and summaries are therefore stored in
tables partitioned by batch time (`arrival`) and chain hash (`bucket`), and the state only indexes each chain's
partitions.

Each micro-batch resumes from the latest summary of each of its chains. Stored events are read only when a late event
invalidates a chain's history, so even for the busiest chain the cost usually depends only on its new events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.operators.joins import attach, semi_join, anti_join
from corretaje.plans.operations import chains
from corretaje.plans.operations.chains import EVENT_COLUMNS
from corretaje.sources.workspace import materialize
from corretaje.streaming.sinks import BatchTable

CHAIN_EVENTS = "streamed_chain_events"
CHAIN_SUMMARIES = "streamed_chain_summaries"


class ChainStore:
    def __init__(self, spark: SparkSession, out_dir: str, num_buckets: int):
        self._spark = spark
        self._events = BatchTable(spark, out_dir, CHAIN_EVENTS, "arrival")
        self._summaries = BatchTable(spark, out_dir, CHAIN_SUMMARIES, "arrival")
        self._bucket = F.pmod(F.xxhash64("cadena"), F.lit(num_buckets))

    def indexed(self, events_df: DataFrame) -> DataFrame:
        """Union the event stream with one index row per chain in each batch, listing the chain's `partitions` so far."""
        # In a stream, current_timestamp() is the batch timestamp, which Spark logs and reuses when it retries the batch.
        partition_cols = {
            "arrival": F.unix_millis(F.current_timestamp()),
            "bucket": self._bucket,
        }
        tagged_df = events_df.withColumns(partition_cols)
        index_df = tagged_df.groupBy("cadena").agg(
            F.collect_set(F.struct(*partition_cols)).alias("partitions")
        )
        return tagged_df.unionByName(index_df, allowMissingColumns=True)

    def take_in(self, batch_df: DataFrame) -> DataFrame:
        """Idempotently store a micro-batch of the `indexed` stream and return the updated summaries of its chains."""
        batch_df = materialize(batch_df)
        tagged_events_df = batch_df.where(F.isnull("partitions"))
        events_df = tagged_events_df.select(EVENT_COLUMNS)
        if not (first_event := tagged_events_df.first()):
            return chains.summarise_chains(chains.replay_events(events_df))

        earlier_partitions = F.filter(
            "partitions", lambda partition: partition["arrival"] != first_event.arrival
        ).alias("earlier")
        index_df = batch_df.where(F.isnotnull("partitions")).select(
            "cadena", earlier_partitions
        )
        batch_counts_df = index_df.select(
            "cadena", (F.size("earlier") + 1).alias("n_batches")
        )
        if first_event.arrival not in self._events:
            self._events.add(
                first_event.arrival,
                events_df.withColumn("bucket", self._bucket),
                partition_by="bucket",
            )
        if first_event.arrival not in self._summaries:
            summaries_df = attach(
                self._advanced(events_df, index_df.where(F.size("earlier") > 0)),
                batch_counts_df,
                ["cadena"],
            )
            self._summaries.add(
                first_event.arrival,
                summaries_df.withColumn("bucket", self._bucket),
                partition_by="bucket",
            )
        return self._summaries.read(first_event.arrival)

    def _advanced(
        self, events_df: DataFrame, existing_chains_df: DataFrame
    ) -> DataFrame:
        """Return the summaries after new events. A stored one is reused only if it covers all its chain's earlier batches."""
        if (
            stored_summaries_df := self._read(
                self._summaries, existing_chains_df, F.array(F.array_max("earlier"))
            )
        ) is None:
            return chains.summarise_chains(chains.replay_events(events_df))
        latest_summaries_df = semi_join(
            stored_summaries_df,
            existing_chains_df.withColumn("n_batches", F.size("earlier")),
            ["cadena", "n_batches"],
        )
        valid_summaries_df = materialize(
            anti_join(
                latest_summaries_df,
                chains.find_invalidating_events(events_df, latest_summaries_df),
                ["cadena"],
            )
        )
        stale_chains_df = anti_join(existing_chains_df, valid_summaries_df, ["cadena"])
        if (
            stored_events_df := self._read(
                self._events, stale_chains_df, F.col("earlier")
            )
        ) is not None:
            events_df = materialize(
                events_df.union(
                    semi_join(stored_events_df, stale_chains_df, ["cadena"]).select(
                        EVENT_COLUMNS
                    )
                )
            )
        return chains.summarise_chains(
            chains.replay_events(events_df, valid_summaries_df), valid_summaries_df
        )

    def _read(
        self, table: BatchTable, index_df: DataFrame, partitions_col: Column
    ) -> DataFrame | None:
        """Read the partitions of `table` that `index_df` lists in `partitions_col`, or return None if there are none."""
        partitions = index_df.select(F.inline(partitions_col)).distinct().collect()
        paths = [
            f"{table.folder_of(arrival)}/bucket={bucket}"
            for arrival, bucket in partitions
        ]
        return self._spark.read.load(paths, "parquet") if paths else None
