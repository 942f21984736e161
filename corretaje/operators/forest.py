"""Traverse parent-child hierarchies of any depth by pointer jumping, with cycle detection.

Each iteration doubles the jump distance, so a chain of n edges takes about log2(n) iterations. The state holds one row
per node, and the transitive closure is never built. Each iteration is materialized to shared storage, and the next
one reads only the active nodes: those that still have values to send or receive.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from corretaje.functions import is_true
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize


def aggregate_hierarchy(nodes: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Find each node's root and roll up measures over the node and its descendants.

    `nodes` has one row per `node`, with its `parent` (null or an existing node) and non-null measure columns. Adds
    `root` and `depth` (both null if the node is in or leads into a cycle), `in_loop`, and one `total_<measure>` per
    measure: the sum over the node and all its descendants, each counted once.
    """
    state = materialize(nodes).select(
        "*",
        F.col("parent").alias("ahead"),
        F.coalesce("parent", "node").alias("root"),
        F.col("parent").isNotNull().cast("bigint").alias("depth"),
        F.col("node").alias("lowest"),
        *(F.col(measure).alias(f"total_{measure}") for measure in measures),
    )
    is_unresolved = F.col("ahead").isNotNull()
    is_reached = F.col("reached")
    finished_dfs, previous_metrics = [], None
    while True:
        observation = Observation()
        state = materialize(
            _pointer_jump(state, nodes.columns, measures).observe(
                observation,
                F.count_if(is_unresolved).alias("climbing"),
                F.count_if(is_unresolved & is_reached).alias("reached"),
                F.count_if(is_unresolved & is_reached & F.col("lowered")).alias(
                    "lowered"
                ),
            )
        )
        metrics = observation.get
        # At convergence, unresolved nodes have no root, and those that are also reached are the cycle members.
        if not metrics["climbing"] or metrics == previous_metrics:
            break
        previous_metrics = {**metrics, "lowered": 0}
        finished_dfs.append(state.where(~is_unresolved & ~is_reached))
        state = state.where(is_unresolved | is_reached)

    result = reduce(
        DataFrame.union, finished_dfs, state.where(~is_unresolved)
    ).withColumn("in_loop", F.lit(False))
    if metrics["climbing"]:
        result = result.unionByName(
            _resolve_cycles(state.where(is_unresolved), measures)
        )
    return result.drop("ahead", "lowest", "lowered", "reached")


def _pointer_jump(
    state: DataFrame, passthrough_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the jump distance from d to 2d.

    `ahead` is the ancestor exactly d edges away, `root` and `depth` describe the furthest ancestor within d edges,
    `lowest` is the minimum node ID along the path, and the totals cover descendants fewer than d edges away.
    """
    total_dtypes = {
        name: data_type
        for name, data_type in state.dtypes
        if name in {f"total_{m}" for m in measures}
    }
    ancestors_df = state.select(
        "node", F.struct("ahead", "root", "depth", "lowest").alias("onward")
    )
    incoming_df = (
        state.where(F.col("ahead").isNotNull())
        .groupBy("ahead")
        .agg(
            F.struct(
                F.count("*").alias("senders"),
                *(F.try_sum(name).alias(name) for name in total_dtypes),
            ).alias("inflow")
        )
    )
    joined_df = attach(state, ancestors_df, {"node": "ahead"}).join(
        incoming_df.withColumnRenamed("ahead", "node"), "node", "left"
    )
    # Totals accumulate repeatedly within a cycle and may overflow. This is harmless: `_resolve_cycles` replaces them.
    updated_totals = [
        F.try_add(F.col(name), F.coalesce(F.col("inflow")[name], F.lit(0)))
        .try_cast(data_type)
        .alias(name)
        for name, data_type in total_dtypes.items()
    ]
    return joined_df.select(
        *passthrough_cols,
        "onward.ahead",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.least("lowest", "onward.lowest").alias("lowest"),
        *updated_totals,
        is_true(F.col("onward.lowest") < F.col("lowest")).alias("lowered"),
        F.col("inflow").isNotNull().alias("reached"),
    )


def _resolve_cycles(unresolved_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Clear `root` and `depth` for rootless nodes, flag cycle members and recompute their totals.

    A node that leads into a cycle reaches all of its members, so they share the same totals. Each cycle is identified
    by its minimum node ID.
    """
    in_cycle = F.col("reached")
    result = unresolved_df.withColumns(
        {"root": F.lit(None), "depth": F.lit(None), "in_loop": in_cycle}
    )
    if not measures:
        return result
    cycle_members_df = unresolved_df.where(in_cycle).select(
        "node", F.col("lowest").alias("loop")
    )
    measure_sums = F.struct(
        *(F.sum(measure).alias(measure) for measure in measures)
    ).alias("whole")
    cycle_totals_df = (
        attach(unresolved_df, cycle_members_df, {"node": "ahead"}, "inner")
        .groupBy("loop")
        .agg(measure_sums)
    )
    totals = {
        f"total_{measure}": F.when(in_cycle, F.col("whole")[measure]).otherwise(
            F.col(f"total_{measure}")
        )
        for measure in measures
    }
    return (
        attach(result, cycle_totals_df, {"loop": "lowest"})
        .withColumns(totals)
        .drop("whole")
    )
