"""Compare the generic operators with brute-force implementations on random rows with hot keys and nulls."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corretaje.operators import ordering
from corretaje.operators.edits import delete_where, except_distinct, update_where
from corretaje.operators.forest import aggregate_hierarchy
from corretaje.operators.joins import attach, semi_join, anti_join, null_aware_anti_join
from corretaje.operators.lookups import (
    lookup_as_of,
    lookup_one,
    lookup_status,
    matches,
    build_timeline,
)
from tests.building import values


@pytest.fixture
def frame(spark):
    def create_df(rows: list[tuple], schema: str):
        column_names = [column.split()[0] for column in schema.split(", ")]
        return spark.createDataFrame(
            pa.table(dict(zip(column_names, zip(*rows)))), schema
        )

    return create_df


@pytest.fixture
def uncoalesced(settings):
    """Disable AQE partition coalescing so small inputs span several partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_optimization_applies_when_lookup_is_aggregated(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("value")
    )
    counts_df = df.groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max(F.struct("*")))

    assert "skew=true" not in get_executed_plan(
        aggregate_by_key(df.join(counts_df, "key", "left"))
    )
    assert "skew=true" in get_executed_plan(
        aggregate_by_key(attach(df, counts_df, ["key"]))
    )
    assert "skew=true" in get_executed_plan(
        aggregate_by_key(semi_join(df, df, ["key"]))
    )
    assert "skew=true" in get_executed_plan(
        aggregate_by_key(anti_join(df, df.where("key > 5"), ["key"]))
    )


def test_null_keys_match_only_in_null_safe_join(frame):
    df = frame([(1,), (None,)], "k int")
    lookup_df = frame([(1, "one"), (None, "none")], "k int, v string")
    assert values(attach(df, lookup_df, ["k"])) == [(None, None), (1, "one")]
    assert values(attach(df, lookup_df, ["k"], nulls_equal=True)) == [
        (None, "none"),
        (1, "one"),
    ]
    assert values(semi_join(df, lookup_df, ["k"]), "k") == [1]
    assert values(anti_join(df, lookup_df, ["k"]), "k") == [None]


@pytest.mark.parametrize(
    "others", [[(1, 1)], [(1, None)], [(None, 2), (1, 1)], [(None, None)], [(3, 3)]]
)
def test_null_aware_anti_join_follows_sql_not_in_semantics(frame, others):
    pairs = list(product([None, 1, 2], repeat=2))

    def has_non_null_mismatch(row, other):
        return any(
            None not in operands and operands[0] != operands[1]
            for operands in zip(row, other)
        )

    result_df = null_aware_anti_join(
        frame(pairs, "a int, b int"),
        frame(others, "a int, b int"),
        ["a", "b"],
        ["a", "b"],
    )
    assert values(result_df) == [
        pair
        for pair in pairs
        if all(has_non_null_mismatch(pair, other) for other in others)
    ]


def test_lookup_one_returns_one_row_per_request(frame):
    candidates_df = frame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    result_df = lookup_one(
        frame([(0,), (1,), (2,)], "k int"), candidates_df, ["k"], ["v"], "hit"
    )
    assert values(
        result_df.select("k", lookup_status("hit").alias("status"), "hit.v")
    ) == [
        (0, "NOT_FOUND", None),
        (1, "OK", "a"),
        (2, "AMBIGUOUS", None),
    ]


def test_lookup_as_of_matches_full_scan_of_versions(frame):
    rng = random.Random(1)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(15)] + [None]
    keys = [0] * 10 + list(range(30))
    versions = [
        (rng.choice(keys), rng.choice(days), rng.choice(days), n) for n in range(200)
    ]
    timeline_df = build_timeline(
        frame(versions, "k int, a date, b date, v int"),
        ["k"],
        ["v"],
        start="a",
        end="b",
    )
    result_df = lookup_as_of(
        frame(list(product(range(30), days)), "k int, day date"),
        timeline_df,
        ["k"],
        "day",
        "hit",
    )
    result_rows = result_df.select("k", "day", matches("hit"), "hit.v").collect()
    assert len(result_rows) == 30 * len(days)
    for key, day, match_count, value in result_rows:
        valid_values = [
            v
            for k, start, end, v in versions
            if k == key and None not in (day, start, end) and start <= day < end
        ]
        assert (match_count, value) == (
            len(valid_values),
            valid_values[0] if len(valid_values) == 1 else None,
        )


def test_lookup_as_of_resolves_every_date_in_multi_page_timeline(frame):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(-1, 700)]
    # Each version is valid for two days, followed by a one-day gap.
    versions_df = frame(
        [(0, days[n], days[n + 2], n) for n in range(1, 690, 3)],
        "k int, a date, b date, v int",
    )
    timeline_df = build_timeline(versions_df, ["k"], ["v"], start="a", end="b")
    result_df = lookup_as_of(
        frame([(0, day) for day in days], "k int, day date"),
        timeline_df,
        ["k"],
        "day",
        "hit",
    )
    expected = {days[n + offset]: n for n in range(1, 690, 3) for offset in (0, 1)}
    assert values(result_df, "day", "hit.v") == [
        (day, expected.get(day)) for day in days
    ]


def test_row_numbers_are_consecutive_regardless_of_partitioning(frame, uncoalesced):
    rng = random.Random(2)
    rows = [
        (rng.choice([5, 5, rng.randrange(100)]), rng.getrandbits(62))
        for _ in range(2001)
    ]
    expected = [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)]
    for num_partitions in (1, 7):
        df = frame(rows, "at int, id bigint").repartition(num_partitions)
        assert values(ordering.add_row_number(df, ["at", "id"], "n")) == expected
    second_page_df = ordering.page(
        ordering.add_row_number(df, ["at", "id"], "n"), "n", 2, 1000
    )
    assert [tuple(row) for row in second_page_df.collect()] == expected[1000:2000]


def test_allocate_keys_continues_from_exact_max_key_across_tables(frame):
    df = frame([(9,), (4,)], "id int")
    max_key = 2**53 + 1
    existing_key_dfs = [
        frame([(7,)], "k bigint"),
        frame([(max_key,), (None,)], "k bigint"),
    ]
    assert values(ordering.allocate_keys(df, ["id"], "key", *existing_key_dfs)) == [
        (4, max_key + 1),
        (9, max_key + 2),
    ]
    assert values(
        ordering.allocate_keys(df, ["id"], "key", existing_key_dfs[0].limit(0)), "key"
    ) == [1, 2]


@pytest.mark.parametrize(
    "limit", [0, 50, 10_000], ids=["all_sliced", "hot_groups_sliced", "none_sliced"]
)
def test_row_number_running_total_and_next_value_within_groups(
    frame, uncoalesced, monkeypatch, limit
):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", limit)
    rng = random.Random(3)
    rows = [
        (rng.choice([None, 0, n % 99]), rng.getrandbits(62), rng.randrange(9))
        for n in range(900)
    ]
    groups = defaultdict(list)
    for group, row_id, weight in sorted(rows, key=lambda row: row[1]):
        groups[group].append((row_id, weight))
    df = frame(rows, "g int, id bigint, w int")

    row_numbers = dict(
        ordering.add_group_row_number(df, ["g"], ["id"], "n")
        .select("id", "n")
        .collect()
    )
    running_totals = dict(
        ordering.add_running_total(df, ["g"], [F.desc("id")], "w", "t")
        .select("id", "t")
        .collect()
    )
    next_ids = dict(
        ordering.add_next_value(df, ["g"], "id", "next").select("id", "next").collect()
    )
    for group_rows in groups.values():
        ids = [row_id for row_id, _ in group_rows]
        assert [row_numbers[row_id] for row_id in ids] == list(range(1, len(ids) + 1))
        assert [running_totals[row_id] for row_id in ids] == [
            sum(w for _, w in group_rows[n:]) for n in range(len(ids))
        ]
        assert [next_ids[row_id] for row_id in ids] == [*ids[1:], None]


def _random_forest() -> dict:
    rng = random.Random(4)
    return {
        node: rng.choice([None, 0, 0, *rng.choices(range(150), k=12)])
        for node in range(150)
    }


FORESTS = {
    "random": _random_forest(),
    "long_chain": {node: node - 1 if node else None for node in range(130)},
    "long_loop_with_long_tail": {
        node: node + 1 if node < 99 else 36 for node in range(100)
    },
    "loops_of_even_length": {0: 0, 1: 2, 2: 1, 3: 4, 4: 5, 5: 6, 6: 3, 7: 3, 8: None},
}


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_aggregate_hierarchy_matches_naive_traversal(frame, parents):
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        paths[node] = path
    expected = []
    for node, path in paths.items():
        root, depth = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        subtree_total = sum(other + 1 for other in parents if node in paths[other])
        expected.append((node, root, depth, parents[path[-1]] == node, subtree_total))

    node_rows = [(node, parent, node + 1) for node, parent in parents.items()]
    nodes_df = frame(node_rows, "node bigint, parent bigint, w bigint")
    assert (
        values(
            aggregate_hierarchy(nodes_df, ["w"]),
            "node",
            "root",
            "depth",
            "in_loop",
            "total_w",
        )
        == expected
    )


def test_delete_and_update_skip_rows_when_condition_is_null(frame):
    df = frame([(1, 10), (2, 20), (None, 30)], "k int, v int")
    assert values(delete_where(df, F.col("k") == 1), "v") == [20, 30]
    swapped_df = update_where(
        df, F.col("k") == 1, {"k": F.col("v"), "v": F.col("k")}, flag="updated"
    )
    assert values(swapped_df) == [(None, 30, False), (2, 20, False), (10, 1, True)]


def test_except_distinct_deduplicates_and_treats_nulls_as_equal(frame):
    left_df = frame([(1,), (1,), (2,), (2,), (None,)], "k int")
    right_df = frame([(2,), (3,), (None,)], "k int")
    assert values(except_distinct(left_df, right_df, ["k"]), "k") == [1]
