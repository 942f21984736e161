from datetime import date, timedelta
from random import Random

import pyarrow as pa
import pytest

from corretaje.operators.intervals import (
    END_COLUMN,
    START_COLUMN,
    assign_time_bins,
    count_overlaps,
    interval_join,
)
from tests.building import values


def random_date(rng: Random) -> date | None:
    return (
        date(1969, 6, 1) + timedelta(rng.randrange(500))
        if rng.random() < 0.97
        else None
    )


def random_intervals(rng: Random, key: str | None, count: int) -> list[tuple]:
    """Generate intervals of varying length, including open-ended, empty and inverted ones."""
    starts = [random_date(rng) for _ in range(count)]
    lengths = rng.choices([-40, 0, 1, 2, 3, 8, 31, 64, 365, 90_000], k=count)
    return [
        (key, start, start and start + timedelta(length))
        for start, length in zip(starts, lengths)
    ]


@pytest.fixture
def numbered(spark):
    def create_indexed_df(rows: list[tuple], *column_names: str):
        return spark.createDataFrame(
            pa.table(dict(zip(column_names, [range(len(rows)), *zip(*rows)])))
        )

    return create_indexed_df


@pytest.fixture
def terms() -> list[tuple]:
    rng = Random(1)
    return (
        random_intervals(rng, "many", 400)
        + random_intervals(rng, "few", 10)
        + random_intervals(rng, None, 30)
    )


def test_interval_join_matches_covering_intervals_without_extra_candidates_on_hot_key(
    numbered, terms
):
    rng = Random(2)
    days = [
        (rng.choice(["many", "few", "none", None]), random_date(rng))
        for _ in range(600)
    ]
    expected = [
        (row_id, interval_id)
        for row_id, (key, day) in enumerate(days)
        for interval_id, (interval_key, start, end) in enumerate(terms)
        if key and day and start and key == interval_key and start <= day < end
    ]
    input_dfs = numbered(days, "row", "key", "day"), numbered(
        terms, "term", "key", START_COLUMN, END_COLUMN
    )
    assert values(interval_join(*input_dfs, ["key"], "day"), "row", "term") == expected

    left_df, right_df = assign_time_bins(*input_dfs, ["key"], "day")
    candidate_count = (
        left_df.where("key = 'many'").join(right_df, ["key", "_bin"]).count()
    )
    assert candidate_count == sum(days[row_id][0] == "many" for row_id, _ in expected)


def test_count_overlaps_matches_pairwise_comparison(numbered, terms):
    rng = Random(3)
    query_intervals = [
        interval
        for key in ("many", "few", "none", None)
        for interval in random_intervals(rng, key, 60)
    ] + terms[:5] * 2
    expected = [
        sum(
            other_start < end and other_end > start
            for other_key, other_start, other_end in terms
            if key and start and other_start and other_key == key
        )
        for key, start, end in query_intervals
    ]
    input_dfs = numbered(
        query_intervals, "row", "key", START_COLUMN, END_COLUMN
    ), numbered(terms, "term", "key", START_COLUMN, END_COLUMN)
    assert values(count_overlaps(*input_dfs, ["key"], "n"), "row", "n") == list(
        enumerate(expected)
    )
