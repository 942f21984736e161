"""Evaluate multiple searches over a table in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import all_of, any_of
from corretaje.functions.text import like


@dataclass(frozen=True)
class SearchCriteria:
    """Per-column filters combined with AND: LIKE patterns, IN lists, and exclusive upper and lower bounds."""

    like: Mapping[str, str] = field(default_factory=dict)
    among: Mapping[str, Sequence] = field(default_factory=dict)
    before: Mapping[str, object] = field(default_factory=dict)
    after: Mapping[str, object] = field(default_factory=dict)

    def condition(self) -> Column:
        return all_of(
            [
                *(like(column, pattern) for column, pattern in self.like.items()),
                *(
                    F.col(column).isin(list(values))
                    for column, values in self.among.items()
                ),
                *(
                    F.col(column) < F.lit(bound)
                    for column, bound in self.before.items()
                ),
                *(F.col(column) > F.lit(bound) for column, bound in self.after.items()),
            ]
        )


def tag_matches(
    df: DataFrame, conditions: Mapping[str, Column], tag_col: str
) -> DataFrame:
    """Return each row once per matching condition, with the condition's name in `tag_col`."""
    tags = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    ).cast("array<string>")
    matched = df.where(any_of(conditions.values()))
    return matched.withColumn(tag_col, F.explode(tags)).where(
        F.col(tag_col).isNotNull()
    )


def search(
    df: DataFrame, searches: Mapping[str, SearchCriteria], tag_col: str
) -> DataFrame:
    """Return each row once per matching search, with the search's name in `tag_col`."""
    return tag_matches(
        df, {name: criteria.condition() for name, criteria in searches.items()}, tag_col
    )
