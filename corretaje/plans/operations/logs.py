"""Write and query the process log and the audit trail."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corretaje.functions.dates import in_range, timestamp_literal
from corretaje.functions.text import like
from corretaje.operators.joins import attach
from corretaje.operators.lookups import lookup_as_of, build_timeline
from corretaje.operators.ordering import add_group_row_number
from corretaje.operators.search import tag_matches
from corretaje.sources.back_office import filter_by_kind
from corretaje.sources.catalog import get_live_entries

MESSAGE_COLUMNS = ["id", "fecha_hora", "id_proceso", "proceso", "nivel", "texto"]


def extract_messages(records: DataFrame) -> DataFrame:
    return filter_by_kind(records, "LOG").select(MESSAGE_COLUMNS)


def filter_enabled_messages(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep messages whose log level matches exactly one flag as of the message date, provided that flag is enabled."""
    flags = build_timeline(
        get_live_entries(catalog, "FLAG"), ["name"], ["genericboolean1"]
    )
    with_flag = lookup_as_of(
        messages, flags, {"name": "nivel"}, F.to_date("fecha_hora"), "switch"
    )
    return with_flag.where(F.col("switch.genericboolean1") == 1).drop("switch")


def number_messages(
    messages: DataFrame, existing_log: DataFrame | None = None
) -> DataFrame:
    """Add `contador`, a per-process sequence number in time order that continues from `existing_log`."""
    numbered = add_group_row_number(
        messages, ["id_proceso"], ["fecha_hora", "id"], "contador"
    )
    if existing_log is None:
        return numbered
    offsets = existing_log.groupBy("id_proceso").agg(F.max("contador").alias("logged"))
    with_offset = attach(numbered, offsets, ["id_proceso"], nulls_equal=True)
    return with_offset.withColumn(
        "contador", F.col("contador") + F.coalesce("logged", F.lit(0))
    ).drop("logged")


def window(
    messages: DataFrame,
    since: datetime,
    day: date | None,
    include: str,
    exclude: str | None,
) -> DataFrame:
    condition = (F.col("fecha_hora") >= timestamp_literal(since)) & like(
        "texto", include
    )
    if day is not None:
        condition &= in_range("fecha_hora", day, day + timedelta(days=1))
    if exclude is not None:
        condition &= ~like("texto", exclude)
    return messages.where(condition)


def get_first_logins(
    records: DataFrame, after: datetime, excluded_user: str, limit: int
) -> DataFrame:
    """Return the first `limit` logins and logouts after a timestamp. Each task emits at most `limit` rows."""
    condition = F.col("eventtype").isin("Login", "Logout") & (
        F.col("userid") != excluded_user
    )
    events = filter_by_kind(records, "AUDIT").where(
        condition & (F.col("fecha_hora") > timestamp_literal(after))
    )
    earliest = (
        events.select("id", "fecha_hora", "eventtype", "userid")
        .orderBy("fecha_hora", "id")
        .limit(limit)
    )
    return earliest.select(
        F.row_number().over(Window.orderBy("fecha_hora", "id")).alias("place"), "*"
    )


def count_term_matches(
    sources: Mapping[str, DataFrame], terms: Sequence[str]
) -> DataFrame:
    """Count the rows containing each term, by source and name. Each source must have two columns: text, then name."""
    texts = [
        df.toDF("text", "nombre").withColumn("origen", F.lit(source))
        for source, df in sources.items()
    ]
    matches = tag_matches(
        reduce(DataFrame.union, texts),
        {term: F.col("text").contains(term) for term in terms},
        "term",
    )
    return matches.groupBy("term", "origen", "nombre").agg(F.count("*").alias("n_rows"))
