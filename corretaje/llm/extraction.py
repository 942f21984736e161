"""Main-text extraction from web pages, using per-host voting on the DOM path of the content.

Scoring a page in isolation fails when its article is short or its comments are long. Pages on the same host share
templates, so each page votes for the path of its best container, and text is then extracted at the top-voted paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from corretaje.llm.arrays import to_strings
from corretaje.llm.containers import ScoredPage, self_and_ancestors
from corretaje.llm.tasks import Columns, nest_row, apply_text_udf, unnest_row
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize_step

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def _extract_host() -> Column:
    """Return the lowercase host of `url`, or an empty string if it has none."""
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))


def _emit_path_votes(pages: pa.Array) -> Columns:
    paths, digests = [], []
    for page in map(ScoredPage, to_strings(pages)):
        container = page.best_container()
        text = page.text_of([container])
        paths.append(
            [element.step for element in reversed(self_and_ancestors(container))]
        )
        digests.append(xxh3_64_intdigest(text.encode()) >> 1 if text else None)
    return paths, digests


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.05
) -> DataFrame:
    """Return the main-text `paths` for each `host` in `pages` (url, html), in descending order of votes.

    Votes are deduplicated by text, so neither duplicate pages nor a long notice on every page can dominate. A path
    needs at least `min_votes` votes and `min_share` of its host's total, which bounds the number of paths per host.
    Ties go to the deeper path.
    """
    vote = apply_text_udf(_emit_path_votes, "path array<string>, digest long", "html")
    votes = pages.select(_extract_host().alias("host"), vote.alias("ballot")).select(
        "host", "ballot.*"
    )
    vote_counts = (
        votes.where(F.col("host") != "")
        .groupBy("host", "path")
        .agg(F.count_distinct("digest").alias("votes"))
    )
    vote_counts = materialize_step(vote_counts)
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    required_votes = F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
    selected_paths = attach(
        vote_counts,
        host_totals,
        ["host"],
        "inner",
        where=F.col("votes") >= required_votes,
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("votes", F.size("path"), "path")), asc=False
    )
    return materialize_step(
        selected_paths.groupBy("host").agg(ranked["path"].alias("paths"))
    )


def _extract_batch_texts(pages: pa.Array, host_paths: pa.Array) -> pa.Array:
    texts = []
    for page, paths in zip(map(ScoredPage, to_strings(pages)), host_paths.to_pylist()):
        candidates = list(filter(None, map(page.containers_at, paths or []))) or [
            [page.best_container()]
        ]
        texts.append(next(filter(None, map(page.text_of, candidates)), ""))
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add or replace `text` with the article extracted from the full `html` of each page (url, html).

    Menus, headers, footers, sidebars, notices, ads, forms, embedded code and comments are removed. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines.

    `paths` is the output of `select_content_paths` and is computed from `pages` by default. Text is extracted from the
    first host path that has text on the page. A page that matches no host path, such as one with a null url, falls
    back to its own best container. Null or empty html yields empty text. All rows, including duplicates, and all other
    columns are preserved. Empty input yields an empty result.
    """
    pages_with_paths = attach(
        nest_row(pages, host=_extract_host()),
        select_content_paths(pages) if paths is None else paths,
        ["host"],
    )
    return unnest_row(
        pages_with_paths,
        text=apply_text_udf(_extract_batch_texts, "string", "row.html", "paths"),
    )
