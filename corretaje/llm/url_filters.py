"""Allow or block pages by URL, using explicit rules first and falling back to the labels of similar paths.

This module and `path_templates` use only built-in Spark functions and run entirely in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions.text import ascii_lower
from corretaje.llm.path_templates import TemplateConfig, lexical_shape, path_templates
from corretaje.llm.tasks import nest_row, unnest_row
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize_step

ALLOW = "allow"
BLOCK = "block"

_INVALID_VERDICT_MESSAGE = f"A verdict is {ALLOW} or {BLOCK}"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with `path` on `host` and its subdomains. `host` must be lowercase."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(_INVALID_VERDICT_MESSAGE)

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _parse_host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule."""
    ranked = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([str(rule), rule.verdict])
        )
        for rule in ranked
    ]
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one `verdict` per `domain` and `prefix`. Block takes precedence when rules conflict."""
    is_valid = F.col("verdict").isin(ALLOW, BLOCK)
    is_block = F.when(is_valid, F.col("verdict") == BLOCK).otherwise(
        F.raise_error(_INVALID_VERDICT_MESSAGE)
    )
    group_keys = ascii_lower("host").alias("domain"), F.coalesce(
        "path", F.lit(UrlRule.path)
    ).alias("prefix")
    verdict = F.when(F.bool_or(is_block), BLOCK).otherwise(ALLOW)
    return (
        rules.dropna(subset=["host", "verdict"])
        .groupBy(*group_keys)
        .agg(verdict.alias("verdict"))
    )


def _host_depth(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _match_hosts_to_domains(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each `host` with every matching rule `domain` and the `lengths` of that domain's path prefixes."""
    max_depth = rules.agg(F.max(_host_depth("domain"))).first()[0] or 1
    depths = F.explode(
        F.sequence(F.lit(1), F.least(_host_depth("host"), F.lit(max_depth)))
    )
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    domains = (
        urls.select("host")
        .distinct()
        .withColumn("depth", depths)
        .select("host", domain.alias("domain"))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    return attach(domains, prefix_lengths, ["domain"], "inner")


def _join_best_matching_rules(urls: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join-based `_best_matching_rule`: return (host, path, rule) for each distinct URL that matches a rule.

    Each URL is equi-joined on its own prefixes, so it is never compared with non-matching rules, however many rules
    its host has.
    """
    rules = materialize_step(_deduplicate_rules(rules_df))
    candidates = attach(urls, _match_hosts_to_domains(urls, rules), ["host"], "inner")
    lengths = F.explode(F.filter("lengths", lambda length: length <= F.length("path")))
    prefixes = candidates.withColumn("length", lengths).withColumn(
        "prefix", F.left("path", "length")
    )
    rule_name = F.concat("domain", "prefix")
    rank = F.struct(
        -F.length(rule_name),
        F.col("verdict") != BLOCK,
        F.array(rule_name, "verdict").alias("rule"),
    )
    matches = attach(prefixes, rules, ["domain", "prefix"], "inner")
    return matches.groupBy("host", "path").agg(F.min(rank)["rule"].alias("rule"))


def classify_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    template_config: TemplateConfig = TemplateConfig(),
) -> DataFrame:
    """Classify each page's `url` using `rules` and `labelled` URLs (url, is_bad). Adds or replaces these columns:

    - `host`: the text after the first `://` up to `/`, `?` or `#`, with A-Z lowercased;
    - `path`: the text after the host up to `?` or `#`;
    - `rule`: the longest matching rule, with ties going to block rules; null if none matches;
    - `verdict`: `allow` or `block`, from that rule if there is one, otherwise from the labels of the path's template;
    - `template` and `purity`: the path's template and its smoothed fraction of bad labels.

    A URL that is null, empty or missing `://` has an empty host and path. Paths may have any length and depth. Null
    labels are ignored, and templates without labels are allowed. All rows, including duplicates, are preserved with
    their other columns, and empty input gives an empty result.

    Pass large rule sets, such as a blocklist of millions of domains, as a DataFrame (verdict, host, path). In that
    case a null path defaults to `/`, rows with a null verdict or host are ignored, and an unknown verdict fails the job.
    """
    url_parts = _parse_host_and_path()
    urls = pages.select("url").unionByName(
        labelled.select("url", "is_bad"), allowMissingColumns=True
    )
    templates = path_templates(urls.withColumns(url_parts), template_config).drop(
        "paths", "labelled"
    )
    parsed = nest_row(pages, **url_parts).withColumn(
        "shape", lexical_shape(F.col("path"))
    )
    joined = attach(parsed, templates, ["host", "shape"])
    if isinstance(rules, DataFrame):
        joined = attach(
            joined,
            _join_best_matching_rules(parsed.select(*url_parts), rules),
            list(url_parts),
        )
    else:
        joined = joined.withColumn("rule", _best_matching_rule(rules))
    return unnest_row(
        joined,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule")[0],
        verdict=F.coalesce(
            F.col("rule")[1], F.when(F.col("rejected"), BLOCK), F.lit(ALLOW)
        ),
        template=F.col("template"),
        purity=F.col("purity"),
    )
