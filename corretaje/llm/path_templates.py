"""Build a tree of path templates per host from all its URLs, and score the templates using the few labelled ones.

1. Variable segments become wildcards: `{n}` for digits, `{id}` for a long hexadecimal id, and `{any}` for a segment
   that is rare among the host's paths at that depth. The normalised path is its *shape*.
2. At each node, branches whose labels do not differ significantly from their siblings' merge into `*`, along with
   their subtrees. Branches that are similarly worse, or similarly better, merge into `{first..last}`. The rest are kept.
3. A shape's root-to-leaf path through the tree is its template, whose *purity* is its smoothed bad-label rate.

Merging at one depth changes the sibling groups below it, so step 2 is repeated until convergence. Each iteration
processes all depths at once, and few are needed regardless of path depth. Every step is an aggregation or a join to
one, so the paths of a large host are never gathered in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize_step, materialized

MERGED_SEGMENT = "*"
VARIABLE_SEGMENT = "{any}"

_HEX_ID_PATTERN = "(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-)?[0-9A-Fa-f]{12,}+(?![0-9A-Za-z])"


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for building and rejecting path templates.

    A segment gets its own branch if it occurs in at least `min_support` distinct paths. It differs from its siblings
    if the G statistic of their labels exceeds `critical_value`; the default corresponds to a 1% significance level.
    Each rate is smoothed with `prior_labels` pseudo-counts at the overall bad-label rate, capped at 0.5. A template is
    rejected if its purity is at least `min_purity`, which therefore requires several bad labels of its own.
    """

    min_support: int = 5
    critical_value: float = 6.63
    prior_labels: float = 4.0
    min_purity: float = 0.8

    def __post_init__(self):
        if not (0.5 < self.min_purity <= 1 and self.prior_labels > 0):
            raise ValueError("Need 0.5 < min_purity <= 1 and prior_labels > 0")


def lexical_shape(path: Column) -> Column:
    """Replace numbers and hexadecimal ids with wildcards. Literal wildcard characters are percent-encoded first."""
    escaped = F.replace(
        F.replace(path, F.lit("{"), F.lit("%7B")), F.lit(MERGED_SEGMENT), F.lit("%2A")
    )
    return F.regexp_replace(
        F.regexp_replace(escaped, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_shapes(urls: DataFrame) -> DataFrame:
    """Count the distinct `paths`, the `labelled` paths and the `bad` paths per host and lexical shape."""
    paths = urls.groupBy("host", "path").agg(
        F.avg(F.col("is_bad").cast("int")).alias("bad")
    )
    return paths.groupBy("host", lexical_shape(F.col("path")).alias("shape")).agg(
        F.count("*").alias("paths"),
        F.count("bad").alias("labelled"),
        F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"),
    )


def _explode_segments(shapes: DataFrame, rule: TemplateConfig) -> DataFrame:
    """Explode each shape into one row per segment and generalise rare segments. All branches start out merged."""
    exploded = F.posexplode(F.split("shape", "/", -1)).alias("depth", "segment")
    segments = shapes.select(
        "key", F.xxhash64("host").alias("tree"), "paths", "labelled", "bad", exploded
    )
    segments = segments.where(F.col("depth") > 0)
    segment_keys = ["tree", "depth", "segment"]
    frequent = (
        segments.groupBy(segment_keys)
        .agg(F.sum("paths").alias("support"))
        .where(F.col("support") >= rule.min_support)
    )
    segment = F.when(
        F.isnotnull("support") | (F.col("segment") == ""), F.col("segment")
    ).otherwise(VARIABLE_SEGMENT)
    generalised = attach(segments, frequent, segment_keys).withColumns(
        {"segment": segment, "branch": F.lit(MERGED_SEGMENT)}
    )
    return generalised.drop("paths", "support")


def _log_likelihood(bad: Column, labelled: Column) -> Column:
    """Return the Bernoulli log-likelihood of the labels at their observed bad-label rate."""
    return sum(
        F.when(count > 0, count * F.log(count / labelled)).otherwise(0)
        for count in (bad, labelled - bad)
    )


def _g_statistic(other_bad: Column, other_labelled: Column) -> Column:
    """Return the G statistic comparing separate bad-label rates for a branch and another group with a pooled rate."""
    bad, labelled = F.col("bad"), F.col("labelled")
    unpooled = _log_likelihood(bad, labelled) + _log_likelihood(
        other_bad, other_labelled
    )
    return 2 * (unpooled - _log_likelihood(bad + other_bad, labelled + other_labelled))


def _add_sibling_counts(branches: DataFrame, group_keys: list[str]) -> DataFrame:
    """Add `rest_bad` and `rest_labelled`: the label counts of all other branches in the group."""
    totals = branches.groupBy(group_keys).agg(
        *(F.sum(name).alias(f"rest_{name}") for name in ("bad", "labelled"))
    )
    sibling_counts = {
        f"rest_{name}": F.col(f"rest_{name}") - F.col(name)
        for name in ("bad", "labelled")
    }
    return attach(branches, totals, group_keys, "inner").withColumns(sibling_counts)


def _distinct_branches(
    segments: DataFrame, rule: TemplateConfig, prior: float
) -> DataFrame:
    """Return (node, segment, name) for the branches whose labels differ significantly from their siblings'."""
    branches = (
        segments.where(F.col("labelled") > 0)
        .groupBy("node", "segment")
        .agg(*_sum_columns("bad", "labelled"))
    )
    # The prior lets a bad branch be detected even if its siblings are unlabelled, so they do not inherit its labels.
    sibling_counts = (
        F.col("rest_bad") + rule.prior_labels * prior,
        F.col("rest_labelled") + rule.prior_labels,
    )
    is_worse = F.col("bad") * sibling_counts[1] > sibling_counts[0] * F.col("labelled")
    outliers = materialize_step(
        _add_sibling_counts(branches, ["node"])
        .where(_g_statistic(*sibling_counts) > rule.critical_value)
        .select(*branches.columns, is_worse.alias("is_worse"))
    )
    differs_from_pool = (
        _g_statistic(F.col("rest_bad"), F.col("rest_labelled")) > rule.critical_value
    )
    pooled = _add_sibling_counts(outliers, ["node", "is_worse"]).withColumn(
        "pool", F.when(differs_from_pool, F.col("segment"))
    )
    first = F.min("segment")
    last = F.max("segment")
    pool_keys = ["node", "is_worse", "pool"]
    name = F.when(first == last, first).otherwise(
        F.format_string("{%s..%s}", first, last)
    )
    names = pooled.groupBy(pool_keys).agg(name.alias("name"))
    return attach(pooled, names, pool_keys, nulls_equal=True).select(
        "node", "segment", "name"
    )


def _merged(segments: DataFrame, rule: TemplateConfig, prior: float) -> DataFrame:
    """Assign each segment its final `branch`. Depth k is stable after at most k iterations, so the loop terminates."""
    ancestor_window = (
        Window.partitionBy("key")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    node = F.xxhash64(
        "tree", F.bit_xor(F.xxhash64("depth", "branch")).over(ancestor_window)
    )
    while True:
        with_nodes = materialize_step(segments.withColumn("node", node))
        with_names = attach(
            with_nodes, _distinct_branches(with_nodes, rule, prior), ["node", "segment"]
        )
        branch = F.coalesce("name", F.lit(MERGED_SEGMENT))
        updates = {"has_moved": branch != F.col("branch"), "branch": branch}
        segments = materialize_step(
            with_names.withColumns(updates).drop("node", "name")
        )
        if segments.where("has_moved").isEmpty():
            return segments


@materialized
def path_templates(
    urls: DataFrame, rule: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Derive the template of each host and lexical shape from URLs (host, path, is_bad), most of them unlabelled.

    Returns `host`, `shape` and `template`, with the template's counts of distinct `paths` and `labelled` paths, its
    `purity` and a `rejected` flag. Duplicate URLs count once, using their mean label. Hosts and paths must not be null.
    """
    shapes = materialize_step(_aggregate_shapes(urls)).withColumn(
        "key", F.xxhash64("host", "shape")
    )
    prior = min(
        shapes.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0, 0.5
    )
    branches = F.sort_array(F.collect_list(F.struct("depth", "branch")))["branch"]
    tree_paths = (
        _merged(_explode_segments(shapes, rule), rule, prior)
        .groupBy("key")
        .agg(F.array_join(branches, "/").alias("way"))
    )
    template = F.coalesce(F.concat(F.lit("/"), "way"), F.lit(""))
    templated = materialize_step(
        shapes.join(tree_paths, "key", "left")
        .withColumn("template", template)
        .drop("key", "way")
    )

    purity = (F.col("bad") + rule.prior_labels * prior) / (
        F.col("labelled") + rule.prior_labels
    )
    totals = templated.groupBy("host", "template").agg(
        *_sum_columns("paths", "labelled", "bad")
    )
    scored = totals.withColumns(
        {"purity": purity, "rejected": purity >= rule.min_purity}
    ).drop("bad")
    return attach(
        templated.select("host", "shape", "template"), scored, ["host", "template"]
    )
