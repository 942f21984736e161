"""Tests for URL filtering. All hosts, paths and labels are synthetic."""

import re
from collections import Counter, defaultdict
from dataclasses import astuple
from math import log
from random import Random
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from corretaje.llm.path_templates import TemplateConfig
from corretaje.llm.queries import URL_RULES, label_urls, page_verdicts
from corretaje.llm.url_filters import UrlRule, classify_urls
from tests.building import values
from tests.llm.texts import CONFLICTING_COLUMNS, with_conflicting_columns

RULE = TemplateConfig()


def collect_url_verdicts(spark, labels: dict[str, bool | None], rules=()) -> dict:
    urls_df = spark.createDataFrame(
        list(labels.items()), "url string, is_bad boolean"
    ).coalesce(3)
    return {
        row.url: row
        for row in classify_urls(
            urls_df.select("url"), urls_df.dropna(), rules
        ).collect()
    }


def make_rules_df(spark, rules: list[UrlRule], *extra_rows: tuple):
    return spark.createDataFrame(
        [*map(astuple, rules), *extra_rows], "verdict string, host string, path string"
    ).coalesce(2)


def differ_significantly(first: list[float], second: list[float]) -> bool:
    """Return whether two rows of (bad, good) counts differ significantly under the standard G-test."""
    rows, total = [first, second], sum(first + second)
    cells = [
        (row[i], sum(row) * (first[i] + second[i]) / total)
        for row in rows
        for i in (0, 1)
    ]
    return (
        2
        * sum(
            observed * log(observed / expected)
            for observed, expected in cells
            if observed
        )
        > RULE.critical_value
    )


def count_labels(paths: list[tuple]) -> list[int]:
    return [sum(label is target for _, _, label in paths) for target in (True, False)]


def build_template_tree(
    paths: list[tuple], prefix: list[str], prior: float
) -> dict[str, str]:
    """Map each (url, segments, label) under `prefix` to its template, as a top-down recursive reference implementation."""
    templates = {
        url: "/".join(["", *prefix])
        for url, segments, _ in paths
        if len(segments) == len(prefix)
    }
    children = defaultdict(list)
    by_direction = defaultdict(list)
    merged = defaultdict(list)
    for path in paths:
        if path[0] not in templates:
            children[path[1][len(prefix)]].append(path)

    def count_sibling_labels(segment: str, siblings) -> list[int]:
        return count_labels(
            [
                path
                for sibling in siblings
                if sibling != segment
                for path in children[sibling]
            ]
        )

    for segment, child_paths in children.items():
        (bad, good), (sibling_bad, sibling_good) = count_labels(
            child_paths
        ), count_sibling_labels(segment, children)
        baseline = [
            sibling_bad + RULE.prior_labels * prior,
            sibling_good + RULE.prior_labels * (1 - prior),
        ]
        by_direction[
            (
                bad * baseline[1] > good * baseline[0]
                if differ_significantly([bad, good], baseline)
                else None
            )
        ].append(segment)
    for direction, segments in by_direction.items():
        pool = sorted(
            segment
            for segment in segments
            if not differ_significantly(
                count_labels(children[segment]), count_sibling_labels(segment, segments)
            )
        )
        for segment in segments:
            name = (
                f"{{{pool[0]}..{pool[-1]}}}"
                if segment in pool and len(pool) > 1
                else segment
            )
            merged["*" if direction is None else name] += children[segment]
    for name, child_paths in merged.items():
        templates |= build_template_tree(child_paths, [*prefix, name], prior)
    return templates


def random_site_urls(rng: Random, size: int) -> dict[str, float]:
    """Generate URLs across three hosts, each mapped to its probability of being labelled bad."""
    probabilities = {}
    for i in range(size):
        host = rng.choice("aabc")
        name = "".join(rng.choices(ascii_lowercase, k=7))
        user = rng.choice(ascii_lowercase) * 3
        tag = rng.choice(["dice", "odds", "pills", "slots"])
        path, probability = rng.choice(
            [
                (f"/news/{i}.html", 0.03),
                (f"/news/{name}/", 0.03),
                (f"/{name}", 0.03),
                (f"/forum/{i}/{name}", 0.45),
                (f"/{tag}/{i}", 0.97 if host == "a" else 0.03),
                (f"/user/{user}/posts/{i}", 0.03),
                (f"/user/{user}/offers/{i}", 0.97 if host != "c" else 0.03),
            ]
        )
        probabilities[f"http://{host}.test{path}"] = probability
    return probabilities


def test_templates_match_recursive_reference_and_classify_unlabelled_urls(spark):
    rng = Random(1)
    probabilities = random_site_urls(rng, 6000)
    labels = {
        url: rng.random() < probability if rng.random() < 0.3 else None
        for url, probability in probabilities.items()
    }
    results = collect_url_verdicts(spark, labels)

    url_parts = {url: re.sub("[0-9]+", "{n}", url).split("/")[2:] for url in labels}
    support = Counter(
        (host, *indexed_segment)
        for host, *segments in url_parts.values()
        for indexed_segment in enumerate(segments)
    )
    paths_by_host = defaultdict(list)
    for url, (host, *segments) in url_parts.items():
        is_rare = [
            segment and support[host, depth, segment] < RULE.min_support
            for depth, segment in enumerate(segments)
        ]
        generalized = [
            "{any}" if rare else segment for rare, segment in zip(is_rare, segments)
        ]
        paths_by_host[host].append((url, generalized, labels[url]))
    bad, good = count_labels(sum(paths_by_host.values(), []))
    prior = bad / (bad + good)
    for paths in paths_by_host.values():
        templates = build_template_tree(paths, [], prior)
        assert {url: results[url].template for url in templates} == templates
        for template in set(templates.values()):
            members = [path for path in paths if templates[path[0]] == template]
            purity = (count_labels(members)[0] + RULE.prior_labels * prior) / (
                sum(count_labels(members)) + RULE.prior_labels
            )
            assert results[members[0][0]].purity == pytest.approx(purity)

    held_out_correct = [
        (results[url].verdict == "block") == (probabilities[url] > 0.9)
        for url in labels
        if labels[url] is None
    ]
    assert sum(held_out_correct) > 0.98 * len(held_out_correct)


def test_sparsely_labelled_bad_branches_are_pooled_and_blocked(spark):
    good = {f"http://a.test/news/{n}": False for n in range(200)}
    bad = {f"http://a.test/{tag * 3}/{n}": True for tag in "pqrstu" for n in range(5)}
    unpooled = {
        f"http://b.test/{tag}/{n}": tag == "ppp"
        for tag in ("news", "ppp")
        for n in range(5)
    }
    results = collect_url_verdicts(spark, good | bad | unpooled)
    assert {(results[url].template, results[url].verdict) for url in bad} == {
        ("/{ppp..uuu}/{n}", "block")
    }
    assert {results[url].verdict for url in good | unpooled} == {"allow"}


def test_rule_overrides_labels_and_bad_branch_does_not_affect_unlabelled_branches(
    spark,
):
    labels = {f"http://a.test/bets/{n:032x}": True for n in range(40)}
    unlabelled = {
        "http://A.test/bets/123e4567-e89b-12d3-a456-426614174000?x=/": "block",
        "http://a.test/bets/ffffffffffffffff": "allow",
        "http://b.test/bets/eeeeeeeeeeeeeeee": "allow",
        "http://a.test/docs/1": "allow",
    }
    results = collect_url_verdicts(
        spark, labels | dict.fromkeys(unlabelled), [UrlRule("allow", "test", "/bets/f")]
    )
    assert {url: results[url].verdict for url in unlabelled} == unlabelled


@pytest.mark.parametrize("as_table", [False, True])
def test_edge_case_urls_and_rule_tie_breaking(spark, as_table):
    deep_path = "/a" * 20_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/es/1", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("http://example.com?a=/en/", "example.com", "", None, "allow"),
        (
            "x://É.Example.COM/en/É#/?",
            "É.example.com",
            "/en/É",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net:80/es/", "net:80", "/es/", None, "allow"),
        ("?://net/es/a\nb://c.com/", "net", "/es/a\nb://c.com/", "net/es/", "block"),
        *[("http://a.org/bc", "a.org", "/bc", "org/bc", "block")] * 2,
        (f"http://deep.test{deep_path}", "deep.test", deep_path, None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    )
    labelled_df = spark.createDataFrame(
        [(None, True), ("http://deep.test/", None)], "url string, is_bad boolean"
    )
    rules = [*URL_RULES, UrlRule("allow", "a.org"), UrlRule("block", "org", "/bc")]
    if as_table:
        rules = make_rules_df(
            spark,
            rules,
            ("allow", "COM", None),
            (None, "test", "/"),
            ("block", None, ""),
        )
    rows = classify_urls(pages_df, labelled_df, rules).collect()
    assert Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ) == Counter(expected)
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "host"
    )


def test_rules_table_matches_brute_force_reference(spark):
    rng = Random(2)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", ""], k=rng.randint(1, max_length - 1))
        )
        return host, "/" + "".join(
            rng.choices("xé😀/", k=rng.randint(max_length - 3, max_length))
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *random_host_and_path(5))
        for _ in range(1500)
    ]
    results = collect_url_verdicts(
        spark,
        {"http://" + "".join(random_host_and_path(6)): None for _ in range(500)},
        make_rules_df(spark, rules),
    )
    for row in results.values():
        host_rules = [
            rule for rule in rules if f".{row.host}".endswith(f".{rule.host}")
        ]
        matches = [rule for rule in host_rules if row.path.startswith(rule.path)]
        best = min(
            matches,
            key=lambda rule: (-len(str(rule)), rule.verdict == "allow", str(rule)),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            (str(best), best.verdict) if best else (None, "allow")
        )
    assert len({(row.rule is None, row.verdict) for row in results.values()}) == 3


def test_rules_table_may_be_empty_but_rejects_unknown_verdict(spark):
    assert (
        collect_url_verdicts(spark, {"http://a.test/": None}, make_rules_df(spark, []))[
            "http://a.test/"
        ].rule
        is None
    )
    with pytest.raises(Exception, match="allow or block"):
        collect_url_verdicts(spark, {}, make_rules_df(spark, [], ("deny", "test", "/")))


def test_pages_inherit_document_label(spark):
    urls = [
        "a://h/en/1.html",
        "a://h/2/?p=/4",
        "a://h/3#top",
        "a://h/4/x",
        "a://4",
        "a://h/" + "9" * 30,
        None,
    ]
    labels = [(1, 1, 0), (2, 1, 0), (2, 1, 1), (3, 0, None), (4, 0, 1), (None, 0, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    result = label_urls(spark.createDataFrame(list(zip(urls)), "url string"), labels)
    assert dict(values(result)) == dict(zip(urls, [False, True, True]))


def test_page_verdicts_applies_rules_without_python_workers(spark, sample, monkeypatch):
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: written_dfs.append(df) or original_init(writer, df),
    )
    result = page_verdicts(spark, sample)
    for df in [*written_dfs, result]:
        assert not re.search(
            "Python|Arrow|Pandas|RDD", df._jdf.queryExecution().sparkPlan().toString()
        )

    urls = {
        row["page_id"]: row["url"]
        for row in pq.read_table(f"{sample}/pages.parquet").to_pylist()
    }
    for row in result.collect():
        host, slash, path = re.split("[?#]", urls.pop(row.page_id).partition("://")[2])[
            0
        ].partition("/")
        assert (row.host, row.path) == (host.lower(), slash + path)
        host_rules = [
            rule for rule in URL_RULES if f".{row.host}".endswith(f".{rule.host}")
        ]
        matches = [
            (len(str(rule)), str(rule), rule.verdict)
            for rule in host_rules
            if row.path.startswith(rule.path)
        ]
        assert (row.rule, row.verdict) == max(
            matches, default=(0, None, "block" if row.purity >= 0.8 else "allow")
        )[1:]
    assert not urls


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, {}) == {}
