"""Tests for main-content extraction. All pages, hosts and reader comments are synthetic."""

import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow.parquet as pq
import pytest

from corretaje.llm.containers import ScoredPage, self_and_ancestors
from corretaje.llm.extraction import extract_main_text, select_content_paths
from corretaje.llm.queries import page_texts
from tests.building import values
from tests.llm.texts import with_conflicting_columns

ARTICLE_TEXT = "A long enough paragraph, which tells the story of this page in full."
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"


def extract_best_container_text(html: str) -> str:
    page = ScoredPage(html)
    return page.text_of([page.best_container()])


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        ("<p>a\n  <b>b</b>c &amp;lt; &#233;&#x41;<br>d<p>e", "a bc &lt; éA\nd\ne"),
        (
            "<P title='a>b'>kept<!-- <p>no --><SCRIPT>x='</p>'</SCRIPT><style>p{}</style> too<script>open",
            "kept too",
        ),
        (
            "<nav>menu</nav><div class=ad>Buy now</div><article></article><footer>Small print</footer>",
            "",
        ),
        (
            "<article><p><b>a<p>b</b> c</p></div></span><ul><li>d<li>e</article>",
            "a\nb c\nd\ne",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</article>",
            "Title\nBody",
        ),
        (
            f"<main><p>{ARTICLE_TEXT}<aside>{ARTICLE_TEXT}</aside><div class='inline-ad'>Buy</div><form>Mail <input></form>"
            f"<p hidden>x<p><a href=/>Linked</a> end<button>Like</button>{MENU_HTML}</main>",
            f"{ARTICLE_TEXT}\nLinked end",
        ),
        (
            f"<div class=post>Short.</div><div id=comments><article>{ARTICLE_TEXT * 9}</article></div>",
            "Short.",
        ),
        (
            f"{MENU_HTML}<article class='post comments-open'><h1>Title</h1><p>{ARTICLE_TEXT}</article>",
            f"Title\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class=ad-free><article><h1>Title</h1><p>{ARTICLE_TEXT}<p class=ad>Buy</article></div>",
            f"Title\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class=cookie-modal><h1>Privacy</h1><p>{ARTICLE_TEXT * 9}</div><article>Short.</article>",
            "Short.",
        ),
        (
            f"<form><div class='has-sidebar'><div id=content>{ARTICLE_TEXT}</div><div id=sidebar>Side</div></div></form>",
            ARTICLE_TEXT,
        ),
        (
            f"<table><tr><td>{MENU_HTML}<td class=x1><p>{ARTICLE_TEXT}<p>More.<td class=x2>Weather</table>",
            f"{ARTICLE_TEXT}\nMore.",
        ),
        (
            f"<div class=a><h2>Title</h2><div class=b><p>{ARTICLE_TEXT}</div></div><div class=c>Us</div>",
            f"Title\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class=a><section><p>{ARTICLE_TEXT * 3}</section><section>End</section></div>",
            f"{ARTICLE_TEXT * 3}\nEnd",
        ),
    ],
)
def test_extracts_best_scoring_container_from_single_page(html, expected):
    assert extract_best_container_text(html) == expected


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "part, expected",
    [
        ("<section id=side-effects><p>Nausea.</section>", ["Nausea."]),
        (
            f"<div id=related-work><h2>Prior art</h2><p>{ARTICLE_TEXT}<a href=/>[1]</a></div>",
            ["Prior art", f"{ARTICLE_TEXT}[1]"],
        ),
        (
            f"<section id=discussion><h2>Discussion</h2><p>{ARTICLE_TEXT}<p class=ad>Buy</section>",
            ["Discussion", ARTICLE_TEXT],
        ),
        (
            "<section id=ad-hoc-networks><h2>2. Ad hoc networks</h2></section>",
            ["2. Ad hoc networks"],
        ),
        (
            "<p>See <a class=related-link>the report</a> for more.",
            ["See the report for more."],
        ),
        (
            "<pre>x <span class='token comment'># one</span><div class=comment># two</div></pre>",
            ["x # one", "# two"],
        ),
        (
            "<section id=comments><h2>Comments</h2><p>I disagree.</section><div id=ad-slot>Buy</div>",
            [],
        ),
        (
            "<section id=discussion><h2>Talk</h2><div class=m>I disagree.</div><div class=m>So do I.</div></section>",
            [],
        ),
        (
            "<div id=responses><p class=comment>I disagree.</div><div id=search>Find more<form></form></div>",
            [],
        ),
        (
            "<div class=related-posts>Read <a href=/>another story</a></div><p class=copyright>Ours",
            [],
        ),
    ],
)
def test_ambiguous_class_or_id_is_removed_only_with_other_boilerplate_signals(
    container, part, expected
):
    html = f"<div id=side><p>About me</div><{container} class=k><p>{ARTICLE_TEXT}</p>{part}<p>End.</{container}>"
    assert extract_best_container_text(html).split("\n") == [
        ARTICLE_TEXT,
        *expected,
        "End.",
    ]


def test_long_deeply_nested_page_is_not_truncated():
    assert extract_best_container_text(
        "<article>" + "<div><i>word " * 30_000
    ) == "\n".join(["word"] * 30_000)


def test_host_content_path_overrides_misleading_page_scores(spark):
    def make_page(page_number: int, article: str, comments: str) -> str:
        blocks = {
            "k1": "The same notice on every page. " * 9,
            f"k2 n-{page_number}": article,
            "k3": comments,
        }
        return "".join(
            f"<div class='{css_class}'><p>{text}</p></div>"
            for css_class, text in blocks.items()
        )

    articles = (
        [f"{number} {ARTICLE_TEXT * 6}" for number in range(4)]
        + [f"Brief {number}." for number in range(8)]
        + [""]
    )
    rows = [
        (f"https://Example.org:80/{n}", make_page(n, article, "Nice."), article)
        for n, article in enumerate(articles)
    ]
    rows += [
        (
            "http://example.org/hot",
            make_page(99, "Brief.", "I disagree. " * 90),
            "Brief.",
        )
    ] * 9
    rows += [
        ("http://example.org/other", f"<article>{ARTICLE_TEXT}</article>", ARTICLE_TEXT)
    ]
    rows += [
        (None, make_page(1, ARTICLE_TEXT * 6, ""), ARTICLE_TEXT * 6),
        ("not a url", "<p>x", "x"),
        ("http://example.org", None, ""),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, html string, text string")
    )

    assert extract_best_container_text(rows[13][1]).startswith("I disagree.")
    paths_df = select_content_paths(pages_df)
    assert values(paths_df) == [("example.org", [["body", "div.k2.n-*"]])]
    extracted_df = extract_main_text(
        pages_df.withColumn("text", pages_df.url), paths_df
    )
    assert extracted_df.columns == pages_df.columns
    assert Counter(row[:3] for row in extracted_df.collect()) == Counter(rows)


def test_content_paths_match_reference_with_multiple_templates_per_host(spark):
    templates = [
        "<div class=a><p>{}</div>",
        "<div class=a></div><div class=b><p>{}</div>",
        "<div class=c><article><p>{}</article></div>",
        "<div class=rare><p>{}</div>",
    ]
    template_counts_by_host = {
        "one.test": [30, 9, 9, 2],
        "two.test": [1, 3, 2, 0],
        "three.test": [1, 0, 0, 1],
    }
    rows = [
        (
            f"http://{host}/",
            MENU_HTML + template.format(article := f"{number} {ARTICLE_TEXT}"),
            article,
        )
        for host, counts in template_counts_by_host.items()
        for template, count in zip(templates, counts)
        for number in [*range(count)] * 2
    ]
    candidates_by_host = defaultdict(set)
    for url, html, article in rows:
        path = tuple(
            element.step
            for element in reversed(
                self_and_ancestors(ScoredPage(html).best_container())
            )
        )
        candidates_by_host[url.split("/")[2]].add((path, article))
    expected = {}
    for host, candidates in candidates_by_host.items():
        path_counts = Counter(path for path, _ in candidates)
        if frequent_paths := [
            path
            for path, count in path_counts.items()
            if count >= max(2, 0.05 * len(candidates))
        ]:
            expected[host] = [
                list(path)
                for path in sorted(
                    frequent_paths, key=lambda path: (-path_counts[path], -len(path))
                )
            ]

    pages_df = spark.createDataFrame(rows, "url string, html string, story string")
    paths_df = select_content_paths(pages_df)
    assert dict(values(paths_df)) == expected
    assert [path[-1] for path in expected["one.test"]] == ["div.a", "article", "div.b"]
    assert all(
        row.text == row.story for row in extract_main_text(pages_df, paths_df).collect()
    )


def test_query_extracts_article_from_each_sample_page(spark, sample):
    expected = []
    for row in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert values(page_texts(spark, sample)) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(
            spark.createDataFrame([], "url string, html string")
        ).collect()
        == []
    )
