"""Test main text extraction on synthetic sites with known article text."""

from __future__ import annotations

import random
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from streetdues.llm.extraction import extract_main_text
from streetdues.llm.wrappers import (
    SubtreeShape,
    AlignmentNode,
    extract_main_texts,
    simple_tree_matching,
)
from tests.building import frame
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# The first layout uses semantic markup. The others require comparing pages to identify boilerplate.
HTML_TEMPLATES = {
    "declared": """<!DOCTYPE html><html><head><title>{title}</title><style>p{{margin:0}}</style></head><body>
        <header><h1>The Gazette</h1></header><nav><ul>{menu}</ul></nav><div class="cookie-notice">Cookies!</div>
        <main><article><h1>{title}</h1><div class="ad ad-{number}">{advert}</div>{body}
        <section id="comments"><article><p>{comment}</p></article></section></article></main>
        <aside>{advert}</aside><form><label>Search</label></form><script>var end = "</p>";</script>
        <footer>&copy; {advert}</footer></body></html>""",
    "anonymous": """<div class="k1">Welcome to the Gazette, which has been around for a very long time.</div>
        <div class="qa"><div class="zz"><ul>{menu}</ul></div>
        <div class="xy"><h1><a href="/{number}">{title}</a></h1>{body}
        <p>Reprinting is not allowed.</p><ul>{menu}</ul></div>
        <div class="uv"><div class="w"><b>Reader</b><p>{comment}</p></div></div></div><div class="ft">{advert}</div>""",
    "bare": """<div><h1>The Gazette</h1></div><div><ul>{menu}</ul></div><div><h1>{title}</h1>{divs}</div>
        <div><h3>Have your say</h3><div><p>{comment}</p></div><div><p>{comment} {advert}</p></div></div>""",
    "chatty": """<div class="a"><div class="b"><header><h1>{title}</h1></header>{body}</div>
        <div class="c"><p>{comment}<p>{comment} {comment}<p>{advert} {comment} {comment}</div></div>""",
    "split": """<header><h1>The Gazette</h1></header><div class="with-sidebar"><div class="t"><h1>{title}</h1></div>
        <div class="x">{body}</div><div class="y"><p>{comment}</div><div class="sidebar">{advert}</div></div>""",
    "table": """<table><tr><td colspan=2>The Gazette<tr><td class=l><ul>{menu}</ul>
        <td class=r><h2>{title}</h2>{body}<tr><td class=b>{advert}</table>""",
}


def make_site(layout: str, n_pages: int) -> list[tuple[str, str]]:
    """Return (HTML, article text) pairs. Every fourth page has a comment longer than its article."""

    def make_page(page_id: int) -> tuple[str, str]:
        title, *paragraphs = (
            generate_text(100 * page_id + n, 30 if n else 5)
            for n in range(2 + page_id % 4)
        )
        html = HTML_TEMPLATES[layout].format(
            number=page_id,
            title=title,
            body="".join(
                f"<p>{text.replace(' ', ' \n <i></i>', 1)}" for text in paragraphs
            ),
            divs="".join(f"<div>{text}</div>" for text in paragraphs),
            menu="".join(
                f'<li><a href="/{n}">{generate_text(page_id + n, 3)}</a>'
                for n in range(5)
            ),
            advert=generate_text(-page_id, 8),
            comment=generate_text(page_id + 7, 12 if page_id % 4 else 60),
        )
        return html, "\n".join([title, *paragraphs])

    return list(map(make_page, range(n_pages)))


@pytest.mark.parametrize(
    ("layout", "n_pages"),
    [*((layout, 12) for layout in HTML_TEMPLATES), ("declared", 1)],
)
def test_extracts_article_from_each_layout(layout, n_pages):
    pages, articles = zip(*make_site(layout, n_pages))
    assert extract_main_texts(list(pages)) == list(articles)


def test_article_on_duplicate_pages_is_not_treated_as_boilerplate():
    pages, articles = zip(
        *make_site("anonymous", 8), *make_site("anonymous", 2)[1:] * 90
    )
    assert extract_main_texts(list(pages)) == list(articles)


def test_near_duplicate_pages_retain_shared_text():
    html, article = make_site("declared", 4)[3]
    suffix = article[-20:]
    pages, articles = (
        [text.replace(suffix, f"{suffix} {n}") for n in range(30)]
        for text in (html, article)
    )
    assert extract_main_texts(pages) == articles


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; &#x41;&#66; caf&eacute;</p>", "a &lt; AB café"),
        ("<P>un<B>broken</B> word<BR>next<p>1 < 2", "unbroken word\nnext\n1 < 2"),
        ('<p title="a > b">text<!-- <p>hidden --></p><p hidden>gone</p>', "text"),
        ("<p>kept</p><script>never closed <p>lost", "kept"),
        ("</div></p>bare text", "bare text"),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert extract_main_texts([html]) == [text]


FRAGMENTS = '<p> </p> <div> </div> <article> <h1> <li> <td> <a\thref> <!-- <script> < > & " = x y'.split(
    " "
)


@given(st.lists(st.lists(st.sampled_from([*FRAGMENTS, " "])).map("".join), max_size=7))
def test_malformed_html_yields_whitespace_normalized_text(pages):
    texts = extract_main_texts(pages)
    assert len(texts) == len(pages)
    assert all(
        line.split(" ") == line.split() for text in texts for line in text.splitlines()
    )


def test_tree_matching_agrees_with_recursive_reference():
    rng = random.Random(1)

    def generate_tree(depth: int) -> tuple:
        return rng.choice("aab"), tuple(
            generate_tree(depth - 1) for _ in range(rng.randint(0, 2 * depth))
        )

    def build_tree(node_cls: type, node: tuple):
        return node_cls(node[0], [build_tree(node_cls, child) for child in node[1]])

    @cache
    def match_forests(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        pair_score = left[0][0] == right[0][0] and 1 + match_forests(
            left[0][1], right[0][1]
        )
        return max(
            pair_score + match_forests(left[1:], right[1:]),
            match_forests(left[1:], right),
            match_forests(left, right[1:]),
        )

    for left, right in ((generate_tree(3), generate_tree(3)) for _ in range(100)):
        assert simple_tree_matching(
            build_tree(SubtreeShape, left), build_tree(AlignmentNode, right)
        )[0] == match_forests((left,), (right,))


def test_extracts_every_row_and_spreads_skewed_host_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    long_text = generate_text(1, 100_000)
    cases = [
        *(
            (n, f"https://Big.example/{n}", *page)
            for n, page in enumerate(make_site("anonymous", 400))
        ),
        *(
            (7, "http://user@small.example:80/", *page)
            for page in make_site("table", 9) * 2
        ),
        *(
            (None, None, None, ""),
            (None, "no address", "", ""),
            (8, None, f"<p>{long_text}", long_text),
        ),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            frame(spark, PAGES_SCHEMA, [case[:3] for case in cases])
        )
    )
    rows = collect_rows(extracted_df.withColumn("task", spark_partition_id()))
    assert_rows([row[:3] for row in rows], [(*case[:2], case[3]) for case in cases])
    assert (
        len({partition_id for _, url, _, partition_id in rows if "Big" in str(url)}) > 2
    )
    assert extract_main_text(frame(spark, PAGES_SCHEMA, [])).isEmpty()


def extract_single_host_texts(spark, pages: list[str], **options: int) -> list[str]:
    input_df = frame(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://one.example/{n}", html) for n, html in enumerate(pages)],
    )
    return [
        text
        for _, text in sorted(
            collect_rows(extract_main_text(input_df, **options), "page_id", "text")
        )
    ]


@pytest.mark.parametrize("cohort_pages", [3, 32, 1_000])
def test_boilerplate_is_counted_per_host_regardless_of_cohort_size(spark, cohort_pages):
    notice = "<p>Reprinting is not allowed.</p>"
    shared_text = "The council meets again in spring."
    pages, articles = [], []
    for n, (html, article) in enumerate(make_site("anonymous", 400)):
        has_shared_text = n % 10 < 7
        has_notice = n % 20 >= 3
        pages.append(
            html.replace(
                notice, f"<p>{shared_text}</p>" * has_shared_text + notice * has_notice
            )
        )
        articles.append(article + f"\n{shared_text}" * has_shared_text)
    assert (
        extract_single_host_texts(spark, pages, cohort_pages=cohort_pages) == articles
    )


def test_large_script_does_not_affect_extracted_text(spark):
    pages, articles = zip(*make_site("anonymous", 12))
    padded_pages = [
        f"{html}<script>{'x' * ((4 if n < 2 else 1) << 20)}</script>"
        for n, html in enumerate(pages)
    ]
    assert extract_single_host_texts(spark, padded_pages) == list(articles)


def test_distributed_extraction_matches_in_memory_extraction(spark):
    rng = random.Random(1)
    tags = [
        "<p>",
        "<div>",
        "</div>",
        "<div class=a>",
        "<article>",
        "<h1>",
        "<li>",
        "<a href>",
        "x",
        "yy",
        "z z",
    ]
    sites = [
        ["".join(rng.choices(tags, k=8)) + "<p>end" * (n % 2) for _ in range(n % 12)]
        for n in range(60)
    ]
    sites += [
        [html for html, _ in make_site(layout, n_pages)]
        for layout in HTML_TEMPLATES
        for n_pages in (2, 70)
    ]
    rows = [
        (n, f"//{host}.example", html)
        for host, pages in enumerate(sites)
        for n, html in enumerate(pages)
    ]
    texts = [text for pages in sites for text in extract_main_texts(pages)]
    assert_rows(
        extract_main_text(frame(spark, PAGES_SCHEMA, rows)),
        [(*row[:2], text) for row, text in zip(rows, texts)],
    )
