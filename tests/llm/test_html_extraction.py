"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

import random
import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapflow.llm import queries
from lapflow.llm.articles import ArticleExtractor
from lapflow.llm.html_extraction import extract_main_text, infer_wrappers
from lapflow.llm.markup import parse_page
from lapflow.llm.wrappers import Node
from tests.llm.building import sort_rows, random_text, read, collect_sorted_rows, table

TEMPLATES = {
    "semantic": """<header><h1>Daily</h1></header><nav>{menu}</nav><div id="cookie-bar">{noise}</div><main><article>
        <h1>{title}</h1>{body}<div class="ad-slot">{noise}</div><form>Sign up<input></form></article>
        <section id="comments">{replies}</section></main><aside><p>{noise}</p></aside><footer>{noise}</footer>""",
    "classes": """<div class="a1">{menu}</div>{banner}<div class="w"><div class="c post-{n}"><h1>{title}</h1>
        <div class="t">{body}<div class="s">Tell a friend</div></div></div><div class="r">{replies}</div>
        <div class="x"><p>{noise}</p></div></div><div class="z">{legal}</div>""",
    "unnamed": """{banner}<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{replies}</div>
        <div><p>{legal}</p></div>""",
    "tables": """<table><tr><td colspan=2>{legal}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}</table>""",
    "wrapped": """<form id="page"><div class="layout has-sidebar"><div class="story"><h1>{title}</h1>{body}</div>
        <div class="sidebar"><p>{noise}</p></div></div></form>""",
}


def make_page(template: str, seed: int) -> tuple[str, str]:
    """Generate a page from the named template and return its HTML and expected article text."""
    rng = random.Random(seed)
    title = random_text(seed, 6)
    blocks = [
        random_text(rng.randrange(10**9), rng.randint(8, 60))
        for _ in range(rng.randint(1, 9))
    ]
    block_templates = ["<p>{}</p>"] * 5 + [
        "<p><i>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
    ]
    block_templates.append("<blockquote><p>{}</p></blockquote>")
    parts = {
        "body": "".join(rng.choice(block_templates).format(block) for block in blocks),
        "menu": f"<ul>{''.join(f'<li><a href=/{i}/>{random_text(seed + i, 1)}</a>' for i in range(rng.randint(2, 7)))}</ul>",
        "replies": "".join(
            f"<div><h4>guest</h4><p>{random_text(seed * 9 + i, 25)}</p></div>"
            for i in range(seed % 6)
        ),
        "banner": f"<div>{random_text(-seed, 7)}</div>" * (seed % 3 == 0),
    }
    html = TEMPLATES[template].format(
        n=seed,
        title=title,
        noise=random_text(seed + 999, 12),
        legal=random_text(0, 400),
        **parts,
    )
    return (
        f"<!doctype html><html><head><title>{title}</title></head><body>{html}</body>",
        " ".join([title, *blocks]),
    )


def fit_wrapper(*pages: str) -> Node:
    return reduce(Node.merge, (Node.of(parse_page(html)) for html in pages))


def test_main_text_query_extracts_article_from_every_page(spark, folder):
    expected = []
    for page in read(folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.main_text(spark, folder)) == sort_rows(expected)


def test_wrappers_extract_article_with_and_without_semantic_markup(spark, no_broadcast):
    cases = [
        (f"https://{site}.test/{n}", *make_page(site, n))
        for site in TEMPLATES
        for n in range(1, 41)
    ]
    cases += [cases[45]] * 60
    pages_df = spark.createDataFrame(
        table("pages", [(i, url, html) for i, (url, html, _) in enumerate(cases)])
    )
    wrappers_df = infer_wrappers(pages_df, fan_in=4)
    assert collect_sorted_rows(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == list(enumerate(row[2] for row in cases))
    assert collect_sorted_rows(
        infer_wrappers(pages_df.repartition(3), fan_in=4)
    ) == collect_sorted_rows(wrappers_df)


@pytest.mark.parametrize(
    ("n_pages", "n_boxes", "fan_in"), [(40, 40, 8), (40, 40, 256), (12, 1300, 4)]
)
def test_large_and_small_wrappers_extract_same_text(
    spark, no_broadcast, n_pages, n_boxes, fan_in
):
    cases = [(None, "<p>no host", "no host")]
    for n in range(1, n_pages + 1):
        html, article = make_page("classes", n)
        class_names = (
            random_text(n * n_boxes + i, 3).replace(" ", "") for i in range(n_boxes)
        )
        boxes = "".join(
            f'<div class="k{name}"><a href="/">more</a></div>' for name in class_names
        )
        varied_html = html.replace('<div class="w">', f'{boxes}<div class="w">')
        cases += [
            ("https://plain.test", html, article),
            *[("https://varied.test", varied_html, article)] * 2,
        ]
    pages_df = spark.createDataFrame(
        table("pages", [(i, url, html) for i, (url, html, _) in enumerate(cases)])
    )
    wrappers_df = infer_wrappers(pages_df, fan_in)
    assert collect_sorted_rows(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == list(enumerate(row[2] for row in cases))
    assert [
        len(wrapper) > 1 << 16 for _, wrapper in collect_sorted_rows(wrappers_df)
    ] == [False, True]


def test_text_repeated_within_one_page_is_not_boilerplate():
    html = "".join(f"<h2>{i}</h2><p>x</p>" for i in range(4))
    assert (
        ArticleExtractor(fit_wrapper(html, "", "<nav>menu</nav>")).read(
            parse_page(html)
        )
        == "0 x 1 x 2 x 3 x"
    )


def test_edge_case_pages_fall_back_to_per_page_wrappers(spark):
    irregular_html = "".join(f"<h2>{i}</h2><p>x</p>" for i in range(3000))
    cases = [
        (None, "<p>no host", "no host"),
        ("not a url", "plain &amp; simple", "plain & simple"),
        ("http://a.test", None, ""),
        ("http://a.test", "", ""),
        ("http://a.test", "<nav>only a menu</nav>", ""),
        ("http://a.test", irregular_html, " ".join(f"{i} x" for i in range(3000))),
        ("http://b.test", "<div>" * 5000 + "deep<footer>end</footer>", "deep"),
        ("http://c.test", f"<p>{'long ' * 200_000}", "long " * 199_999 + "long"),
    ]
    pages_df = spark.createDataFrame(
        table("pages", [(None, url, html) for url, html, _ in cases * 2])
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df), "url", "html", "text"
    ) == sort_rows(cases * 2)


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (
            ["<h1>a</h1><h2>same</h2>", "<h1>b</h1><h2>same</h2>"],
            "<h1>#text</h1><h2>#fixed</h2>",
        ),
        (
            ["<h1>a</h1><h3>c</h3>", "<h1>b</h1><h2>x</h2><h3>d</h3>"],
            "<h1>#text</h1>(<h2>#fixed</h2>)?<h3>#text</h3>",
        ),
        (
            ["<pre>a</pre><h3>c</h3>", "<pre>a</pre><pre>b</pre><h3>c</h3>"],
            "(<pre>#text</pre>)+<h3>#fixed</h3>",
        ),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"],
            "((<dt>#text</dt>)?(<dd>#text</dd>)?)+",
        ),
        (["<h1>a</h1>", "<h1>a</h1><p>b<p>c"], "<h1>#fixed</h1>(<p>#text</p>)*"),
    ],
)
def test_mismatches_become_slots_and_optional_or_repeated_groups(pages, pattern):
    assert (
        fit_wrapper(*pages).pattern()
        == fit_wrapper(*pages[::-1]).pattern()
        == f"<#page>{pattern}</#page>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>un<b>bro</b>ken<BR/>line\n\t two", "unbroken line two"),
        ("<p>&lt;b&gt; &eacute;&#233;&#xE9; &amp;amp; 1 < 2", "<b> ééé &amp; 1 < 2"),
        (
            "<script>var t='</p><p>x'</script><style>p{}</style><!-- <p>x --><p title='a>b'>c",
            "c",
        ),
        (
            "<p>a</span></div><p>b<span hidden>c<span>d</span>e</span> f<p style='display: none'>g",
            "a b f",
        ),
        ("<p>see <a href='/x'>this link</a>.<script>never closed", "see this link."),
    ],
)
def test_malformed_html_parsing_matches_browser_behaviour(html, text):
    assert ArticleExtractor(fit_wrapper(html)).read(parse_page(html)) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h2> </h2> <nav> <td> <a> a b < >".split()
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25)


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=5))
def test_wrapper_matches_every_page_it_was_inferred_from(pages):
    extractor = ArticleExtractor(Node.from_json(fit_wrapper(*pages).to_json()))
    assert all(extractor.read(parse_page(html)) is not None for html in pages)
