"""Tests that extraction keeps the full article text regardless of nesting, labels or repetition. All pages are synthetic."""

import random
import re
from functools import reduce

import pytest

from lapflow.llm.articles import ArticleExtractor
from lapflow.llm.html_extraction import extract_main_text, infer_wrappers
from lapflow.llm.markup import parse_page
from lapflow.llm.wrapper_labels import ArticleRules
from lapflow.llm.wrappers import Node
from tests.llm.building import random_text, collect_sorted_rows, table
from tests.llm.test_html_extraction import TEMPLATES, make_page, fit_wrapper

PAGE_TEMPLATE = "<nav><a href='/'>Home</a></nav><{tag}><h1>{title}</h1>{body}</{tag}><footer>{footer}</footer>"
BODY_TEMPLATES = [
    '<div class="entry-content has-share-bar"><p>{0}</p><p>{1}</p></div>',
    '<div class="social-story"><p>{0}</p><p>{1}</p></div>',
    '<p>{0}</p><section id="social-impact"><h2>{2}</h2><p>{1}</p></section>',
    '<p>{0}</p><h2 id="related-work">{2}</h2><p>{1}</p><h2 class="section-header">{3}</h2><p>{0}</p>',
    '<p>{0}</p><table><tr class="header"><th>Name</th><th>Size</th></tr><tr><td>{2}</td><td>{3}</td></tr></table>',
    '<p>{0}</p><table><tr><td class="header">{2}</td><td class="comment">{3}</td></tr></table>',
    '<p>{0}</p><pre><code>x = 1 <span class="hljs-comment">{2}</span> <span class="comment">{3}</span></code></pre>',
    "<p>{0}</p><h2>Ingredients</h2><ul><li>{2}</li><li>{3}</li></ul><h2>Method</h2><p>{1}</p>",
    "<p>{0}</p><div><h2>Ingredients</h2><ul><li>{2}</li></ul></div><div class='h'><h2>Method</h2></div><p>{1}</p>",
    "<p>{0}</p><h2><a href='/a'>{2}</a></h2><ul><li><a href='/b'>{3}</a></li></ul><p>{1}</p>",
    '<p>{0}</p><p title="a hidden gem" data-hidden-by="x">{1}</p>',
]


def extract_articles(
    pages: list[str], rules: ArticleRules = ArticleRules()
) -> list[str]:
    extractor = ArticleExtractor(Node.from_json(fit_wrapper(*pages).to_json()), rules)
    return [extractor.read(parse_page(html)) for html in pages]


def make_article_page(
    body: str, seed: int, tag: str = "article", footer: str = ""
) -> tuple[str, str]:
    title = random_text(seed, 5)
    body = body.format(
        random_text(seed + 100, 60),
        random_text(seed + 200, 40),
        random_text(seed + 300, 3),
        random_text(seed + 400, 4),
    )
    text = " ".join(re.sub("<[^>]*>", " ", f"{title} {body}").split())
    return PAGE_TEMPLATE.format(tag=tag, title=title, body=body, footer=footer), text


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("n_pages", [1, 3, 20])
@pytest.mark.parametrize("body", BODY_TEMPLATES, ids=range(len(BODY_TEMPLATES)))
def test_preserves_labelled_elements_links_and_recurring_headings_inside_article(
    body, n_pages, tag
):
    pages, texts = zip(*(make_article_page(body, n, tag) for n in range(n_pages)))
    assert extract_articles(pages) == list(texts)


@pytest.mark.parametrize("depth", [0, 70, 5000])
@pytest.mark.parametrize("template", TEMPLATES)
def test_nesting_depth_does_not_affect_extraction(template, depth):
    pages, texts = zip(
        *(make_page(template, n) for n in range(1, 9 if depth > 100 else 21))
    )
    assert extract_articles(
        [html.replace("<body>", "<body>" + "<div>" * depth) for html in pages]
    ) == list(texts)


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("n_fetches", [2, 3, 10])
def test_refetched_article_is_not_treated_as_boilerplate(n_fetches, tag):
    pages, texts = zip(
        *(
            make_article_page(BODY_TEMPLATES[0], 1, tag, footer=f"visit {n}")
            for n in range(n_fetches)
        )
    )
    assert extract_articles(pages) == list(texts)


def test_preserves_duplicate_article_elements_alongside_other_site_pages():
    pages, texts = zip(
        *(
            make_article_page(BODY_TEMPLATES[0], 1, footer=f"visit {n}")
            for n in range(3)
        )
    )
    assert extract_articles(
        [*pages, f"<div class='home'><p>{random_text(9, 80)}</p></div>"]
    ) == [*texts, random_text(9, 80)]


@pytest.mark.parametrize("n_fields", [30, 40, 400])
def test_record_of_any_length_becomes_repeated_group(n_fields):
    record = "".join(
        f"<div class='{random_text(n, 3).replace(' ', '')}'>x</div>"
        for n in range(n_fields)
    )
    (group,) = fit_wrapper(record, record * 3).groups
    assert group.repeated and len(group.members) == n_fields


@pytest.mark.parametrize(
    "attributes",
    ["hidden", 'hidden class="x"', 'class="x" hidden="hidden"', "HIDDEN id=a"],
)
def test_excludes_hidden_text(attributes):
    assert extract_articles([f"<p>seen</p><p {attributes}>unseen</p>"]) == ["seen"]


def test_keeps_short_article_in_boilerplate_and_applies_min_story_chars_only_with_competing_headlines():
    article_html = "<form><h1>Rain</h1><p>It rained all day.</p></form>"
    other_html = "<div><p>Other words stand here.</p></div>"
    assert extract_articles([article_html + other_html]) == ["Rain It rained all day."]
    page = article_html + other_html + "<h1>Index</h1>"
    rule_sets = (ArticleRules(min_story_chars=limit) for limit in (21, 22))
    assert [
        extract_articles([page + "<nav>x</nav>" + other_html], rules)[0].startswith(
            "Rain"
        )
        for rules in rule_sets
    ] == [True, False]


def test_max_signature_chars_is_configurable():
    def build_page(n):
        comments = "".join(
            f"<div><h4>{n}{i} {'x' * 47}</h4><p>{random_text(n + i, 30)}</p></div>"
            for i in range(n)
        )
        return f"<div><h1>{random_text(n, 4)}</h1><p>{random_text(n, 90)}</p>{comments}</div>"

    pages = [build_page(n) for n in (1, 2, 3)]
    rule_sets = (ArticleRules(max_signature_chars=limit) for limit in (49, 50))
    assert ["xxx" in extract_articles(pages, rules)[0] for rules in rule_sets] == [
        True,
        False,
    ]


def test_tie_between_containers_selects_first():
    assert extract_articles(
        ["<div class='a'><p>first</p></div><div class='b'><p>other</p></div>"]
    ) == ["first"]


def test_handles_random_mix_of_articles_headlines_and_boilerplate():
    tags = [
        f"<{slash}{tag}>"
        for tag in "p div li h1 h3 nav td a article main form section".split()
        for slash in ("", "/")
    ]
    fragments = [*tags, "<div class='x-share'>", "<div id='comments'>", "a", "b", "c"]
    rng = random.Random(1)
    assert extract_articles(["<article><main>a</main></article>" * 2]) == ["a"]
    for _ in range(2000):
        assert None not in extract_articles(
            ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4)]
        )


def test_page_specific_labels_do_not_grow_wrapper(spark):
    def build_page(n):
        slug = random_text(n, 4).replace(" ", "-")
        return make_article_page(
            f'<h2 id="{slug}">{{2}}</h2><p>{{0}}</p><section id="x{slug}"><p>{{1}}</p></section>',
            n,
        )

    pages, texts = zip(*map(build_page, range(5000)))
    sequential_wrapper = reduce(
        Node.merge, (Node.of(parse_page(html)) for html in pages)
    )
    pages_df = spark.createDataFrame(
        table("pages", [(n, "https://a.test/", html) for n, html in enumerate(pages)])
    )
    wrappers_df = infer_wrappers(pages_df)
    assert max(
        len(sequential_wrapper.to_json()), len(wrappers_df.first().wrapper)
    ) < 1.2 * len(fit_wrapper(*pages[:64]).to_json())
    assert collect_sorted_rows(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == list(enumerate(texts))
