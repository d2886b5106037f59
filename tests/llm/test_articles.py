"""Tests for article extraction from layouts with non-semantic or misleading markup. All pages are synthetic."""

import random
from functools import reduce

import pytest

from lapflow.llm.articles import ArticleExtractor
from lapflow.llm.markup import parse_page
from lapflow.llm.wrappers import Node
from tests.llm.building import random_text

PAGE_TEMPLATE = """<div class="k1"><ul>{links}</ul></div><div class="k2"><p>This site stores a few things.</p></div>{middle}
    <div class="k3"><h3>More</h3><p>{noise}</p><ul>{links}</ul></div><div class="k4"><p>&copy; {advert}</p></div>"""
LAYOUTS = {
    "signed comments": '<div class="k8">{h1}{first}{rest}</div><div class="k5">{signed}</div>',
    "comments as paragraphs": '<div class="k8">{h1}{first}{rest}</div><div class="k5"><h3>Talk</h3>{flat}</div>',
    "comments as a list": '<div class="k8">{h1}{first}{rest}</div><div class="k5"><ol>{listed}</ol></div>',
    "comments inside": '<div class="k8">{h1}{first}{rest}<div class="k5"><h3>Talk</h3>{signed}</div></div>',
    "comments as articles": "<main><article>{h1}{first}{rest}</article><section>{nested}</section></main>",
    "articles in the article": "<article>{h1}{first}{rest}<section>{nested}</section></article>",
    "captioned comments": "<article>{h1}{first}{rest}<section><h2>Comments (3)</h2>{flat}</section></article>",
    "linked advert": '<div class="k8">{h1}{first}<div class="k9"><a href="/">{advert}</a></div>{rest}</div>',
    "captioned advert": '<div class="k8">{h1}{first}<div class="k9"><h5>Anzeige</h5>{advert}</div>{rest}</div>',
    "camel case": '<div>{h1}{first}<p class="adSlot">{advert}</p>{rest}<div id="userComments">{flat}</div></div>',
    "boxes as paragraphs": '<div class="k8">{h1}{boxed}</div><div class="k5">{signed}</div>',
    "two parts": '<div class="k8">{h1}<div class="a">{first}</div><hr><div class="b">{rest}</div></div>',
    "lead and body": '<div class="k8">{h1}{first}<div class="b">{rest}</div></div><div class="k5">{signed}</div>',
    "sections": '<div class="k8">{h1}<section class="a">{first}</section><section>{rest}</section></div>',
    "header in the article": "<article><header>{h1}</header><div>{first}{rest}</div><footer>{advert}</article>",
    "no box": '{h1}{first}{rest}<div class="k5">{signed}</div>',
    "teasers": '<div class="k8">{h1}{first}{rest}</div><div class="k5">{nested}</div>',
    "misleading class": '<article class="post has-comments">{h1}{first}{rest}</article><div id="comments">{flat}</div>',
}
SELF_DESCRIBING_LAYOUTS = [
    "captioned comments",
    "header in the article",
    "articles in the article",
    "two parts",
    "sections",
]


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text, which is often shorter than the page's comments."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return random_text(rng.randrange(10**9), rng.randint(min_words, max_words))

    def render_each(template: str, texts: list[str]) -> str:
        return "".join(template.format(text, author=make_text(1, 2)) for text in texts)

    title = make_text(4, 9)
    paragraphs = [make_text(20, 90) for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14]))]
    comments = [make_text(5, 70) for _ in range(rng.choice([0, 1, 3, 6, 12]))]
    midpoint = (len(paragraphs) + 1) // 2
    content = LAYOUTS[layout].format(
        h1=f"<h1>{title}</h1>",
        first=render_each("<p>{}</p>", paragraphs[:midpoint]),
        rest=render_each("<p>{}</p>", paragraphs[midpoint:]),
        boxed=render_each('<div class="t">{}</div>', paragraphs),
        signed=render_each(
            '<div class="k6"><span>{author}</span><p>{}</p></div>', comments
        ),
        listed=render_each("<li><b>{author}</b><p>{}</p></li>", comments),
        flat=render_each("<p><b>{author}</b> {}</p>", comments),
        nested=render_each("<article><p>{}</p></article>", comments),
        advert=make_text(5, 12),
    )
    links = render_each('<li><a href="/">{}</a>', [make_text(1, 5) for _ in range(5)])
    return PAGE_TEMPLATE.format(
        middle=content, links=links, noise=make_text(15, 40), advert=make_text(5, 12)
    ), " ".join([title, *paragraphs])


def fit_reader(*pages: str) -> ArticleExtractor:
    return ArticleExtractor(
        reduce(Node.merge, (Node.of(parse_page(html)) for html in pages))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_unseen_pages(layout):
    extractor = fit_reader(*(make_page(layout, seed)[0] for seed in range(40)))
    pages, articles = zip(*(make_page(layout, seed) for seed in range(40, 80)))
    assert tuple(extractor.read(parse_page(html)) for html in pages) == articles


@pytest.mark.parametrize("layout", SELF_DESCRIBING_LAYOUTS)
def test_self_describing_layouts_need_only_one_training_page(layout):
    pages, articles = zip(*(make_page(layout, seed) for seed in range(40)))
    assert tuple(fit_reader(html).read(parse_page(html)) for html in pages) == articles


def test_empty_article_does_not_fall_back_to_boilerplate():
    extractor = fit_reader(
        *(make_page("signed comments", seed)[0] for seed in range(10))
    )
    html = PAGE_TEMPLATE.format(
        middle='<div class="k8"></div>', links="", noise=random_text(1, 50), advert=""
    )
    assert extractor.read(parse_page(html)) == ""
