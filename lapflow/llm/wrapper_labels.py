"""Classify the nodes of a site's wrapper using their markup and text statistics from all of the site's pages.

* A text slot is **template** if it has the same text on most pages, or if it is mostly links.
* An element is **boilerplate** if its tag or one of its complete labels marks it so, unless it contains the article.
* A **container** (``is_box``) is any other element that is not just a paragraph, a heading or a list.
* An **aside** is a container identified as secondary content: it holds only template text, it is a repeated record
  such as a user comment, or it always starts with the same minor heading. A container whose label only hints at
  boilerplate is an aside if it has no paragraphs or headings of its own.

The wrapper is flattened into a list and traversed iteratively, top-down and bottom-up, so depth is not limited.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

from lapflow.llm.markup import (
    FURNITURE_MARK,
    HINT_MARK,
    PROSE_TAGS,
    SUBHEADING_TAGS,
    TABLE_TAGS,
    TEXT_TAG,
    get_tag,
)
from lapflow.llm.wrappers import MIN_PAGES_FOR_TEMPLATE, VARIES, Node

# Prose scores are multiplied by this factor inside an <article> and again near a headline, and divided by it in asides.
BONUS = 3.0
PAGE_HEADER_PATTERN = re.compile("header|masthead|banner")


@dataclass(frozen=True)
class ArticleRules:
    """Thresholds for labelling a wrapper. Lengths are averaged over the site.

    * A slot outside a paragraph is template if more than ``max_link_share`` of its text is link text.
    * A repeated container is a user comment if it has a field of up to ``max_signature_chars`` next to a longer one.
    * Boilerplate around a top-level heading contains the article if it has more than ``min_story_chars``. A shorter
      article is also kept if it is most of the page's text, or has the only top-level heading and is not in a header.
    * Pages are treated as duplicates if less than ``min_varying_share`` of the text varies and no headline does.
    """

    max_link_share: float = 0.5
    max_signature_chars: int = 40
    min_story_chars: int = 200
    min_varying_share: float = 0.05


@dataclass(slots=True, eq=False)
class Label:
    """A wrapper node with its statistics and classification flags. Character counts are summed over all pages."""

    node: Node
    tag: str
    outer: "Label | None"
    repeats: bool
    inner: list["Label"] = field(default_factory=list)
    # Counts of <h1> and <main> elements, all characters, non-template characters, and non-template prose characters.
    n_hearts: int = 0
    chars: int = 0
    open_chars: int = 0
    prose_chars: int = 0
    is_paragraph: bool = False
    is_fixed: bool = False
    is_template: bool = False
    is_declared: bool = False
    is_suspect: bool = False
    is_shut: bool = False
    is_box: bool = False
    is_aside: bool = False
    trust: float = 1.0
    score: float = 0.0

    @property
    def is_marked(self) -> bool:
        return self.node.symbol.endswith(FURNITURE_MARK)

    @property
    def is_hinted(self) -> bool:
        return self.node.symbol.endswith(HINT_MARK) and not self.n_hearts

    @property
    def is_headline(self) -> bool:
        """Whether this is an ``<h1>`` that is neither boilerplate nor constant text, such as the site name."""
        return self.tag == "h1" and not self.is_marked and not self.is_fixed


def label_wrapper(wrapper: Node, rules: ArticleRules) -> dict[int, Label]:
    """Return the labels of all nodes that may contain article text, keyed by ``id(node)``."""
    labels = [Label(wrapper, get_tag(wrapper.symbol), None, False)]
    for label in labels:
        repeated = _repeated_symbols(label.node)
        label.inner = [
            Label(n, get_tag(n.symbol), label, n.symbol in repeated)
            for n in label.node.children()
        ]
        labels += label.inner
    _compute_text_stats(labels)
    _unmark_duplicate_content(labels, rules)
    _mark_template_nodes(labels, rules)
    for label in labels[1:]:
        _classify_node(label, labels[0], rules)
    _score_containers(labels)
    return {id(label.node): label for label in labels if not label.is_shut}


def _compute_text_stats(labels: list[Label]) -> None:
    n_pages = labels[0].node.count
    for label in reversed(labels):
        node, children = label.node, label.inner
        if label.tag == TEXT_TAG:
            on_most_pages = (
                node.count >= MIN_PAGES_FOR_TEMPLATE
                and not node.only_on
                and 2 * node.count > n_pages
            )
            label.chars, label.is_paragraph, label.is_fixed = (
                node.chars,
                True,
                node.value != VARIES and on_most_pages,
            )
        else:
            label.n_hearts = (label.tag in ("h1", "main")) + sum(
                child.n_hearts for child in children
            )
            label.chars = sum(child.chars for child in children)
            label.is_paragraph = (
                len(children) == 1
                and not node.groups[0].repeated
                and children[0].is_paragraph
            )
            label.is_fixed = all(child.is_fixed for child in children)


def _unmark_duplicate_content(labels: list[Label], rules: ArticleRules) -> None:
    """Clear ``is_fixed`` where a page or ``<article>`` barely varies, as that indicates duplicates, not a template."""
    for root in [
        labels[0],
        *(label for label in labels if label.tag == "article" and label.n_hearts),
    ]:
        subtree = [root]
        for label in subtree:
            subtree += (
                child for child in label.inner if child.n_hearts or not child.is_marked
            )
        slots = [
            label
            for label in subtree
            if label.tag == TEXT_TAG and not _is_menu(label, rules)
        ]
        varying = [slot for slot in slots if 2 * slot.node.n_least <= root.node.count]
        is_similar = sum(
            slot.chars for slot in varying
        ) < rules.min_varying_share * sum(slot.chars for slot in slots)
        if is_similar and all(slot.outer.tag != "h1" for slot in varying):
            for label in subtree:
                label.is_fixed = False


def _mark_template_nodes(labels: list[Label], rules: ArticleRules) -> None:
    for label in reversed(labels[1:]):
        if label.tag == TEXT_TAG:
            label.is_template = label.outer.tag != "h1" and (
                label.is_fixed or _is_menu(label, rules)
            )
            label.open_chars = 0 if label.is_template else label.chars
        if label.tag in PROSE_TAGS or label.tag in TABLE_TAGS:
            label.prose_chars = label.open_chars
        if label.n_hearts or not label.is_marked:
            label.outer.open_chars += label.open_chars
            label.outer.prose_chars += label.prose_chars


def _classify_node(label: Label, page: Label, rules: ArticleRules) -> None:
    """Flag a node as excluded or an aside, once its parent is classified. Rules are looser inside an ``<article>``."""
    parent = label.outer
    is_article = label.tag == "article"
    label.is_declared = parent.is_declared
    if parent.is_shut or (
        label.is_marked and not _contains_article(label, page, rules)
    ):
        is_page_specific = label.is_declared or any(
            child.node.value == VARIES for child in label.inner
        )
        label.is_shut = not (label.is_headline and is_page_specific)
        return
    heading_tag = _fixed_heading_tag(label)
    is_record = (
        label.repeats
        and (parent.is_suspect or not parent.is_declared)
        and _is_record(label, rules)
    )
    is_entry = is_record or (is_article and (label.repeats or parent.is_declared))
    has_minor_heading = heading_tag in (
        ("h5", "h6") if parent.is_declared else ("h3", "h4", "h5", "h6")
    )
    is_hinted_non_prose = (
        label.is_hinted and not label.prose_chars and label.tag not in TABLE_TAGS
    )
    label.is_aside = (
        is_entry or has_minor_heading or is_hinted_non_prose
    ) and not label.n_hearts
    label.is_declared = (parent.is_declared or is_article) and not label.is_aside
    label.is_suspect = not is_article and (
        parent.is_suspect or label.is_hinted or heading_tag not in (None, "h2")
    )
    is_penalised = label.is_aside or (label.is_hinted and not label.is_declared)
    label.trust = 1 / BONUS if is_penalised else BONUS if is_article else parent.trust


def _score_containers(labels: list[Label]) -> None:
    """Score containers by their own prose, mark empty ones as asides, and restore the ancestors of kept headlines."""
    prose_chars, content_chars = Counter(), Counter()
    for label in reversed(labels):
        if label.is_shut:
            label.is_shut = all(child.is_shut for child in label.inner)
            continue
        if label.tag == TEXT_TAG and not label.is_template:
            prose_chars[label], content_chars[label] = (
                label.chars - label.node.link_chars,
                label.chars,
            )
        is_item = label.repeats and label.is_paragraph and label.tag != "article"
        is_prose = label.tag == TEXT_TAG or label.tag in PROSE_TAGS or is_item
        is_heading = (
            label.is_paragraph
            and bool(label.inner)
            and label.inner[0].tag in SUBHEADING_TAGS
        )
        label.is_aside |= not (
            content_chars[label]
            or is_prose
            or is_heading
            or label.tag in TABLE_TAGS
            or label.n_hearts
        )
        label.is_box, label.score = (
            label.is_aside or not is_prose,
            label.trust * prose_chars[label] / label.node.count,
        )
        prose_chars[label.outer] += (
            0 if label.is_box or label.tag == "h1" else prose_chars[label]
        )
        content_chars[label.outer] += 0 if label.is_aside else content_chars[label]


def _is_menu(slot: Label, rules: ArticleRules) -> bool:
    return (
        slot.node.link_chars > rules.max_link_share * slot.chars
        and slot.outer.tag != "p"
    )


def _contains_article(label: Label, page: Label, rules: ArticleRules) -> bool:
    if not label.n_hearts:
        return False
    has_paragraph = any(child.open_chars and child.tag != "h1" for child in label.inner)
    is_only_article = (
        label.n_hearts == page.n_hearts
        and has_paragraph
        and not PAGE_HEADER_PATTERN.search(label.node.symbol)
    )
    return is_only_article or label.open_chars > min(
        rules.min_story_chars * label.node.count, page.open_chars / 2
    )


def _repeated_symbols(node: Node) -> set[str]:
    seen, repeated = set(), set()
    for group in node.groups:
        repeated.update(
            group.members if group.repeated else seen.intersection(group.members)
        )
        seen.update(group.members)
    return repeated


def _is_record(label: Label, rules: ArticleRules) -> bool:
    """Check whether a node has body text and a short field, such as an author or date, that is not a section title."""
    if label.tag not in ("div", "li"):
        return False
    short, long = set(), set()
    for child in label.inner:
        (
            short
            if child.chars <= rules.max_signature_chars * child.node.count
            else long
        ).add(child.node.symbol)
    has_byline = any(
        get_tag(symbol) not in ("h2", "h3", "ul", "ol") for symbol in short - long
    )
    return has_byline and any(
        get_tag(symbol) in ("p", "div", "blockquote") for symbol in long
    )


def _fixed_heading_tag(label: Label) -> str | None:
    """Return the tag of the constant-text heading that a container always starts with, or None if there is none."""
    if label.tag != "div" or len(label.inner) < 2:
        return None
    first = label.inner[0]
    is_always_present = first.node.count == label.node.count and first.chars > 0
    return (
        first.tag
        if first.tag in SUBHEADING_TAGS and first.is_fixed and is_always_present
        else None
    )
