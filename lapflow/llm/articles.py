"""Extract a page's article using its site's wrapper. See ``lapflow.llm.wrapper_labels`` for terminology.

The article's **core** is the container (``Label.is_box``) with the most prose of its own, averaged over the site; ties
go to the first on the page. The article spans the headline, the core and its continuation containers, excluding asides.
Template text is kept where it is part of the article, such as a recurring heading or a linked list item: anywhere in an
``<article>`` element, and otherwise only between the article's non-template texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

from lapflow.llm.markup import TEXT_TAG, Block, get_tag
from lapflow.llm.wrapper_labels import BONUS, ArticleRules, Label, label_wrapper
from lapflow.llm.wrappers import MIN_PAGES_FOR_TEMPLATE, Node


@dataclass(slots=True, eq=False)
class _Region:
    """A page block retained by the wrapper, with the index range of the texts it covers."""

    label: Label
    parent: "_Region | None"
    start: int
    stop: int = 0

    def lineage(self) -> Iterator["_Region"]:
        """Yield this region and its ancestors, innermost first."""
        region = self
        while region:
            yield region
            region = region.parent

    def covers(self, other: "_Region") -> bool:
        return self.start <= other.start and other.stop <= self.stop


class ArticleExtractor:
    """Extracts articles from a site's pages, labelling the wrapper once and reusing it for every page."""

    def __init__(self, wrapper: Node, rules: ArticleRules = ArticleRules()):
        self._wrapper = wrapper
        self._labels = label_wrapper(wrapper, rules)

    def read(self, page: Block) -> str | None:
        """Return the article's blocks joined by spaces, or None if part of the page does not match the wrapper."""
        texts = []
        is_template = []
        regions = [_Region(self._labels[id(self._wrapper)], None, 0)]
        stack = [(regions[0], self._wrapper.match(page))]
        while stack:
            region, children = stack[-1]
            for block, node in children:
                if node is None:
                    return None
                if (label := self._labels.get(id(node))) is None:
                    continue
                if label.tag != TEXT_TAG:
                    regions.append(_Region(label, region, len(texts)))
                    stack.append((regions[-1], node.match(block)))
                    break
                texts.append(block.text)
                is_template.append(label.is_template)
            else:
                stack.pop()[0].stop = len(texts)
        containers = [region for region in regions if region.label.is_box]
        headlines = [
            region
            for region in regions
            if region.stop > region.start and region.label.is_headline
        ]
        return " ".join(
            compress(
                texts,
                _build_article_mask(
                    _find_main_region(regions, headlines),
                    containers,
                    headlines,
                    is_template,
                ),
            )
        )


def _find_main_region(regions: list[_Region], headlines: list[_Region]) -> _Region:
    """Return the highest-scoring container, or the ``<article>`` element that encloses it."""
    near_headline = {
        next(
            (
                ancestor
                for ancestor in headline.lineage()
                if not headline.covers(ancestor)
            ),
            headline,
        )
        for headline in headlines
    }
    for region in regions:
        if region.parent in near_headline:
            near_headline.add(region)
    containers = (region for region in regions if region.label.is_box)
    best = max(
        containers,
        key=lambda container: container.label.score
        * (BONUS if container in near_headline else 1),
    )
    return next(
        (
            ancestor
            for ancestor in best.lineage()
            if ancestor.label.tag == "article" and ancestor.label.is_box
        ),
        best,
    )


def _build_article_mask(
    core: _Region,
    containers: list[_Region],
    headlines: list[_Region],
    is_template: list[bool],
) -> list[bool]:
    """Return a boolean mask of the page's texts that belong to the article."""
    headline = next(
        (candidate for candidate in reversed(headlines) if candidate.start < core.stop),
        core,
    )
    common_ancestor = next(
        ancestor for ancestor in core.lineage() if ancestor.covers(headline)
    )
    # A common ancestor of the headline and the core, other than the page root, may contain more of the article.
    is_enclosed = common_ancestor is not core and common_ancestor.parent is not None

    def is_continuation(container: _Region) -> bool:
        tags = {container.label.tag, core.label.tag}
        is_sibling = container.parent is core.parent and (
            headline is core or container.start >= headline.stop
        )
        if not is_sibling or container.label.is_aside:
            return container.label is core.label
        is_plain = "article" not in tags and not container.label.is_hinted
        return (
            container.label is core.label
            or (tags == {"section"})
            + (is_enclosed and is_plain)
            + _is_body_text(container.label)
            >= 2
        )

    parts = list(filter(is_continuation, containers))
    start, stop, core_path_labels = (
        parts[0].start,
        parts[-1].stop,
        {ancestor.label for ancestor in core.lineage()},
    )
    # Difference array: excluded containers that start at each text, minus those that end there.
    exclusion_deltas = [0] * (len(is_template) + 1)
    for container in containers:
        # If the article sits directly under the page root, the page's other containers are layout, not content.
        is_layout = core.parent is None and container.label.tag == "div"
        is_outside = (
            is_layout or container.stop <= start or container.start >= stop
        ) and not container.covers(headline)
        if is_outside or (
            container.label.is_aside and container.label not in core_path_labels
        ):
            exclusion_deltas[container.start] += 1
            exclusion_deltas[container.stop] -= 1
    span = range(
        min(start, headline.start),
        max(stop, common_ancestor.stop if is_enclosed else 0),
    )
    mask = [
        i in span and not n_exclusions
        for i, n_exclusions in enumerate(accumulate(exclusion_deltas[:-1]))
    ]

    if core.label.tag != "article":
        content_indices = [
            i
            for i, is_included in enumerate(mask)
            if is_included and not is_template[i]
        ] or [0]
        start, stop = max(start, content_indices[0]), min(stop, content_indices[-1])
    return [
        is_included and (start <= i < stop or not is_template[i])
        for i, is_included in enumerate(mask)
    ]


def _is_body_text(label: Label) -> bool:
    """Check for repeated paragraphs, or for any paragraph if there are too few pages to detect repetition."""
    groups = (
        group
        for group in label.node.groups
        if group.repeated or label.node.count < MIN_PAGES_FOR_TEMPLATE
    )
    return any(get_tag(symbol) == "p" for group in groups for symbol in group.members)
