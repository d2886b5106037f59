"""Parse possibly malformed HTML into a balanced tree of block-level elements and text nodes."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import dropwhile

TEXT_TAG = "#text"
PAGE_TAG = "#page"
FURNITURE_MARK, HINT_MARK = "!", "?"

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Elements that contain code or metadata. Their content is skipped without parsing.
SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"
TOKEN_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({SKIPPED_TAGS_PATTERN})(?=[\s>]){ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})(?:>|\Z)|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
LABEL_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))""", re.IGNORECASE
)
LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keep digits that distinguish containers ("col2"), but drop serial numbers ("post-17", "post1234").
CLASS_WORD_PATTERN = re.compile(r"[a-z]+(?:\d\d?(?!\d))?")
RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|none")
QUOTED_VALUE_PATTERN = re.compile("\"[^\"]*\"|'[^']*'")
HIDDEN_ATTRIBUTE_PATTERN = re.compile(r"\shidden(?![\w-])")
INVISIBLE_PATTERN = re.compile(r"""aria-hidden\s*=\s*["']?true|display\s*:\s*none""")

# Inline and ignored tags do not split a text node. Break tags only insert whitespace.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span strike strong sub sup "
    "time tt u var".split()
)
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param picture source track wbr".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Tags, and words in a class, id or role, that identify boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Words that only describe a boilerplate container's position or layout.
POSITION_WORDS = frozenset(
    "article bottom entry global left main page post primary reader right side site top user".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block body box button buttons container content form icons item links list media panel posts "
    "section signup slot stories text thread tools unit wrap wrapper".split()
)
# Labels starting with these words describe an element's features or topic rather than its type.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())
# Headings that introduce a boilerplate section.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader )?(?:comments?|replies)(?: \(\d+\))?|leave a (?:comment|reply)"
    r"|advertisement|sponsored|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
SUBHEADING_TAGS = frozenset(["h2", "h3", "h4", "h5", "h6"])
PROSE_TAGS = frozenset(
    [
        *SUBHEADING_TAGS,
        *"p h1 ul ol li dl dt dd blockquote pre figure figcaption".split(),
    ]
)
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr th td".split())
GENERIC_CONTAINER_TAGS = frozenset(["div", "section", "td"])


@dataclass(slots=True)
class Block:
    """An element with its children, or a text node with the number of characters inside links.

    Blocks from different pages can be matched if they share a ``symbol``: the tag, its first label without serial
    numbers, and a marker for definite or possible boilerplate. An unlabelled generic container is identified by its
    first child's tag. The root block stores the ``checksum`` of the page's HTML source.
    """

    symbol: str
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    checksum: int = 0


def get_tag(symbol: str) -> str:
    return symbol.partition(" ")[0]


def parse_page(html: str) -> Block:
    """Parse an HTML page into a block tree, decoding character references and collapsing whitespace."""
    builder = _PageBuilder(zlib.crc32(html.encode(errors="replace")))
    parts = TOKEN_PATTERN.split(html)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            builder.add_tag(tag.lower(), attributes, bool(closing_slash))
        if text:
            builder.add_text(text)
    return builder.finish()


class _PageBuilder:
    """Builds the block tree, inserting missing end tags and ignoring unmatched ones."""

    def __init__(self, checksum: int):
        self._root = Block(PAGE_TAG, checksum=checksum)
        self._open = [(PAGE_TAG, self._root)]
        self._open_tags = Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False
        self._in_code = False

    def add_text(self, text: str) -> None:
        text = unescape(text)
        self._run.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in IGNORED_TAGS:
            return
        if tag in BREAK_TAGS:
            self._run.append(" ")
            return
        if tag == "a":
            self._in_link = not is_end_tag
        elif tag == "code":
            self._in_code = not is_end_tag
        symbol = _build_symbol(tag, attributes)
        # Labels inside code blocks are only for syntax highlighting, so they do not indicate boilerplate.
        if tag in INLINE_TAGS and not self._open_tags[tag]:
            if (
                not symbol.endswith(FURNITURE_MARK)
                or self._in_code
                or self._open_tags["pre"]
            ):
                return
        self._end_run()
        if not is_end_tag:
            self._start(tag, symbol)
        if (is_end_tag or attributes.endswith("/")) and self._open_tags[tag]:
            while self._end() != tag:
                pass

    def finish(self) -> Block:
        self._end_run()
        return self._root

    def _start(self, tag: str, symbol: str) -> None:
        while tag not in INLINE_TAGS and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end()
        self._open.append((tag, self._append(Block(symbol))))
        self._open_tags[tag] += 1

    def _end(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._append(Block(TEXT_TAG, [], text, self._link_chars))
                if self._open[-1][
                    0
                ] in SUBHEADING_TAGS and BOILERPLATE_CAPTION_PATTERN.fullmatch(text):
                    self._mark_captioned(*self._open[-2])
            self._run, self._link_chars = [], 0

    @staticmethod
    def _mark_captioned(tag: str, container: Block) -> None:
        if (
            tag in GENERIC_CONTAINER_TAGS
            and len(container.children) == 1
            and not container.symbol.endswith(FURNITURE_MARK)
        ):
            container.symbol = (
                f"{container.symbol.removesuffix(' ' + HINT_MARK)} {FURNITURE_MARK}"
            )

    def _append(self, block: Block) -> Block:
        parent = self._open[-1][1]
        if parent.symbol in GENERIC_CONTAINER_TAGS:
            parent.symbol += f" >{get_tag(block.symbol)}"
        parent.children.append(block)
        return block


def _build_symbol(tag: str, attributes: str) -> str:
    lower_attrs = attributes.lower()
    if not RELEVANT_ATTRIBUTE_PATTERN.search(lower_attrs):
        return f"{tag} {FURNITURE_MARK}" if tag in BOILERPLATE_TAGS else tag
    parsed_attrs = (
        (name.lower(), "".join(value_groups).split())
        for name, *value_groups in LABEL_PATTERN.findall(attributes)
    )
    labels = {name: values for name, values in parsed_attrs if values}
    markers = {
        _classify_boilerplate_label(label)
        for values in labels.values()
        for label in values
    }
    if (
        tag in BOILERPLATE_TAGS
        or INVISIBLE_PATTERN.search(lower_attrs)
        or HIDDEN_ATTRIBUTE_PATTERN.search(QUOTED_VALUE_PATTERN.sub("", lower_attrs))
    ):
        marker = FURNITURE_MARK
    elif tag in SUBHEADING_TAGS or not any(markers):
        marker = ""
    else:
        marker = (
            FURNITURE_MARK
            if FURNITURE_MARK in markers and tag not in TABLE_TAGS
            else HINT_MARK
        )
    # Heading and paragraph IDs are page-specific anchors, so they would not match across pages.
    if tag in PROSE_TAGS and tag not in ("ul", "ol"):
        labels.pop("id", None)
    first_label = labels[min(labels)][0].lower() if labels else ""
    name = "-".join(
        (CLASS_WORD_PATTERN if "class" in labels else LABEL_WORD_PATTERN).findall(
            first_label
        )
    )
    return " ".join(filter(None, [tag, name, marker]))


def _classify_boilerplate_label(label: str) -> str:
    """Return the boilerplate marker for a class, id or role value, or an empty string if none applies.

    ``FURNITURE_MARK`` means the whole label denotes boilerplate (e.g. "comment-list"). ``HINT_MARK`` means it only
    contains a boilerplate word.
    """
    words = [word.lower() for word in LABEL_WORD_PATTERN.findall(label)]
    if BOILERPLATE_WORDS.isdisjoint(words) or words[0] in MODIFIER_WORDS:
        return ""
    head, *rest = dropwhile(POSITION_WORDS.__contains__, words)
    return (
        FURNITURE_MARK
        if head in BOILERPLATE_WORDS
        and set(rest) <= BOILERPLATE_WORDS | POSITION_WORDS | LAYOUT_WORDS
        else HINT_MARK
    )
