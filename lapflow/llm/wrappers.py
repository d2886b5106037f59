"""Wrapper induction: union-free regular expressions over tags and text slots that describe the pages of a site.

Each page is converted to an initial wrapper, and wrappers are merged by aligning them. A text mismatch produces a
variable slot. On a tag mismatch, the unmatched part becomes a repeated group if it repeats what was just matched,
and optional otherwise. Rare labels are collapsed into a single wildcard, such as ``<div *>``, so wrapper size does
not grow with the number of pages. All traversals are iterative, so page depth is not limited.
See Crescenzi, Mecca and Merialdo, "RoadRunner: towards automatic data extraction from large web sites" (2001).
"""

import json
import zlib
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import inf

from lapflow.llm.markup import FURNITURE_MARK, HINT_MARK, TEXT_TAG, Block, get_tag

VARIES = -1
MIN_PAGES_FOR_TEMPLATE = 3
# Use a linear scan for up to this many groups and an index for more. Both give the same result.
FEW_GROUPS = 32
# Collapse an element's rare labels once both its matched block count and its rare label count exceed this.
MANY_LABELS = 64
# Consecutive elements with these tags form a repeated group even within a single page.
ITEM_TAGS = frozenset(["p", "li", "option"])


@dataclass(slots=True)
class Node:
    """A wrapper element or text slot, with the number of blocks it has matched.

    A slot also tracks total character counts, and stores a checksum of its text while that text is constant. Until
    the text appears on enough pages to count as template, ``only_on`` holds the checksums of those pages. ``least``
    is the minimum text checksum, which serves as a sample of the slot's texts, and ``n_least`` is its frequency.
    """

    symbol: str
    groups: list["Group"]
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    value: int = VARIES
    only_on: list[int] | None = None
    least: int = 0
    n_least: int = 1

    @classmethod
    def of(cls, block: Block) -> "Node":
        """Build the initial wrapper for a single page."""
        blocks = [block]
        nodes_by_id = {}
        page_checksums = [block.checksum]
        for parent in blocks:
            blocks += parent.children
        for current in reversed(blocks):
            if current.symbol == TEXT_TAG:
                checksum = zlib.crc32(current.text.encode())
                node = cls(
                    TEXT_TAG,
                    [],
                    1,
                    len(current.text),
                    current.link_chars,
                    checksum,
                    page_checksums,
                    checksum,
                )
            else:
                node = cls(
                    current.symbol,
                    _group_children(
                        [nodes_by_id.pop(id(child)) for child in current.children]
                    ),
                )
            nodes_by_id[id(current)] = node
        return nodes_by_id[id(block)]

    def merge(self, other: "Node") -> "Node":
        """Generalise this wrapper in place to also match everything ``other`` does. Do not reuse ``other``."""
        pending = [(self, other)]
        for target, source in pending:
            target.count += source.count
            if target.symbol == TEXT_TAG:
                target._add_text(source)
            else:
                target.groups = _Alignment(pending).of(
                    _AlignmentCursor(target.groups), _AlignmentCursor(source.groups)
                )
                if (
                    target.count > MANY_LABELS
                    and sum(len(group.members) for group in target.groups) > MANY_LABELS
                ):
                    target.groups = _collapse_rare_labels(target.groups, pending)
        return self

    def _add_text(self, other: "Node") -> None:
        self.chars += other.chars
        self.link_chars += other.link_chars
        min_checksum = min(self.least, other.least)
        self.least, self.n_least = min_checksum, sum(
            slot.n_least for slot in (self, other) if slot.least == min_checksum
        )
        if self.value != other.value:
            self.value = VARIES
        is_rare = self.value != VARIES and self.only_on and other.only_on
        pages = sorted({*self.only_on, *other.only_on}) if is_rare else None
        self.only_on = pages if pages and len(pages) < MIN_PAGES_FOR_TEMPLATE else None

    def match(self, block: Block) -> Iterator[tuple[Block, "Node | None"]]:
        """Yield each child of a block with its matching wrapper node, or with None if there is no match."""
        position = 0
        for child in block.children:
            found = self._next(child.symbol, position) or self._next(
                _wildcard_symbol(child.symbol), position
            )
            node, position = found or (None, position)
            yield child, node

    def _next(self, symbol: str, position: int) -> tuple["Node", int] | None:
        """Return the next node with ``symbol`` from ``position``, wrapping around, and the position to resume at."""
        for offset in range(len(self.groups)):
            index = (position + offset) % len(self.groups)
            if symbol in (group := self.groups[index]).members:
                return group.members[symbol], index + (not group.repeated)
        return None

    def children(self) -> Iterator["Node"]:
        return (node for group in self.groups for node in group.members.values())

    def nodes(self) -> list["Node"]:
        """Return this node and all its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            for group in node.groups:
                nodes += group.members.values()
        return nodes

    def pattern(self) -> str:
        """Format the wrapper as a readable expression, such as ``<ul>(<li>#text</li>)+</ul>``."""
        patterns = {}
        for node in reversed(self.nodes()):
            inner = "".join(
                g.pattern([patterns.pop(id(n)) for n in g.members.values()])
                for g in node.groups
            )
            slot = TEXT_TAG if node.value == VARIES else "#fixed"
            patterns[id(node)] = (
                slot
                if node.symbol == TEXT_TAG
                else f"<{node.symbol}>{inner}</{get_tag(node.symbol)}>"
            )
        return patterns[id(self)]

    def to_json(self) -> str:
        """Serialize ``nodes`` as a flat JSON list. Each group stores its member count instead of its members."""
        return json.dumps(
            [node._as_list() for node in self.nodes()], separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> "Node":
        nodes = [cls(*fields) for fields in json.loads(text)]
        members = islice(nodes, 1, None)
        for node in nodes:
            node.groups = [
                Group(
                    {member.symbol: member for member in islice(members, size)},
                    bool(optional),
                    bool(repeated),
                )
                for size, optional, repeated in node.groups
            ]
        return nodes[0]

    def _as_list(self) -> list:
        if self.symbol == TEXT_TAG:
            text_stats = [self.value, self.only_on, self.least, self.n_least]
            return [TEXT_TAG, [], self.count, self.chars, self.link_chars, *text_stats]
        return [
            self.symbol,
            [(len(g.members), int(g.optional), int(g.repeated)) for g in self.groups],
            self.count,
        ]


# FIFO queue of aligned node pairs waiting to be merged.
PendingPairs = list[tuple[Node, Node]]


@dataclass(slots=True)
class Group:
    """One term of a wrapper expression: ``a``, ``(a)?`` or ``(a)+``. With several members it is ``(a? b? c?)+``."""

    members: dict[str, Node]
    optional: bool = False
    repeated: bool = False

    def meets(self, other: "Group") -> bool:
        return not self.members.keys().isdisjoint(other.members)

    def absorb(self, other: "Group", pending: PendingPairs) -> None:
        self.repeated |= other.repeated
        for symbol, node in other.members.items():
            if (existing := self.members.setdefault(symbol, node)) is not node:
                pending.append((existing, node))

    def pattern(self, member_patterns: list[str]) -> str:
        """Build the group's expression from the expressions of its members."""
        inner = (
            member_patterns[0]
            if len(member_patterns) == 1
            else "".join(f"({p})?" for p in member_patterns)
        )
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


class _AlignmentCursor(deque):
    """Queue of one wrapper's groups that remain to be aligned. Groups are only ever popped from the left."""

    # Positions of each symbol, counted from the right. Built lazily, and only for long queues.
    _places: dict[str, list[int]] | None = None

    def steps_to(self, group: Group) -> float:
        """Return the offset of the first group sharing a symbol with ``group``, or ``inf``. Lookahead is unbounded."""
        if len(self) <= FEW_GROUPS:
            return next(
                (
                    offset
                    for offset, candidate in enumerate(self)
                    if candidate.meets(group)
                ),
                inf,
            )
        if self._places is None:
            self._places = defaultdict(list)
            for position, candidate in enumerate(reversed(self)):
                for symbol in candidate.members:
                    self._places[symbol].append(position)
        offset = inf
        for symbol in group.members:
            if remaining := bisect_left(self._places[symbol], len(self)):
                offset = min(
                    offset, len(self) - 1 - self._places[symbol][remaining - 1]
                )
        return offset


class _Alignment:
    """Aligns the groups of two elements and appends matching node pairs to ``pending``."""

    __slots__ = ("_merged", "_pending", "_last_place", "_n_indexed")

    def __init__(self, pending: PendingPairs):
        self._merged = []
        self._pending = pending
        self._last_place = {}
        self._n_indexed = 0

    def of(self, left: _AlignmentCursor, right: _AlignmentCursor) -> list[Group]:
        merged = self._merged
        while left or right:
            if left and right and left[0].meets(right[0]):
                merged.append(left.popleft())
                merged[-1].optional |= right[0].optional
                merged[-1].absorb(right.popleft(), self._pending)
            else:
                side = (
                    left
                    if _skip_distance(left, right) <= _skip_distance(right, left)
                    else right
                )
                self._add_surplus(side.popleft(), side)
            if merged[-1].repeated:
                while side := next(
                    (
                        side
                        for side in (left, right)
                        if side and side[0].meets(merged[-1])
                    ),
                    None,
                ):
                    merged[-1].absorb(side.popleft(), self._pending)
        return merged

    def _add_surplus(self, unmatched: Group, remaining: _AlignmentCursor) -> None:
        """Merge ``unmatched`` into a repeated group if it starts a repeat of the last groups; else make it optional."""
        merged = self._merged
        start = self._last_meeting(unmatched)
        tail = range(start + 1, len(merged))
        required = (
            merged[index]
            for index in tail
            if not merged[index].optional and not merged[index].repeated
        )
        if start < 0 or any(
            remaining.steps_to(group) >= len(tail) for group in required
        ):
            unmatched.optional = True
            merged.append(unmatched)
            return
        merged[start].optional, merged[start].repeated = (
            all(group.optional for group in merged[start:]),
            True,
        )
        for group in [*merged[start + 1 :], unmatched]:
            merged[start].absorb(group, self._pending)
        del merged[start + 1 :]
        self._n_indexed = start

    def _last_meeting(self, group: Group) -> int:
        """Return the index of the last merged group sharing a symbol with ``group``, or -1. Lookback is unbounded."""
        for index in range(self._n_indexed, len(self._merged)):
            self._last_place.update(dict.fromkeys(self._merged[index].members, index))
        # The last group may still gain members, so it is reindexed on the next call.
        self._n_indexed = max(len(self._merged) - 1, 0)
        return max(self._last_place.get(symbol, -1) for symbol in group.members)


def _skip_distance(side: _AlignmentCursor, other: _AlignmentCursor) -> float:
    """Count the groups ``side`` must skip to match the head of ``other``.

    The side with the smaller distance holds the unmatched group.
    """
    if not side or not other:
        return 0 if side else inf
    return side.steps_to(other[0])


def _group_children(children: list[Node]) -> list[Group]:
    groups = []
    for child in children:
        if (
            groups
            and child.symbol in groups[-1].members
            and get_tag(child.symbol) in ITEM_TAGS
        ):
            groups[-1].members[child.symbol].merge(child)
            groups[-1].repeated = True
        else:
            groups.append(Group({child.symbol: child}))
    return groups


def _wildcard_symbol(symbol: str) -> str:
    """Return the wildcard that replaces a rare symbol, preserving its tag and any boilerplate or hint marker."""
    marker = f" {symbol[-1]}" if symbol.endswith((FURNITURE_MARK, HINT_MARK)) else ""
    return f"{get_tag(symbol)} *{marker}"


def _collapse_rare_labels(groups: list[Group], pending: PendingPairs) -> list[Group]:
    """If there are many rare labels, replace them with wildcards and merge adjacent wildcard-only groups."""

    def is_rare(node: Node) -> bool:
        return node.count < MIN_PAGES_FOR_TEMPLATE and " " in node.symbol

    def is_wildcard_only(group: Group) -> bool:
        return all("*" in symbol for symbol in group.members)

    if (
        sum(is_rare(node) for group in groups for node in group.members.values())
        <= MANY_LABELS
    ):
        return groups
    collapsed = []
    for group in groups:
        nodes, group.members = group.members.values(), {}
        for node in nodes:
            node.symbol = (
                _wildcard_symbol(node.symbol) if is_rare(node) else node.symbol
            )
            group.absorb(Group({node.symbol: node}), pending)
        if collapsed and is_wildcard_only(collapsed[-1]) and is_wildcard_only(group):
            collapsed[-1].optional = collapsed[-1].repeated = True
            collapsed[-1].absorb(group, pending)
        else:
            collapsed.append(group)
    return collapsed
