"""The array arithmetic behind neighbour search: cutting space into cells, and searching within one of them."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np

BATCH_SIZE = 160
# So many batches of points give a batch of queries its first limits.
INITIAL_PROBES = 4
VISITS_AT_ONCE = 1 << 15
# Estimates of squared distances are trusted to this share of the squares involved.
ESTIMATE_ERROR = 1e-12
MIXED = np.iinfo(np.int64).min
METRICS = EUCLIDEAN, MANHATTAN = ("euclidean", "manhattan")


class Pairs(NamedTuple):
    """Row numbers of queries and of points, with the distance between them."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray

    def smallest(self, n_queries: int, k: int) -> np.ndarray:
        """Each query's ``k`` shortest distances in ascending order, filled up with infinity."""
        order = np.lexsort((self.distance, self.query))
        query = self.query[order]
        rank = np.arange(len(order)) - np.searchsorted(query, query)
        table = np.full((n_queries, k), np.inf)
        table[query[rank < k], rank[rank < k]] = self.distance[order][rank < k]
        return table

    def kth(self, n_queries: int, k: int) -> np.ndarray:
        """From a search for ``k`` points, each query's distance to the last of them; infinite if it found fewer."""
        farthest = np.zeros(n_queries)
        np.maximum.at(farthest, self.query, self.distance)
        return np.where(
            np.bincount(self.query, minlength=n_queries) >= k, farthest, np.inf
        )


def distances(a: np.ndarray, b: np.ndarray, metric: str = EUCLIDEAN) -> np.ndarray:
    """Distances along the last axis. The fixed order of the sum makes equal pairs tie in every task."""
    if metric == MANHATTAN:
        return sum(np.abs(a[..., axis] - b[..., axis]) for axis in range(a.shape[-1]))
    return np.sqrt(
        sum((a[..., axis] - b[..., axis]) ** 2 for axis in range(a.shape[-1]))
    )


@dataclass(frozen=True)
class CellTree:
    """A k-d tree whose leaves, the cells, cover all of space. Cells with close numbers lie close together.

    The arrays describe the nodes. The children of a node are ``child`` and ``child + 1``; a leaf has a ``cell``.
    ``side`` is the one label that all points under a node share, or ``MIXED``.
    """

    lower: np.ndarray
    upper: np.ndarray
    child: np.ndarray
    cell: np.ndarray
    side: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, n_cells: int) -> "CellTree":
        """Cut at quantiles of the widest axis, so that up to ``n_cells`` cells share the sample evenly."""
        lower, upper = (
            np.full((2 * n_cells, sample.shape[1]), end) for end in (-np.inf, np.inf)
        )
        child = np.full(2 * n_cells, -1)
        cell = np.full(2 * n_cells, -1)
        pending = [(0, sample, n_cells)]
        n_nodes = 1
        n_leaves = 0
        while pending:
            node, points, wanted = pending.pop()
            cut = (
                next(_balanced_splits(points, wanted // 2 / wanted), None)
                if wanted > 1
                else None
            )
            if cut is None:
                cell[node], n_leaves = n_leaves, n_leaves + 1
                continue
            axis, value, below = cut
            left, right = n_nodes, n_nodes + 1
            child[node], n_nodes = left, n_nodes + 2
            lower[[left, right]], upper[[left, right]] = lower[node], upper[node]
            upper[left, axis] = lower[right, axis] = value
            pending += [
                (right, points[~below], wanted - wanted // 2),
                (left, points[below], wanted // 2),
            ]
        return cls(
            lower[:n_nodes],
            upper[:n_nodes],
            child[:n_nodes],
            cell[:n_nodes],
            np.full(n_nodes, MIXED),
        )

    @property
    def n_cells(self) -> int:
        return int(self.cell.max()) + 1

    def with_sides(self, cell_sides: np.ndarray) -> "CellTree":
        """The same tree, knowing each cell's sole label. Lookups then skip the cells of the query's own label."""
        side = cell_sides[self.cell]
        for node in np.flatnonzero(self.cell < 0)[::-1]:
            left, right = side[self.child[node] :][:2]
            side[node] = left if left == right else MIXED
        return replace(self, side=side)

    def home(
        self, positions: np.ndarray, sides: np.ndarray | None = None
    ) -> np.ndarray:
        """The cell of each position, or a cell close to it if that one holds only the position's own side."""
        node = np.zeros(len(positions), dtype=int)
        while len(rows := np.flatnonzero(self.cell[node] < 0)):
            left = self.child[node[rows]]
            go_right = (positions[rows] > self.upper[left]).any(axis=1)
            if sides is not None:
                go_right ^= self.side[left + go_right] == sides[rows]
            node[rows] = left + go_right
        return self.cell[node].astype(np.int32)

    def clearance(self, positions: np.ndarray, cell: int) -> np.ndarray:
        """How far positions inside a cell are from its nearest wall."""
        (node,) = np.flatnonzero(self.cell == cell)
        return np.minimum(
            positions - self.lower[node], self.upper[node] - positions
        ).min(axis=1)

    def within(
        self, positions: np.ndarray, radius: np.ndarray, sides: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and cells of all cases in which a cell reaches within a row's radius."""
        rows = np.arange(len(positions))
        node = np.zeros(len(positions), dtype=int)
        found = []
        while len(rows):
            gap = _squared_box_distance(
                positions[rows], positions[rows], self.lower[node], self.upper[node]
            )
            reached = gap <= radius[rows] ** 2 * (1 + ESTIMATE_ERROR)
            if sides is not None:
                reached &= self.side[node] != sides[rows]
            leaf = reached & (self.cell[node] >= 0)
            inner = reached & (self.cell[node] < 0)
            found.append((rows[leaf], self.cell[node[leaf]].astype(np.int32)))
            rows = np.repeat(rows[inner], 2)
            node = (self.child[node[inner], None] + [0, 1]).ravel()
        return tuple(np.concatenate(part) for part in zip(*found))


def closest_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    radius: np.ndarray | None = None,
    cores: tuple[np.ndarray, np.ndarray] | None = None,
    sides: tuple[np.ndarray, np.ndarray] | None = None,
    metric: str = EUCLIDEAN,
) -> Pairs:
    """Each query's ``k`` nearest points within its radius, and all points that tie with the last of them.

    With ``cores``, of the queries and of the points, a distance counts as at least the core of either end.
    With ``sides``, a query only sees points of other sides.

    Queries and points are taken in compact batches. The few batches of points around a batch of queries limit how
    far each query has to look. Each batch of points is then visited by just the queries that it lies within reach
    of. A matrix product estimates their distances, and only the pairs that pass are measured exactly. No metric is
    shorter than the straight line, so the straight gap to a batch or a cell rules it out for all of them.
    """
    groups = list(_spatial_batches(points))
    lower, upper = (
        np.array([end(points[group], axis=0) for group in groups])
        for end in (np.min, np.max)
    )
    middles = [_median_position(points[group]) for group in groups]
    allowed = np.full(len(queries), np.inf) if radius is None else radius**2

    def by_the_rules(
        values: np.ndarray, query: np.ndarray, point: np.ndarray, power: int
    ) -> np.ndarray:
        if cores is not None:
            values = np.maximum(
                np.maximum(values, cores[0][query] ** power), cores[1][point] ** power
            )
        return (
            values
            if sides is None
            else np.where(sides[0][query] == sides[1][point], np.inf, values)
        )

    def visits_of(batch: np.ndarray) -> _BatchPlan:
        own = queries[batch]
        origin = _median_position(own)
        nearest_first, n_tried, limit = (
            np.argsort(_squared_box_distance(origin, origin, lower, upper)),
            0,
            np.inf,
        )
        while np.isinf(limit).any() and n_tried < len(groups):
            n_tried = max(4 * n_tried, INITIAL_PROBES)
            near = np.concatenate([groups[group] for group in nearest_first[:n_tried]])
            squares = _estimated_squares(own - origin, points[near] - origin, metric)
            limit = np.minimum(
                np.abs(
                    _kth_smallest(by_the_rules(squares, batch[:, None], near, 2), k)
                ),
                allowed[batch],
            )
        limit = _with_error_margin(limit, own - origin)

        chosen = np.flatnonzero(
            _squared_box_distance(own.min(axis=0), own.max(axis=0), lower, upper)
            <= limit.max()
        )
        column, row = np.nonzero(
            _squared_box_distance(own, own, lower[chosen, None], upper[chosen, None])
            <= limit
        )
        return _BatchPlan(batch, limit, row, chosen[column])

    def passing(
        visitors: np.ndarray, limit: np.ndarray, group: int
    ) -> tuple[np.ndarray, np.ndarray]:
        near = groups[group]
        own = queries[visitors] - middles[group]
        passed = (
            _estimated_squares(own, points[near] - middles[group], metric)
            <= _with_error_margin(limit, own)[:, None]
        )
        if sides is not None:
            passed &= sides[0][visitors, None] != sides[1][near]
        row, column = np.divmod(np.flatnonzero(passed), len(near))
        return row, near[column]

    def nearest(batch: np.ndarray, row: np.ndarray, point: np.ndarray) -> Pairs:
        query = batch[row]
        distance = by_the_rules(
            distances(queries[query], points[point], metric), query, point, 1
        )
        place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(batch)))[row]
        table = np.full((len(batch), place.max(initial=0) + 1), np.inf)
        table[row, place] = distance
        kept = distance <= _kth_smallest(table, k)[row]
        return Pairs(query[kept], point[kept], distance[kept])

    def search(planned: list[_BatchPlan]) -> Iterator[Pairs]:
        batches, limits, rows, visited = zip(*planned)
        firsts = np.cumsum([0, *map(len, batches)])
        rows = np.concatenate([row + first for row, first in zip(rows, firsts)])
        asking, limit, visited = map(np.concatenate, (batches, limits, visited))
        by_group = np.argsort(visited, kind="stable")
        numbers, starts = np.unique(visited[by_group], return_index=True)
        found = [(rows[:0], rows[:0])]
        for group, visitors in zip(numbers, np.split(rows[by_group], starts[1:])):
            row, point = passing(asking[visitors], limit[visitors], group)
            found.append((visitors[row], point))
        row, point = map(np.concatenate, zip(*found))
        by_row = row.astype(np.min_scalar_type(len(asking))).argsort(kind="stable")
        for batch, first, own in zip(
            batches, firsts, np.split(by_row, row[by_row].searchsorted(firsts[1:-1]))
        ):
            yield nearest(batch, row[own] - first, point[own])

    parties = _chunk_batch_plans(map(visits_of, _spatial_batches(queries)))
    return Pairs(*map(np.concatenate, zip(*chain.from_iterable(map(search, parties)))))


class _BatchPlan(NamedTuple):
    """A ``batch`` of queries with the squared ``limit`` of each, and which ``row`` of it has to see which ``group``."""

    batch: np.ndarray
    limit: np.ndarray
    row: np.ndarray
    group: np.ndarray


def _chunk_batch_plans(planned: Iterator[_BatchPlan]) -> Iterator[list[_BatchPlan]]:
    """Consecutive batches with about ``VISITS_AT_ONCE`` visits, which bounds the pairs that are held at a time."""
    party, n_visits = [], 0
    for visits in planned:
        if n_visits >= VISITS_AT_ONCE:
            yield party
            party, n_visits = [], 0
        party.append(visits)
        n_visits += len(visits.row)
    yield party


def _median_position(positions: np.ndarray) -> np.ndarray:
    return np.sort(positions, axis=0)[len(positions) // 2]


def _with_error_margin(limit: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Squared limits that allow for the error of estimates, given the queries' offsets from the origin of those."""
    return limit + ESTIMATE_ERROR * (limit + np.einsum("ij,ij->i", offsets, offsets))


def _estimated_squares(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    """All squared distances, the Euclidean ones by one matrix product. The error grows with the rows' lengths."""
    if metric != EUCLIDEAN:
        return distances(a[:, None], b, metric) ** 2
    left = np.column_stack([-2 * a, np.einsum("ij,ij->i", a, a), np.ones(len(a))])
    return left @ np.column_stack([b, np.ones(len(b)), np.einsum("ij,ij->i", b, b)]).T


def _kth_smallest(table: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(table, k - 1, axis=1)[:, k - 1]
        if k <= table.shape[1]
        else np.full(len(table), np.inf)
    )


def _balanced_splits(
    points: np.ndarray, share: float
) -> Iterator[tuple[int, float, np.ndarray]]:
    """Cuts with about ``share`` of the points below, widest axis first. Tied values can rule an axis out."""
    for axis in np.argsort(-points.std(axis=0)):
        value = np.quantile(points[:, axis], share)
        below = points[:, axis] <= value
        if below.mean() < 0.9:
            yield axis, value, below


def _spatial_batches(positions: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers in small batches of rows that lie close together."""
    pending = [np.arange(len(positions))]
    while pending:
        rows = pending.pop()
        if len(rows) <= BATCH_SIZE:
            yield rows
            continue
        part, half = positions[rows], len(rows) // 2
        rows = rows[np.argpartition(part[:, part.std(axis=0).argmax()], half)]
        pending += [rows[:half], rows[half:]]


def _squared_box_distance(
    lower_a: np.ndarray, upper_a: np.ndarray, lower_b: np.ndarray, upper_b: np.ndarray
) -> np.ndarray:
    """The squared distance between boxes, 0 if they touch."""
    return sum(
        np.maximum(
            np.maximum(
                lower_b[..., axis] - upper_a[..., axis],
                lower_a[..., axis] - upper_b[..., axis],
            ),
            0,
        )
        ** 2
        for axis in range(lower_a.shape[-1])
    )
