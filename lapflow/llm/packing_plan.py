"""Plan which piece lengths share a sequence, using histogram-based bin packing (Krell et al., 2021).

The cost depends on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Minimum gain, in pieces, for a combination to enter the active set. Counts are rounded afterwards.
MIN_GAIN = 0.01
# Rounding-error tolerance for gains (relative to the largest count) and for linear dependence on the active set.
TOLERANCE = 1e-8


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times. ``content`` maps each piece length to its count in the sequence."""

    content: dict[int, int]
    repeats: int

    @property
    def n_tokens(self) -> int:
        return sum(length * count for length, count in self.content.items())


@dataclass(frozen=True)
class PackingPlan:
    """A mapping from a piece's global rank by length to its position in the packed sequences.

    Consecutive ranks are grouped into batches. Each batch starts at rank ``first_rank`` and global token offset
    ``first_token``, and puts ``abreast`` adjacent pieces in each of a run of consecutive sequences.
    ``solved_share`` is the fraction of all tokens placed by the least-squares solver.
    """

    window: int
    first_rank: np.ndarray
    first_token: np.ndarray
    abreast: np.ndarray
    solved_share: float

    @classmethod
    def solve(
        cls, histogram: np.ndarray, depth: int, cut_to_fill: bool
    ) -> "PackingPlan":
        """Build a plan for ``histogram[n]`` pieces of length n, from 0 to the window size. ``histogram[0]`` must be 0.

        With ``cut_to_fill``, the pieces of all underfilled sequences are concatenated into one stream instead.
        """
        window = len(histogram) - 1
        remaining = histogram.astype(np.int64)
        combinations = enumerate_exact_fills(np.flatnonzero(histogram), window, depth)
        nnls_patterns = list(
            _pack_rounded_counts(
                combinations, solve_nnls_counts(combinations, histogram), remaining
            )
        )
        patterns = [*nnls_patterns, *_pack_greedily(remaining, window)]
        if cut_to_fill:
            stream_counts = Counter()
            for content, repeats in (
                pattern for pattern in patterns if pattern.n_tokens < window
            ):
                stream_counts.update(
                    {length: count * repeats for length, count in content.items()}
                )
            patterns = [
                *(pattern for pattern in patterns if pattern.n_tokens == window),
                PackingPattern(stream_counts, 1),
            ]

        batches, n_sequences = [], 0
        for content, repeats in patterns:
            token_offset = n_sequences * window
            for length, count in content.items():
                batches.append((length, token_offset, count, count * repeats))
                token_offset += length * count
            n_sequences += repeats
        _, first_token, pieces_per_sequence, batch_sizes = (
            np.array(sorted(batches), np.int64).reshape(-1, 4).T
        )
        n_solved = sum(p.n_tokens * p.repeats for p in nnls_patterns)
        n_tokens = int(histogram @ np.arange(window + 1))
        return cls(
            window,
            np.cumsum(batch_sizes) - batch_sizes,
            first_token,
            pieces_per_sequence,
            n_solved / max(n_tokens, 1),
        )

    def first_tokens(self, ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each piece's global token offset, counting every sequence as a full window."""
        batch = np.searchsorted(self.first_rank, ranks, side="right") - 1
        sequence, slot = np.divmod(ranks - self.first_rank[batch], self.abreast[batch])
        return self.first_token[batch] + sequence * self.window + slot * lengths


def enumerate_exact_fills(lengths: np.ndarray, window: int, depth: int) -> np.ndarray:
    """Return every combination of up to ``depth`` lengths that sums to ``window``, as descending, zero-padded rows."""
    choices = np.r_[0, lengths]
    prefixes = np.full((1, 1), window)
    capacity = np.array([window])
    for n_open_slots in range(depth, 1, -1):
        is_feasible = (choices <= np.minimum(prefixes[:, -1], capacity)[:, None]) & (
            choices * n_open_slots >= capacity[:, None]
        )
        row, choice = np.nonzero(is_feasible)
        prefixes = np.column_stack([prefixes[row], choices[choice]])
        capacity = capacity[row] - choices[choice]
    return np.column_stack([prefixes[:, 1:], capacity])[np.isin(capacity, choices)]


def solve_nnls_counts(
    combinations: np.ndarray, histogram: np.ndarray, least_gain: float = MIN_GAIN
) -> np.ndarray:
    """Return the count of each combination that best fits the histogram, by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. The solution has no more combinations than there are lengths, so little
    is lost by rounding. The inverse Gram matrix is updated incrementally as combinations enter and leave the set.
    """
    n_bins = len(histogram)
    lengths_by_slot = np.ascontiguousarray(combinations.T)
    active, counts, gram_inv, n = (
        np.zeros(n_bins, np.intp),
        np.zeros(n_bins),
        np.zeros((n_bins, n_bins)),
        0,
    )

    def compute_residual() -> np.ndarray:
        fitted = np.bincount(
            combinations[active[:n]].ravel(),
            np.repeat(counts[:n], len(lengths_by_slot)),
            n_bins,
        )
        return np.r_[0.0, histogram[1:] - fitted[1:]]

    def solve_unconstrained(target: np.ndarray) -> np.ndarray:
        """Return the least-squares counts of the active combinations for ``target``. Counts may be negative."""
        return np.einsum(
            "ij,j->i", gram_inv[:n, :n], target[combinations[active[:n]]].sum(axis=1)
        )

    squared_error = np.inf
    while (
        len(combinations)
        and (residual := compute_residual()) @ residual < squared_error
    ):
        squared_error = residual @ residual
        gains = sum(residual[lengths] for lengths in lengths_by_slot)
        best = gains.argmax()
        column = np.r_[0.0, np.bincount(combinations[best], minlength=n_bins)[1:]]
        update_vector = np.append(solve_unconstrained(column), -1)
        schur_complement = (
            column @ column
            - column[combinations[active[:n]]].sum(axis=1) @ update_vector[:-1]
        )
        if (
            gains[best] <= max(least_gain, TOLERANCE * histogram.max())
            or schur_complement < TOLERANCE
        ):
            break
        active[n], counts[n], gram_inv[n], gram_inv[:, n], n = best, 0, 0, 0, n + 1
        gram_inv[:n, :n] += np.outer(update_vector, update_vector / schur_complement)
        while True:
            step = solve_unconstrained(compute_residual())
            step_limits = np.divide(
                counts[:n], -step, out=np.full(n, np.inf), where=step < 0
            )
            blocking = step_limits.argmin()
            counts[:n] += min(step_limits[blocking], 1) * step
            if step_limits[blocking] >= 1:
                break
            gram_inv[:n, :n] -= np.outer(
                gram_inv[blocking, :n],
                gram_inv[blocking, :n] / gram_inv[blocking, blocking],
            )
            n -= 1
            active[blocking], counts[blocking], gram_inv[blocking] = (
                active[n],
                counts[n],
                gram_inv[n],
            )
            gram_inv[:, blocking] = gram_inv[:, n]
    return np.bincount(active[:n], np.maximum(counts[:n], 0), len(combinations))


def _pack_rounded_counts(
    combinations: np.ndarray, counts: np.ndarray, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Allocate each combination up to its rounded count, limited by ``remaining``, which is updated in place."""
    nonzero_rows = np.flatnonzero(counts)
    for row in nonzero_rows[np.argsort(-counts[nonzero_rows], kind="stable")]:
        pattern = _allocate_pattern(
            Counter(filter(None, combinations[row].tolist())),
            remaining,
            round(counts[row]),
        )
        if pattern.repeats:
            yield pattern


def _pack_greedily(remaining: np.ndarray, window: int) -> Iterator[PackingPattern]:
    """Pack all ``remaining`` pieces longest-first, repeating each pattern as often as possible. Mutates ``remaining``."""
    while remaining.any():
        content, capacity, max_length = {}, window, window
        while len(
            candidate_lengths := np.flatnonzero(
                remaining[: min(capacity, max_length) + 1]
            )
        ):
            length = int(candidate_lengths[-1])
            content[length] = min(int(remaining[length]), capacity // length)
            capacity = capacity - length * content[length]
            max_length = length - 1
        yield _allocate_pattern(content, remaining, int(remaining.max()))


def _allocate_pattern(
    content: dict[int, int], remaining: np.ndarray, max_repeats: int
) -> PackingPattern:
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in content.items()),
    )
    remaining[list(content)] -= [count * repeats for count in content.values()]
    return PackingPattern(content, repeats)
