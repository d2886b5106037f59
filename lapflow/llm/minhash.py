"""Compute word n-gram sets and their MinHash LSH band hashes for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapflow.llm.batches import hash_values, lengths_to_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for near-duplicate detection with MinHash LSH.

    Two texts match if their sets of ``words``-word n-grams have a Jaccard similarity of at least ``threshold``.
    A pair exactly at the threshold is detected with probability ``recall``, and more similar pairs with much higher
    probability. A signature uses at most ``max_hashes`` MinHash values.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    seed: int = 42

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` that meet the recall with the most rows per band, minimising false positives."""
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                f"need words >= 1, 0 < threshold <= 1 and 0 < recall < 1: {self}"
            )
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows
            bands = (
                ceil(log(1 - self.recall) / log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def build_ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams.

    Texts are lower-cased and split on whitespace. A text with fewer than ``ngram_size`` words, including an empty
    one, produces a single n-gram of all its words.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = word_lists.flatten().dictionary_encode()
    n_words = pc.list_value_length(word_lists).to_numpy()

    # Zero-pad each text so that short texts still form an n-gram and no n-gram crosses a text boundary.
    padded_hashes = np.insert(
        hash_values(encoded.dictionary)[encoded.indices.to_numpy()],
        np.repeat(np.cumsum(n_words), ngram_size),
        0,
    )
    ngrams = np.zeros(len(padded_hashes) - ngram_size + 1, np.uint64)
    for shift in range(ngram_size):
        ngrams = _mix_bits(ngrams + padded_hashes[shift : shift + len(ngrams)])

    starts = lengths_to_offsets(n_words + ngram_size)[:-1]
    counts = np.maximum(n_words - ngram_size + 1, 1)
    return [
        _sorted_distinct(ngrams[start : start + count])
        for start, count in zip(starts, counts)
    ]


def compute_band_hashes(sets: list[np.ndarray], config: JaccardConfig) -> np.ndarray:
    """Return the LSH band hashes, with one row per set and one column per band.

    Each hash is salted with its band index, so hashes from different bands collide only by chance.
    """
    bands, rows = config.banding()
    multipliers = (
        np.random.default_rng(config.seed).integers(
            1 << 32, size=(bands, rows), dtype=np.uint32
        )
        | 1
    )
    ngrams, starts = (
        np.concatenate(sets).astype(np.uint32),
        lengths_to_offsets([len(ngrams) for ngrams in sets])[:-1],
    )
    hashes = np.tile(np.arange(bands, dtype=np.uint64) << np.uint64(32), (len(sets), 1))
    permuted = np.empty_like(ngrams)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(ngrams, multiplier, out=permuted), starts
        )
        hashes[:, band] = _mix_bits(hashes[:, band] + min_hashes)
    return hashes.view(np.int64)


def count_intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, block_size: int = 2048
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set. Counts for self-pairs are not valid.

    Only n-grams that occur in multiple sets can contribute. They form the columns of a binary incidence matrix,
    which is processed ``block_size`` columns at a time.
    """
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams, kind="stable")
    set_indices = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets])[
        order
    ]
    is_duplicate = np.append(False, np.diff(ngrams[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(left), len(right)))
    block_starts = np.flatnonzero(np.diff(columns // block_size, prepend=-1))
    for start, stop in pairwise([*block_starts, len(columns)]):
        block_columns = columns[start:stop] % block_size
        incidence = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        incidence[set_indices[start:stop], block_columns] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]
