"""Utilities for processing Arrow text batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import cloudpickle

import lapflow

# Serialise functions by value with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(lapflow)

SPACE, NEWLINE = b" \n"


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, stop)`` ranges, each with a total weight of at most ``limit`` plus its first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(weights)])


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of up to roughly ``max_bytes`` of text. Individual texts are never split."""
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks, so an idle one would otherwise retain Arrow's peak memory allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the texts in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_distinct_chunks(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Split texts before each byte flagged in ``split_mask`` and dictionary-encode the chunks.

    Returns the distinct chunks, the dictionary index of each chunk, and the chunk count of each text.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    encoded = chunks.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(bounds, offsets.astype(np.int32))),
    )


def gather_ids_by_text(
    ids_by_chunk: pa.ListArray, chunk_indices: np.ndarray, chunk_counts: np.ndarray
) -> pa.ListArray:
    """Look up the ids for ``chunk_indices`` and concatenate them per text, given each text's chunk count."""
    gathered = ids_by_chunk.take(chunk_indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(lengths_to_offsets(chunk_counts)), gathered.values
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text or byte string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(values),
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers, as 16-bit values if they all fit and byte-shuffled by significance otherwise."""
    if values.max(initial=0) < 1 << 16:
        return b"\2" + zstandard.compress(values.astype("<u2").tobytes(), 1)
    return b"\4" + zstandard.compress(
        np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_integers``."""
    data = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    if packed[0] == 2:
        return data.view("<u2").astype("<u4")
    return np.stack(data.reshape(4, -1), axis=1).view("<u4").ravel()
