"""Batch text encoding with a tokenizer file from the ``tokenizers`` library."""

import json
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lapflow.llm.batches import (
    split_distinct_chunks,
    gather_ids_by_text,
    lengths_to_offsets,
    split_by_weight,
    to_utf8_buffer,
)

CHUNKS_PER_BATCH = 1 << 18
BYTES_PER_CALL = 2048
GAPS, STOPS = b" \n", b".,;:!?"


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges whitespace or punctuation with the preceding word, so texts are split
    at word boundaries and each distinct word in a batch is encoded once. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(tokenizer_json))

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

        # Whitespace lookup table, indexed by a character's last two bytes. There is no whitespace above U+3000.
        self._may_be_blank = np.zeros((256, 256), bool)
        for whitespace in (
            chr(code_point).encode()
            for code_point in range(0x3001)
            if chr(code_point).isspace()
        ):
            self._may_be_blank[
                whitespace[-2] if len(whitespace) > 1 else slice(None), whitespace[-1]
            ] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, in input order."""
        if not self._by_words:
            yield from (np.array(self._ids(text.as_py()), np.int32) for text in texts)
            return
        data, offsets = to_utf8_buffer(texts)
        split_mask = _byte_membership_mask(data, GAPS + STOPS)
        positions = np.flatnonzero(split_mask)
        split_mask[positions] = self._ends_a_word(data, positions)
        chunks, chunk_indices, chunk_counts = split_distinct_chunks(
            data, offsets, split_mask
        )
        ids_by_chunk = self._chunk_ids(chunks)
        chunk_offsets = lengths_to_offsets(chunk_counts)
        for start, stop in split_by_weight(chunk_counts, CHUNKS_PER_BATCH):
            for ids in gather_ids_by_text(
                ids_by_chunk,
                chunk_indices[chunk_offsets[start] : chunk_offsets[stop]],
                chunk_counts[start:stop],
            ):
                yield ids.values.to_numpy()

    def _ends_a_word(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return whether the text can be split before each byte position without changing its token ids."""
        second_last, last, following = (
            data.take(positions - lag, mode="clip") for lag in (2, 1, 0)
        )
        starts_whitespace = (
            _byte_membership_mask(following, GAPS)
            & ~self._may_be_blank[second_last, last]
        )
        return starts_whitespace | _byte_membership_mask(
            following, STOPS
        ) & _byte_membership_mask(last, ascii_letters.encode())

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk.

        Adjacent chunks share a tokenizer call when the boundary between them is a safe split point. The resulting
        ids are mapped back to their chunks by byte offset.
        """
        data, offsets = to_utf8_buffer(chunks)
        lengths = pc.binary_length(chunks).to_numpy()
        starts = offsets[:-1]
        can_merge = self._ends_a_word(data, starts)
        can_merge[[start for start, _ in split_by_weight(lengths, BYTES_PER_CALL)]] = (
            False
        )
        segments = (
            part.tobytes().decode() for part in np.split(data, starts[~can_merge][1:])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, segments)), np.int32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError("the tokenizer's vocabulary does not cover every byte")
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)


def _byte_membership_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        bytearray(data).translate(bytes(byte in characters for byte in range(256))),
        bool,
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def respects_word_boundaries(token: dict) -> bool:
        is_plain = token["content"].isascii() and set(GAPS + STOPS).isdisjoint(
            token["content"].encode()
        )
        return is_plain and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(respects_word_boundaries, config.get("added_tokens", [])))
    )
