"""SentencePiece encoding and decoding. Encoding uses a sharded lookup table of the corpus's distinct chunks.

A chunk is a run of whitespace markers plus the following word. If no piece in the model crosses a chunk boundary,
a text's token ids are the concatenation of its chunks' ids, so each distinct chunk only needs to be tokenized once.
For models that encode newlines with byte fallback, a newline also starts a chunk.

1. Reduce each block of texts to its distinct chunks and a layout that maps each position to a chunk.
2. Shuffle the distinct chunks to the lookup table shard that owns them, and tokenize them there.
3. Shuffle the ids back to the requesting blocks, and join them to the layout by position.

One row per word would shuffle many times the corpus size and be heavily skewed towards a few frequent words.
Instead, a block requests each word once, and all of its requests to a shard are batched into one compressed row.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lapflow.llm.batches import (
    NEWLINE,
    SPACE,
    limit_batch_bytes,
    split_distinct_chunks,
    hash_values,
    gather_ids_by_text,
    lengths_to_offsets,
    pack_integers,
    split_by_weight,
    unpack_integers,
)
from lapflow.llm.rows import valid_utf8_text
from lapflow.runtime import spool

SPACE_MARKER = "▁"
# Appending these fields to a serialized model disables its normaliser: no character map, no added or dropped spaces.
IDENTITY_NORMALISER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
BLOCK_BYTES = 40 << 20
CHUNKS_PER_BATCH = 1 << 18
REQUEST_COMPRESSION_LEVEL = 9
# Memory budget for a shard's lookup table, in blocks of text. Each entry costs a fixed overhead plus its chunk and ids.
BLOCKS_PER_SHARD = 4
ENTRY_BYTES, ENTRY_BYTES_PER_BYTE = 128, 3
# Sampling this many words per shard estimates the lookup table size with about 3% error.
WORDS_PER_SHARD = 1024


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = False,
    add_eos: bool = True,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates, matching SentencePiece on the full text.

    Null or empty text yields only the requested BOS and EOS ids. The model file is read on the driver. Raises
    ``ValueError`` if the model's pieces can span words or the model lacks a requested special id.
    ``round_trip`` adds ``decoded``, the result of ``decode_pieces``, without a second Python worker per task.
    """
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    (bos_ids, eos_ids), start_bytes = _validate_and_get_special_ids(
        processor, add_bos, add_eos
    ), _get_chunk_start_bytes(processor)
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    n_blocks = ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
    )
    n_shards = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = 2 * max(n_blocks, n_shards)
    # One shard per block is enough even if every word is unique. Fewer shards give larger requests that compress better.
    if n_blocks > n_shards:
        n_shards = max(
            n_shards,
            min(
                n_blocks,
                estimate_shard_count(
                    texts, start_bytes, BLOCKS_PER_SHARD * block_bytes
                ),
            ),
        )

    blocks = spool(_split_into_blocks(texts, model, start_bytes, block_bytes, n_shards))
    requests = blocks.filter(F.col("shard").isNotNull()).select(
        "block", "shard", "chunks"
    )
    layouts = blocks.filter(F.col("shard").isNull()).drop("shard", "chunks")
    responses = _encode_chunks(requests.repartitionById(n_shards, "shard"), model)
    # Blocks are few and large, so hash partitioning would cause skew. Assign them round-robin instead.
    partition_id = F.pmod(
        F.shiftright("block", 32) + F.col("block") % (1 << 32), F.lit(n_partitions)
    ).cast("int")
    combined = layouts.unionByName(responses, allowMissingColumns=True).repartitionById(
        n_partitions, partition_id
    )
    decoder_model = model if round_trip else None
    return _assemble_ids(
        combined.sortWithinPartitions("block", F.asc_nulls_first("shard")),
        bos_ids,
        eos_ids,
        decoder_model,
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text, dropping BOS and EOS ids. Null input returns null."""
    model = Path(model_path).read_bytes()

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        yield from (_decode_ids(processor, array) for array in arrays)

    return F.arrow_udf(decode, "string")(ids)


def estimate_shard_count(
    texts: DataFrame, start_bytes: list[int], shard_bytes: int
) -> int:
    """Estimate how many shards of ``shard_bytes`` are needed for the distinct words in ``text``, split at ``start_bytes``.

    Words are sampled by hash with probability proportional to their entry size, then weighted by the inverse of that
    probability. Only the sample is shuffled, and it scales with the vocabulary rather than the corpus.
    """
    text = F.col("text")
    sample_interval = max(shard_bytes // WORDS_PER_SHARD, 1)
    for start_byte in set(start_bytes) - {SPACE}:
        text = F.replace(text, F.lit(chr(start_byte)), F.lit(f" {chr(start_byte)}"))
    size = (
        ENTRY_BYTES + ENTRY_BYTES_PER_BYTE * F.octet_length("word").cast("long")
    ).alias("size")
    words = texts.select(F.explode(F.split(text, " ")).alias("word")).select(
        F.xxhash64("word").alias("hash"), size
    )
    sampled = words.filter(
        F.pmod("hash", F.lit(sample_interval)) < F.col("size")
    ).distinct()
    return ceil(
        (sampled.agg(F.sum(F.greatest("size", F.lit(sample_interval)))).first()[0] or 0)
        / shard_bytes
    )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    texts = (
        processor.decode(row.values.to_numpy().tolist()) if row.is_valid else None
        for row in ids
    )
    return pa.array(texts, pa.string(), size=len(ids))


def _get_vocabulary(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.get_piece_size())))


def _get_chunk_start_bytes(processor: SentencePieceProcessor) -> list[int]:
    """Return the byte values that can start a chunk."""
    pieces = _get_vocabulary(processor)
    return (
        [SPACE, NEWLINE]
        if "<0x0A>" in pieces and "\n" not in "".join(pieces)
        else [SPACE]
    )


def _validate_and_get_special_ids(
    processor: SentencePieceProcessor, add_bos: bool, add_eos: bool
) -> tuple[list[int], list[int]]:
    """Validate that the model supports chunk-wise encoding, and return the BOS and EOS ids to add to each text."""
    pieces = _get_vocabulary(processor)
    if SPACE_MARKER not in pieces or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        raise ValueError("the model's pieces can cross white-space markers")
    bos_ids = [processor.bos_id()] * add_bos
    eos_ids = [processor.eos_id()] * add_eos
    if min(bos_ids + eos_ids, default=0) < 0:
        raise ValueError("the model has no such begin or end id")
    return bos_ids, eos_ids


def _split_into_blocks(
    texts: DataFrame,
    model: bytes,
    start_bytes: list[int],
    block_bytes: int,
    n_shards: int,
) -> DataFrame:
    """Emit, per block, a request row of ``chunks`` for each ``shard`` it needs and a layout row with a null shard.

    The layout holds the ``doc_ids``, their chunk counts (``sizes``), the chunk index at each position (``slots``),
    and the shard that owns each chunk (``homes``). Chunks that occur only once in the block all have slot 0 and are
    stored last, in order of occurrence.
    """
    binary = pa.binary()
    long_array = pa.list_(pa.int64())
    fields = {"block": pa.int64(), "shard": pa.int32(), "chunks": binary}
    fields |= {"doc_ids": long_array, "sizes": binary, "slots": binary, "homes": binary}

    def build_block_rows(
        batch: pa.RecordBatch, processor: SentencePieceProcessor
    ) -> Iterator[dict]:
        chunks, slots, sizes = _normalise_and_chunk(
            batch["text"], processor, start_bytes
        )
        shard_ids = hash_values(chunks) % np.uint64(n_shards)
        packed = {
            "sizes": pack_integers(sizes),
            "slots": pack_integers(slots),
            "homes": pack_integers(shard_ids),
        }
        yield {"doc_ids": batch["doc_id"].to_pylist(), **packed}
        chunks_by_shard = chunks.take(np.argsort(shard_ids, kind="stable"))
        shards, counts = np.unique(shard_ids, return_counts=True)
        for shard, (start, stop) in zip(
            shards.tolist(), pairwise(lengths_to_offsets(counts))
        ):
            request = SEPARATOR.join(chunks_by_shard[start:stop].to_numpy(False))
            yield {
                "shard": shard,
                "chunks": zstandard.compress(request, REQUEST_COMPRESSION_LEVEL),
            }

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for block_id, batch in enumerate(
            limit_batch_bytes(batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            rows = [
                {"block": block_id, **row} for row in build_block_rows(batch, processor)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    layout_schema = "doc_ids array<bigint>, sizes binary, slots binary, homes binary"
    return texts.mapInArrow(
        split_partition, f"block bigint, shard int, chunks binary, {layout_schema}"
    )


def _normalise_and_chunk(
    texts: pa.Array, processor: SentencePieceProcessor, start_bytes: list[int]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Normalise and chunk the texts, returning the distinct chunks, each position's slot and each text's chunk count.

    Chunks are sorted by descending frequency, with whitespace markers replaced by spaces.
    """
    data, lengths = bytearray(), []
    for text in texts:
        normalised = (
            processor.normalize(text.as_py()).replace(SPACE_MARKER, " ").encode()
        )
        data += normalised
        lengths.append(len(normalised))
    data = np.frombuffer(data, np.uint8)
    is_chunk_start = np.zeros(len(data), bool)
    for start_byte in start_bytes:
        is_chunk_start |= data == start_byte
    is_chunk_start[1:] &= data[:-1] != SPACE
    chunks, slots, sizes = split_distinct_chunks(
        data, lengths_to_offsets(lengths), is_chunk_start
    )
    counts = np.bincount(slots)
    by_frequency = np.argsort(-counts, kind="stable")
    return (
        chunks.take(by_frequency),
        np.where(counts > 1, np.argsort(by_frequency) + 1, 0).astype("<u4")[slots],
        sizes,
    )


def _encode_chunks(requests: DataFrame, model: bytes) -> DataFrame:
    """Return the token ``ids`` for each request's chunks. The lowest bit of each value flags the last id of a chunk."""

    def serialize_ids(ids: list[int]) -> bytes:
        flagged_ids = [2 * token_id for token_id in ids]
        flagged_ids[-1] += 1
        return np.array(flagged_ids, "<u4").tobytes()

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model + IDENTITY_NORMALISER_SPEC)
        cache = {}
        for batch in batches:
            responses = []
            for request in batch["chunks"]:
                chunks = zstandard.decompress(request.as_py()).split(SEPARATOR)
                uncached = [chunk for chunk in chunks if chunk not in cache]
                cache.update(
                    zip(
                        uncached,
                        map(serialize_ids, processor.encode(uncached, num_threads=1)),
                    )
                )
                responses.append(
                    pack_integers(
                        np.frombuffer(b"".join(map(cache.get, chunks)), "<u4")
                    )
                )
            yield batch.drop_columns("chunks").append_column(
                "ids", pa.array(responses, pa.binary())
            )

    return requests.mapInArrow(encode_requests, "block bigint, shard int, ids binary")


def _assemble_ids(
    blocks: DataFrame,
    bos_ids: list[int],
    eos_ids: list[int],
    decoder_model: bytes | None,
) -> DataFrame:
    """Reassemble each text's token ids. Each block's layout row must be followed by its responses in shard order."""

    def assemble_block(
        layout: pa.StructScalar, *responses: pa.StructScalar
    ) -> Iterator[pa.RecordBatch]:
        sizes, slots, shard_ids = (
            unpack_integers(layout[name].as_py())
            for name in ("sizes", "slots", "homes")
        )
        singleton_positions = np.flatnonzero(slots == 0)
        slots -= 1
        slots[singleton_positions] = np.arange(
            len(shard_ids) - len(singleton_positions), len(shard_ids)
        )
        flagged_ids = np.concatenate(
            [
                np.empty(0, "<u4"),
                *(unpack_integers(row["ids"].as_py()) for row in responses),
            ]
        )
        chunk_ends = np.flatnonzero(flagged_ids & 1) + 1
        ids_by_shard = pa.ListArray.from_arrays(
            np.append(0, chunk_ends), (flagged_ids >> 1).astype(np.int32)
        )
        ids_by_slot = ids_by_shard.take(
            np.argsort(np.argsort(shard_ids, kind="stable"))
        )
        # Treat the BOS and EOS ids as two extra chunks inserted before and after every text.
        lookup_table = pa.concat_arrays(
            [ids_by_slot, pa.array([bos_ids, eos_ids], ids_by_slot.type)]
        )
        offsets = lengths_to_offsets(sizes)
        for start, stop in split_by_weight(sizes, CHUNKS_PER_BATCH):
            text_bounds = np.repeat(offsets[start : stop + 1] - offsets[start], 2)[1:-1]
            special_slots = np.tile(
                [len(ids_by_slot), len(ids_by_slot) + 1], stop - start
            )
            batch_slots = np.insert(
                slots[offsets[start] : offsets[stop]], text_bounds, special_slots
            )
            ids = gather_ids_by_text(lookup_table, batch_slots, sizes[start:stop] + 2)
            yield pa.record_batch(
                {"doc_id": layout["doc_ids"].values[start:stop], "ids": ids}
            )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        processor = (
            SentencePieceProcessor(model_proto=decoder_model) if decoder_model else None
        )
        for _, block_rows in groupby(rows, lambda row: row["block"]):
            for encoded in assemble_block(*block_rows):
                yield (
                    encoded.append_column(
                        "decoded", _decode_ids(processor, encoded["ids"])
                    )
                    if decoder_model
                    else encoded
                )

    return blocks.mapInArrow(
        assemble_partition,
        "doc_id bigint, ids array<int>" + (", decoded string" if decoder_model else ""),
    )
