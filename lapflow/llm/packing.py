"""Pack tokenised documents into fixed-length training sequences with few splits and little padding.

Each document is split into pieces: full windows and a shorter remainder. Only the histogram of piece lengths is
collected to the driver, where ``PackingPlan`` finds combinations of lengths that fill a window. A distributed sort
ranks the pieces by length, and each piece's position is derived from its rank alone. A very common length therefore
causes no skew, and the token ids are shuffled only once.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.llm.batches import limit_batch_bytes, pack_integers, unpack_integers
from lapflow.llm.byte_pairs import BatchEncoder
from lapflow.llm.packing_plan import PackingPlan
from lapflow.llm.rows import valid_utf8_text
from lapflow.operators.ranking import rank_globally
from lapflow.runtime import collect_bounded, run_concurrently, spool

CONTEXT_WINDOW = 1024
BYTES_PER_ID = 4
ENCODE_BYTES_PER_BATCH = 32 << 20
PLACEMENT_BYTES_PER_BATCH = 2 << 20
PIECE_SCHEMA = "doc_id bigint, text_hash bigint, doc_tokens bigint, start bigint, length bigint, packed binary"
PLACED_PIECE_SCHEMA = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = CONTEXT_WINDOW,
    depth: int = 3,
    cut_to_fill: bool = True,
) -> DataFrame:
    """Tokenise each row's full text, append ``end_id``, and assign every token to exactly one piece of one sequence.

    Returns one row per piece: ``doc_id``, the document's token count ``doc_tokens``, the piece's ``start`` in the
    document, its ``length``, its ``sequence_id`` (consecutive from 0), its ``offset`` in that sequence, and its token
    ``ids`` as little-endian uint32.

    The least-squares solver combines up to ``depth`` pieces per sequence and considers about
    ``window ** (depth - 1)`` combinations, so use a depth of 2 for windows above a few thousand tokens. Remaining
    pieces are packed greedily with no depth limit. With ``cut_to_fill``, pieces that still do not fill a window may be
    split once more, so only the last sequence is short. Otherwise they stay whole and leave gaps.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are all packed. Pieces of
    equal length are ordered by document id and text hash, so the result does not depend on input row order. Other
    columns are ignored, and an empty input produces no pieces.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be at least 1")
    pieces = spool(
        _tokenize_and_split(
            docs,
            BatchEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
            end_id,
            window,
        )
    )
    sort_keys = ["length", "doc_id", "text_hash", "start", "piece"]
    plan, (ranks, _) = run_concurrently(
        docs.sparkSession,
        lambda: PackingPlan.solve(
            _compute_length_histogram(pieces, window), depth, cut_to_fill
        ),
        lambda: rank_globally(pieces.select(*sort_keys), sort_keys),
    )

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, PLACEMENT_BYTES_PER_BATCH, "packed"):
            yield _placed(batch, plan)

    ranked_pieces = pieces.join(ranks.select("piece", "rank"), "piece").drop(
        "piece", "text_hash"
    )
    return ranked_pieces.mapInArrow(assign_positions, PLACED_PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``.

    Each row has the token ``ids``, ``n_tokens`` (excluding padding), and the pieces' ``doc_ids`` and ``offsets``.
    The offsets mark document boundaries for attention masking. A short sequence is padded to the window unless its
    length is a power of two, which can be batched without padding.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        _padded_length(window) * BYTES_PER_ID,
        F.lit(pad_id.to_bytes(BYTES_PER_ID, "little")),
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .withColumn("ids", padded_ids)
    )
    return sequences.selectExpr(
        "sequence_id",
        "ids",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def build_packing_report(pieces: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Return a single row of packing metrics, for tuning ``depth`` and ``cut_to_fill``.

    The columns are ``n_sequences``, ``n_tokens``, ``n_padding`` (as added by ``assemble_sequences``), ``n_documents``,
    ``n_cuts``, and ``n_avoidable_cuts`` (splits beyond those the window size requires). All are 0 for an empty input.
    """
    count_exprs = {
        "n_tokens": "length",
        "n_documents": "if(start = 0, 1, 0)",
        "n_cuts": "if(start = 0, 0, 1)",
        "n_avoidable_cuts": f"if(start = 0, -((doc_tokens - 1) div {window}), 1)",
    }
    sequences = pieces.groupBy("sequence_id").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in count_exprs.items())
    )
    padding = _padded_length(window) - F.col("n_tokens")
    sequences = sequences.withColumns({"n_sequences": F.lit(1), "n_padding": padding})
    metric_names = (
        "n_sequences",
        "n_tokens",
        "n_padding",
        "n_documents",
        "n_cuts",
        "n_avoidable_cuts",
    )
    return sequences.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_names)
    )


def _padded_length(window: int) -> Column:
    n_tokens = F.col("n_tokens")
    return (
        F.when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens)
        .otherwise(window)
        .cast("int")
    )


def _tokenize_and_split(
    docs: DataFrame, encoder: BatchEncoder, end_id: int, window: int
) -> DataFrame:
    """Split each document into full windows and a remainder, each with ``packed`` ids and a unique ``piece`` id."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in limit_batch_bytes(batches, ENCODE_BYTES_PER_BATCH):
            records = []
            for row_index, ids in enumerate(
                np.append(ids, end_id) for ids in encoder.encode(batch["text"])
            ):
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    records.append(
                        (row_index, len(ids), start, len(piece), pack_integers(piece))
                    )
            row_indices, *columns = map(list, zip(*records))
            passthrough_columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")
            }
            yield pa.record_batch(
                passthrough_columns
                | dict(zip(("doc_tokens", "start", "length", "packed"), columns))
            )

    text = valid_utf8_text()
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA).withColumn(
        "piece", F.monotonically_increasing_id()
    )


def _compute_length_histogram(pieces: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    for length, count in collect_bounded(
        pieces.groupBy("length").count(), window, "piece lengths"
    ):
        histogram[length] = count
    return histogram


def _placed(batch: pa.RecordBatch, plan: PackingPlan) -> pa.RecordBatch:
    """Assign each ranked piece a sequence and offset. Any overflow continues at the start of the next sequence."""
    lengths = batch["length"].to_numpy()
    global_offsets = plan.first_tokens(batch["rank"].to_numpy(), lengths)
    head_lengths = np.minimum(lengths, plan.window - global_offsets % plan.window)
    overflow_indices = np.flatnonzero(head_lengths < lengths)
    row_indices = np.r_[np.arange(len(batch)), overflow_indices]
    starts = np.r_[np.zeros_like(lengths), head_lengths[overflow_indices]]
    ends = np.r_[head_lengths, lengths[overflow_indices]]
    sequence_id, offset = np.divmod(global_offsets[row_indices] + starts, plan.window)
    slices = zip(batch["packed"].take(row_indices).to_numpy(False), starts, ends)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "doc_tokens": batch["doc_tokens"].take(row_indices),
            "start": batch["start"].to_numpy()[row_indices] + starts,
            "length": ends - starts,
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": [
                unpack_integers(packed)[start:end].tobytes()
                for packed, start, end in slices
            ],
        }
    )
