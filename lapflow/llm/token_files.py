"""Read and write a tokenised corpus as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their frequency rank in the corpus, so that most take one byte in ``stream_vbyte``.
The output folder has the following layout, with all numbers little-endian:

``ranking.bin``
    The token id for each rank, as uint32.
``shards/*.bin``
    ``HEADER``: magic, document count, token count, and CRC-32 of the body. The body holds the document ids (int64),
    their token counts (uint32), their id validity flags (one byte each), and then the control and data bytes.
``manifest``
    A Parquet table, written last, with each shard's ``file``, ``n_docs``, ``n_tokens`` and ``start`` corpus offset.

Each task attempt writes uniquely named files, and the manifest lists only those from successful attempts, so orphaned
files from a lost executor are never read. The folder can be on any file system supported by both Spark and Arrow.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.llm import stream_vbyte
from lapflow.llm.batches import (
    limit_batch_bytes,
    lengths_to_offsets,
    pack_integers,
    split_by_weight,
    unpack_integers,
)
from lapflow.llm.byte_pairs import BatchEncoder
from lapflow.llm.rows import valid_utf8_text
from lapflow.operators.ranking import with_prefix_sums
from lapflow.runtime import collect_bounded, spool
from lapflow.sources.files import FileStore, resolve_arrow_path

MAGIC = b"RANKVB01"
HEADER = "<8sQQQ"
MAX_VOCABULARY = 1 << 20
MAX_ENCODED_BATCH_BYTES = 40 << 20
TOKENS_PER_SHARD = 1 << 22
SHARDS_PER_TASK = 8


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    max_vocabulary: int = MAX_VOCABULARY,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token ids to ``folder``, which must not exist yet.

    Null or empty text yields only ``end_id``. Rows with the same ``doc_id`` are ordered by text hash, and null ids
    sort last. A document is never split across shards. The frequency ranking is sent to every task, so more than
    ``max_vocabulary`` distinct token ids raises ``TableTooLargeError``.
    """
    store = FileStore(docs.sparkSession, folder)
    if store.exists(folder):
        raise FileExistsError(folder)
    folder = store.qualified(folder)
    encoded = spool(
        _encode_documents(
            docs, BatchEncoder(Path(tokenizer_path).read_text(encoding="utf-8")), end_id
        )
    )
    ranking = _ids_by_frequency(encoded, max_vocabulary)
    store.make_folder(f"{folder}/shards")
    _write_file(f"{folder}/ranking.bin", ranking.tobytes())

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        id_to_rank = np.zeros(ranking.max(initial=0) + 1, np.uint32)
        id_to_rank[ranking] = np.arange(len(ranking))
        for shard_index, batch in enumerate(
            _split_batches_by_tokens(batches, tokens_per_shard)
        ):
            name = f"shards/{partition_id:07}-{shard_index:05}-{attempt_id}.bin"
            ranks = id_to_rank[_unpack_token_ids(batch)]
            _write_file(
                f"{folder}/{name}",
                serialize_shard(batch["doc_id"], batch["n_tokens"].to_numpy(), ranks),
            )
            yield pa.record_batch(
                {"file": [name], "n_docs": [len(batch)], "n_tokens": [len(ranks)]}
            )

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "serial"]
    sorted_docs = (
        encoded.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "n_tokens", "ids")
    )
    shards = spool(
        sorted_docs.mapInArrow(
            write_shards, "file string, n_docs bigint, n_tokens bigint"
        )
    )
    manifest = with_prefix_sums(
        shards.withColumn("corpus", F.lit(0)), ["n_tokens"], ["file"], "corpus"
    )
    manifest.select(
        *shards.columns, F.col("n_tokens_before").alias("start")
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or with ``as_bytes`` a little-endian uint32 buffer suitable for ``numpy.frombuffer``. A corrupt
    shard fails the job.
    """
    folder = FileStore(spark, folder).qualified(folder)
    ranking = np.frombuffer(_read_file(f"{folder}/ranking.bin"), "<u4")
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            doc_ids, lengths, ranks = parse_shard(
                _read_file(f"{folder}/{shard['file']}")
            )
            ids, offsets = ranking[ranks], lengths_to_offsets(lengths)
            if as_bytes:
                ids_per_doc = pa.array(
                    [part.tobytes() for part in np.split(ids, offsets[1:-1])],
                    pa.binary(),
                )
            else:
                ids_per_doc = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            starts = offsets[:-1] + shard["start"]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": np.diff(offsets),
                    "ids": ids_per_doc,
                }
            )

    n_tasks = max(
        manifest.count() // SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        manifest.repartitionByRange(n_tasks, "start")
        .sortWithinPartitions("start")
        .mapInArrow(read_shards, schema)
    )


def serialize_shard(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    """Serialize documents to the binary shard format."""
    doc_sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<u4"),
        np.asarray(doc_ids.is_valid()),
    ]
    body = b"".join(
        section.tobytes() for section in [*doc_sections, *stream_vbyte.encode(ranks)]
    )
    return struct.pack(HEADER, MAGIC, len(lengths), len(ranks), zlib.crc32(body)) + body


def parse_shard(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Parse the output of ``serialize_shard`` into document ids, token counts and token ranks."""
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(HEADER))
    magic, n_docs, n_ids, checksum = struct.unpack_from(HEADER, content)
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("not a token shard, or a damaged one")
    section_sizes = [8 * n_docs, 4 * n_docs, n_docs, stream_vbyte.control_size(n_ids)]
    doc_ids, lengths, has_id, control, data = np.split(body, np.cumsum(section_sizes))
    doc_ids = pa.array(doc_ids.view("<i8"), mask=has_id == 0)
    return doc_ids, lengths.view("<u4"), stream_vbyte.decode(control, data, n_ids)


def _encode_documents(docs: DataFrame, encoder: BatchEncoder, end_id: int) -> DataFrame:
    """Tokenize each row into packed ``ids`` and add sort tiebreakers.

    ``text_hash`` orders rows with the same ``doc_id``, and ``serial`` lets range partitioning split identical rows.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in limit_batch_bytes(batches, MAX_ENCODED_BATCH_BYTES):
            lengths, packed = [], []
            for ids in encoder.encode(batch["text"]):
                lengths.append(len(ids) + 1)
                packed.append(pack_integers(np.append(ids, end_id)))
            passthrough_cols = {name: batch[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(
                {**passthrough_cols, "n_tokens": lengths, "ids": packed}
            )

    text = valid_utf8_text()
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    encoded = texts.mapInArrow(
        encode_partition, "doc_id bigint, text_hash bigint, n_tokens bigint, ids binary"
    )
    return encoded.withColumn("serial", F.monotonically_increasing_id())


def _ids_by_frequency(encoded: DataFrame, max_vocabulary: int) -> np.ndarray:
    """Return the corpus's distinct token ids by descending frequency, breaking ties by ascending id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_tokens(batches, TOKENS_PER_SHARD):
            counts = np.bincount(_unpack_token_ids(batch))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    counts = (
        encoded.select("n_tokens", "ids")
        .mapInArrow(count_tokens, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
    )
    rows = collect_bounded(counts, max_vocabulary, "distinct token ids")
    return np.array(
        [token_id for token_id, _ in sorted(rows, key=lambda row: (-row[1], row[0]))],
        "<u4",
    )


def _split_batches_by_tokens(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in split_by_weight(batch["n_tokens"].to_numpy(), limit):
            yield batch.slice(start, stop - start)


def _unpack_token_ids(batch: pa.RecordBatch) -> np.ndarray:
    return np.concatenate(
        [unpack_integers(packed) for packed in batch["ids"].to_numpy(False)]
    )


def _write_file(uri: str, content: bytes) -> None:
    filesystem, path = resolve_arrow_path(uri)
    with filesystem.open_output_stream(path) as stream:
        stream.write(content)


def _read_file(uri: str) -> bytes:
    filesystem, path = resolve_arrow_path(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read()
