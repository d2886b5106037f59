"""Exact top-k BM25 search, using integer arithmetic so that scores and ties are identical on every machine.

A **term** is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Let N be the
number of documents with at least one term and L their total term count:

* a term found in df documents has the IDF **weight** ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``;
* a document of n terms has the length norm, or **damping**,
  ``k1_tenths * (100 - b_percent + b_percent * n * N div L)``;
* a term that occurs tf times in that document has the **impact** ``10 ** 9 * tf div (1000 * tf + damping)``;
* the document's score is the sum of weight times impact over the query's terms, including repeated terms.

The index is sharded by document rather than by term, so very common terms cause no skew and postings are never
shuffled. Within a shard, documents are grouped by a bitmask of the query terms they contain. Each mask gives an upper
bound on its group's scores, and groups are scored in descending order of bound until none can reach the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapflow.llm.batches import (
    limit_batch_bytes,
    lengths_to_offsets,
    pack_integers,
    unpack_integers,
    to_utf8_buffer,
)
from lapflow.llm.rows import valid_utf8_text
from lapflow.operators.joins import join_summary
from lapflow.runtime import scratch_path, spool
from lapflow.sources.bundles import Bundle, save_bundle

ARTIFACT_KIND = "lexical index"
BYTES_PER_SHARD = 8 << 20
TERMS_PER_BLOCK = 500_000
MERGE_BUCKETS = 256
SHARD_SCHEMA = (
    "doc_ids array<bigint>, n_terms bigint, doc_lengths binary, terms array<string>, n_postings array<int>, "
    "posting_docs binary, posting_counts binary"
)
HIT_SCHEMA = "item bigint, doc_id bigint, score bigint"
# Maps each byte to its lower-case form, or to 0 if it is a term separator.
TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: k1 controls term frequency saturation and b controls document length normalisation."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
            )

    def dampings(
        self, doc_lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        # Use Python integers so that the product cannot overflow, whatever the corpus size.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index with one row per document shard, plus the corpus totals ``n_docs`` and ``n_terms``."""

    shards: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(
        cls, docs: DataFrame, bytes_per_shard: int = BYTES_PER_SHARD
    ) -> "LexicalIndex":
        """Index the full text of every row. Search results do not depend on the shard size.

        Texts that are null, empty or have no terms are neither counted nor returned by searches. Duplicate rows and
        rows with a null id are indexed as separate documents. Other columns are ignored.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_bytes(batches, bytes_per_shard):
                yield from _build_index_shard(batch.sort_by("doc_id"))

        texts = docs.select(
            F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
        )
        return cls._counted(spool(texts.mapInArrow(build_shards, SHARD_SCHEMA)))

    @classmethod
    def _counted(cls, shards: DataFrame) -> "LexicalIndex":
        n_docs, n_terms = shards.agg(F.sum(F.size("doc_ids")), F.sum("n_terms")).first()
        return cls(shards, n_docs or 0, n_terms or 0)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LexicalIndex":
        """Load the index most recently saved to ``folder``."""
        bundle = Bundle(spark, folder, ARTIFACT_KIND)
        return cls(bundle.table("shards"), **bundle.values)

    def save(self, folder: str) -> None:
        """Save the index to ``folder`` atomically."""
        totals = {"n_docs": self.n_docs, "n_terms": self.n_terms}
        save_bundle(
            self.shards.sparkSession,
            folder,
            ARTIFACT_KIND,
            totals,
            {"shards": self.shards},
        )

    def merged(self, other: "LexicalIndex") -> "LexicalIndex":
        """Return the union of both indexes. No shard is rewritten, because weights are computed at query time."""
        shards = self.shards.unionByName(other.shards)
        return LexicalIndex(
            shards, self.n_docs + other.n_docs, self.n_terms + other.n_terms
        )

    def without(self, docs: DataFrame) -> "LexicalIndex":
        """Return the index as if the ``doc_id`` values in ``docs`` had never been indexed, without re-reading text.

        Unknown and null ids are ignored. Unaffected shards are copied without being decoded.
        """

        def prune_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                yield from _prune_deleted_docs(row)

        # Shards with identical ids get the same deletions, so they can safely share a join key.
        shards = self.shards.withColumn(
            "shard", F.sha2(F.col("doc_ids").cast("string"), 256)
        )
        indexed_ids = shards.select(
            "shard", F.explode(F.array_distinct("doc_ids")).alias("doc_id")
        )
        deletes = join_summary(
            indexed_ids,
            docs.select(F.col("doc_id").cast("long")).distinct(),
            "doc_id",
            "left_semi",
        )
        deletes = spool(
            deletes.groupBy("shard").agg(F.collect_set("doc_id").alias("gone"))
        )
        pruned = join_summary(shards, deletes, "shard").mapInArrow(
            prune_shards, SHARD_SCHEMA
        )
        return self._counted(
            spool(
                pruned.unionByName(
                    join_summary(shards, deletes, "shard", "left_anti").drop("shard")
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        params: BM25Params = BM25Params(),
        terms_per_block: int = TERMS_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's top ``k`` documents scoring above 0, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        Ranks start at 1. Ties are broken by ascending ``doc_id``, nulls last. A query whose ``text`` is null, empty
        or has no matches returns no rows, and each duplicate query gets its own results. Queries are sent to the
        shards in blocks of about ``terms_per_block`` terms, and each block requires one scan of the index.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        folder = scratch_path(queries.sparkSession, "hits")
        queries = queries.select(
            "item_id",
            valid_utf8_text().alias("text"),
            F.monotonically_increasing_id().alias("item"),
        )
        queries = spool(queries)
        weighted_terms = spool(self._weighted_terms(queries))
        n_blocks = max(1, ceil(weighted_terms.count() / terms_per_block))
        for block_id in range(n_blocks):
            block = weighted_terms.filter(
                F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block_id
            ).toArrow()
            self._hits(block.sort_by("item").combine_chunks(), k, params).write.parquet(
                f"{folder}/block={block_id}"
            )
        hits = spark.read.schema(HIT_SCHEMA).parquet(folder)
        # Every task emits candidates for every query, so take a salted partial top k before the final ranking.
        salted = hits.withColumn(
            "lane", F.pmod(F.xxhash64("_metadata.file_name"), F.lit(MERGE_BUCKETS))
        )
        partial_top_k = salted.withColumn(
            "rank", _rank_by_score("item", "lane")
        ).filter(F.col("rank") <= k)
        top_k = partial_top_k.withColumn("rank", _rank_by_score("item")).filter(
            F.col("rank") <= k
        )
        return top_k.join(queries.select("item", "item_id"), "item").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return each query's terms that can affect a score, with ``weight`` set to IDF times query term frequency."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_bytes(batches, BYTES_PER_SHARD):
                terms, term_idx, row_idx, counts = _build_postings(batch["text"])
                yield pa.record_batch(
                    {
                        "item": batch["item"].take(row_idx),
                        "term": terms.take(term_idx),
                        "repeats": counts,
                    }
                )

        query_terms = spool(
            queries.select("item", "text").mapInArrow(
                tokenize, "item bigint, term string, repeats bigint"
            )
        )
        index_terms = self.shards.select(
            F.inline(F.arrays_zip("terms", "n_postings"))
        ).toDF("term", "n_postings")
        matched_terms = join_summary(
            index_terms,
            spool(query_terms.select("term").distinct()),
            "term",
            "left_semi",
        )
        idf = F.floor(
            1000 * F.ln((2 * self.n_docs + 2) / (2 * F.sum("n_postings") + 1))
        )
        weights = (
            matched_terms.groupBy("term").agg(idf.alias("weight")).filter("weight > 0")
        )
        return join_summary(query_terms, weights, "term").selectExpr(
            "item", "term", "weight * repeats AS weight"
        )

    def _hits(self, block: pa.Table, k: int, params: BM25Params) -> DataFrame:
        """Search each shard for a block of weighted query terms, keeping the hits that can reach the task's top k."""
        n_docs, n_terms = self.n_docs, self.n_terms
        query_ids, starts = np.unique(block["item"].to_numpy(), return_index=True)
        spans = list(pairwise([*starts, len(block)]))
        weights = block["weight"].to_numpy()

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_scores_by_query = np.ones((len(query_ids), k), np.int64)
            for row in (row for batch in batches for row in batch.to_struct_array()):
                shard = Shard.read(row, params, n_docs, n_terms)
                hits = []
                term_idx = (
                    pc.index_in(block["term"], row["terms"].values)
                    .fill_null(-1)
                    .to_numpy()
                )
                for query_id, top_scores, (start, stop) in zip(
                    query_ids, top_scores_by_query, spans
                ):
                    matched = start + np.flatnonzero(term_idx[start:stop] >= 0)
                    docs, scores = shard.best(
                        term_idx[matched], weights[matched], k, bar=top_scores[0]
                    )
                    top_scores[:] = np.sort(np.r_[top_scores, scores])[-k:]
                    hits.append(np.stack([np.full(len(docs), query_id), docs, scores]))
                query_id, docs, scores = np.hstack([np.empty((3, 0), np.int64), *hits])
                yield pa.record_batch(
                    {
                        "item": query_id,
                        "doc_id": row["doc_ids"].values.take(docs),
                        "score": scores,
                    }
                )

        return self.shards.mapInArrow(search_shards, HIT_SCHEMA)


@dataclass(frozen=True)
class Shard:
    """A decoded index shard. Term t's postings span ``bounds[t]`` to ``bounds[t + 1]``, sorted by ``docs``.

    Documents are numbered in tie-breaking order.
    """

    bounds: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    dampings: np.ndarray
    top_impacts: np.ndarray

    @classmethod
    def read(
        cls, row: pa.StructScalar, params: BM25Params, n_docs: int, n_terms: int
    ) -> "Shard":
        packed_columns = ("doc_lengths", "posting_docs", "posting_counts")
        doc_lengths, docs, counts = (
            unpack_integers(row[name].as_py()).astype(np.int64)
            for name in packed_columns
        )
        bounds = lengths_to_offsets(row["n_postings"].values.to_numpy())
        dampings = params.dampings(doc_lengths, n_docs, n_terms)
        return cls(
            bounds,
            docs,
            counts,
            dampings,
            np.maximum.reduceat(_compute_impacts(counts, dampings[docs]), bounds[:-1]),
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, bar: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents that score at least the threshold ``bar``, and their scores.

        Mask groups are scored in batches that double in size. A group whose upper bound equals the threshold is
        still scored, because it may win a tie.
        """
        docs = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        max_term_scores = weights * self.top_impacts[terms]
        if max_term_scores.sum() < bar:
            return docs, scores
        masks, group_ids = self.presence_groups(terms)
        upper_bounds = _sum_by_bitmask(masks, max_term_scores)
        pending = np.argsort(-upper_bounds)
        batch_size = 4 * k
        while len(pending := pending[upper_bounds[pending] >= bar]):
            candidates = np.flatnonzero(
                np.isin(group_ids, pending[:batch_size], kind="table")
            )
            docs = np.r_[docs, candidates]
            scores = np.r_[scores, self.scores(candidates, terms, weights)]
            top_k = np.lexsort((docs, -scores))[:k]
            docs = docs[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            bar = max(bar, scores[-1]) if len(top_k) == k else bar
        return docs[scores >= bar], scores[scores >= bar]

    def presence_groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bitmasks, as byte rows where bit i marks ``terms[i]``, and each document's mask index."""
        bitsets = np.zeros((ceil(len(terms) / 64), len(self.dampings)), "<u8")
        for bit, (start, stop) in enumerate(
            zip(self.bounds[terms], self.bounds[terms + 1])
        ):
            bitsets[bit // 64][self.docs[start:stop]] |= np.uint64(1 << bit % 64)
        keys = (
            bitsets[0]
            if len(bitsets) == 1
            else np.ascontiguousarray(bitsets.T).view(f"V{8 * len(bitsets)}").ravel()
        )
        masks, group_ids = np.unique(keys, return_inverse=True)
        return masks.view(np.uint8).reshape(len(masks), -1), group_ids

    def scores(
        self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the exact BM25 scores of ``docs``."""
        totals = np.zeros(len(docs), np.int64)
        dampings = self.dampings[docs]
        for start, stop, weight in zip(
            self.bounds[terms], self.bounds[terms + 1], weights
        ):
            postings = start + self.docs[start : stop - 1].searchsorted(docs)
            totals += (
                weight
                * (self.docs[postings] == docs)
                * _compute_impacts(self.counts[postings], dampings)
            )
        return totals


def _compute_impacts(counts: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + dampings)


def _sum_by_bitmask(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the values selected by each mask's set bits, using a 256-entry lookup table per byte."""
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[None], axis=0, bitorder="little"
    )
    lookup_tables = (
        np.r_[values, np.zeros(-len(values) % 8, np.int64)].reshape(-1, 8) @ bits
    )
    return sum(table[column] for table, column in zip(lookup_tables, masks.T))


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term index, row index and count, sorted by term index and then row."""
    data, offsets = to_utf8_buffer(texts)
    normalised = np.frombuffer(data.tobytes().translate(TERM_BYTE_TABLE), np.uint8)
    in_term = normalised != 0
    after_separator = np.r_[True, ~in_term]
    after_separator[offsets] = True
    is_term_start = in_term & after_separator[:-1]
    term_bytes = normalised[in_term]
    bounds = np.flatnonzero(np.r_[is_term_start[in_term], True]).astype(np.int32)
    terms = pa.Array.from_buffers(
        pa.string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(term_bytes)],
    )
    encoded = terms.dictionary_encode()
    row_idx = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets)),
    )
    pairs, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | row_idx, return_counts=True
    )
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_index_shard(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return _build_shard_row(docs["doc_id"], *_build_postings(docs["text"]))


def _prune_deleted_docs(shard: pa.StructScalar) -> Iterator[pa.RecordBatch]:
    """Rebuild a shard without the documents listed in ``gone``, dropping terms that have no postings left."""
    doc_ids = shard["doc_ids"].values
    terms = shard["terms"].values
    row_idx, counts = (
        unpack_integers(shard[name].as_py())
        for name in ("posting_docs", "posting_counts")
    )
    keep_mask = ~pc.is_in(doc_ids, shard["gone"].values).to_numpy(False)[row_idx]
    term_idx = np.repeat(np.arange(len(terms)), shard["n_postings"].values.to_numpy())
    remaining_terms, term_idx = np.unique(term_idx[keep_mask], return_inverse=True)
    return _build_shard_row(
        doc_ids,
        terms.take(remaining_terms),
        term_idx,
        row_idx[keep_mask],
        counts[keep_mask],
    )


def _build_shard_row(
    doc_ids: pa.Array,
    terms: pa.Array,
    term_idx: np.ndarray,
    row_idx: np.ndarray,
    counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one shard row from postings in ``_build_postings`` format, or nothing if there are no terms."""
    lengths = np.bincount(row_idx, counts, len(doc_ids)).astype(np.int64)
    if len(terms):
        yield pa.record_batch(
            {
                "doc_ids": _to_single_list_array(doc_ids.filter(lengths > 0)),
                "n_terms": [lengths.sum()],
                "doc_lengths": [pack_integers(lengths[lengths > 0])],
                "terms": _to_single_list_array(terms),
                "n_postings": _to_single_list_array(
                    pa.array(np.bincount(term_idx), pa.int32())
                ),
                "posting_docs": [pack_integers((np.cumsum(lengths > 0) - 1)[row_idx])],
                "posting_counts": [pack_integers(counts)],
            }
        )


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _rank_by_score(*partition_cols: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
