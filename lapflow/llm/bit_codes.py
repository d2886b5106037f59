"""Maximum inner product search on randomly rotated one-bit codes.

Each vector is centred, randomly rotated and quantised to the signs of its coordinates. Two scalars turn the inner
product of a query with these signs into an unbiased estimate of the true one, and bound its error. Only vectors
whose upper bound reaches the k-th best exact score are scored exactly.

A search scans the codes twice. The first scan finds each query's top estimates, whose exact scores set its threshold
(the ``bar`` column). The second selects the vectors that may reach that threshold. Scans read only packed codes and
scalars; full embeddings are used only to rerank candidates.
See Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound" (2024).
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapflow.llm.batches import lengths_to_offsets, to_utf8_buffer
from lapflow.ml.salting import CellSalter, count_rows_per_cell
from lapflow.ml.tasks import apply_cogrouped, from_matrix, to_matrix
from lapflow.runtime import collect_bounded, spool
from lapflow.sources.bundles import Bundle, save_bundle

ARTIFACT_KIND = "bit code index"
MAX_DIMENSIONS = 4096
MIN_CODE_BITS = 256
MIN_INDEX_BLOCKS = 8
VALUES_PER_BLOCK = 1 << 22
VALUES_PER_BATCH = 1 << 20
QUERIES_AT_ONCE, CODES_AT_ONCE = 64, 2048
# Queries are quantised to integers with roughly this L1 norm, so that their sums fit in 16 bits.
QUERY_QUANTISATION_STEPS = 24_000
# A query's threshold is set by scoring at least THRESHOLD_DEPTH * k top estimates, drawn evenly from the blocks.
THRESHOLD_DEPTH = 4
BYTE_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)

# Maps (queries, query norms, block of codes, estimates) to the row and column indices to score, ordered by row.
CandidateSelector = Callable[
    [pa.Table, np.ndarray, pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser: the ``centre`` of the indexed vectors and a ``rotation`` with one orthonormal row per dimension."""

    centre: np.ndarray
    rotation: np.ndarray

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a float64 matrix, zero-padding or truncating them to the index's dimensionality."""
        vectors = pc.list_slice(vectors, 0, len(self.centre))
        matrix = np.zeros((len(vectors), len(self.centre)))
        is_present = (
            np.arange(len(self.centre))
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[is_present] = vectors.flatten().to_numpy()
        return matrix

    def encode(self, vectors: np.ndarray) -> dict:
        """Return each vector's packed sign bits, the ``scale`` of its estimates, and their ``error`` for a unit query."""
        rotated = (vectors - self.centre) @ self.rotation
        norm = np.linalg.norm(rotated, axis=1)
        projection = np.abs(rotated).sum(axis=1) / sqrt(self.bits)
        cosine = np.divide(projection, norm, out=np.ones_like(norm), where=norm > 0)
        return {
            "code": [code.tobytes() for code in np.packbits(rotated > 0, axis=1)],
            "scale": norm / cosine / sqrt(self.bits),
            "error": norm * np.sqrt(np.maximum(1 / cosine**2 - 1, 0) / (self.bits - 1)),
        }

    def signed_sums(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute the inner product of each rotated query with each code's signs, using one table lookup per byte."""
        rotated = queries @ self.rotation
        step = np.maximum(
            np.abs(rotated).sum(axis=1, keepdims=True) / QUERY_QUANTISATION_STEPS,
            np.finfo(float).tiny,
        )
        by_byte = (rotated / step).astype(np.float32).T.reshape(-1, 8, len(queries))
        lookup_tables = np.rint(BYTE_SIGNS @ by_byte).astype(np.int16)
        sums = np.empty((len(queries), len(codes)))
        for start in range(0, len(codes), CODES_AT_ONCE):
            chunk = slice(start, start + CODES_AT_ONCE)
            sums[:, chunk] = (
                sum(
                    table.take(column, axis=0)
                    for table, column in zip(lookup_tables, codes[chunk].T)
                ).T
                * step
            )
        return sums


@dataclass(frozen=True)
class BitCodeIndex:
    """An index of ``size`` quantised vectors.

    ``codes`` has the columns ``vec_id``, ``embedding``, ``digest`` (the embedding's hash), ``code``, ``scale`` and ``error``.
    """

    quantiser: Quantiser
    codes: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        min_bits: int = MIN_CODE_BITS,
        seed: int = 42,
        max_dimensions: int = MAX_DIMENSIONS,
    ) -> "BitCodeIndex":
        """Index the rows returned by ``select_valid_vectors``.

        Codes have one bit per dimension; padding short vectors tightens the error bounds. The rotation is sent to
        every task, so vectors with more than ``max_dimensions`` raise ``TableTooLargeError``.
        """
        vectors = spool(select_valid_vectors(vectors))
        size = vectors.count()
        totals = (
            vectors.select(F.posexplode("embedding")).groupBy("pos").agg(F.sum("col"))
        )
        totals = [
            total
            for _, total in sorted(
                collect_bounded(totals, max_dimensions, "dimensions")
            )
        ]
        # Round to single precision to mask differences caused by nondeterministic summation order.
        centre = (
            (np.array(totals or [0.0]) / max(size, 1))
            .astype(np.float32)
            .astype(np.float64)
        )
        bits = 64 * ceil(max(min_bits, len(centre)) / 64)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centre)))
        )
        quantiser = Quantiser(centre, rotation.T.astype(np.float32))

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(VALUES_PER_BATCH // bits):
                    encoded = quantiser.encode(quantiser.matrix(chunk["embedding"]))
                    yield pa.record_batch(
                        {
                            "vec_id": chunk["vec_id"],
                            "embedding": chunk["embedding"],
                            **encoded,
                        }
                    )

        schema = f"{vectors.schema.toNullable().toDDL()}, code binary, scale double, error double"
        codes = vectors.mapInArrow(encode_batches, schema).withColumn(
            "digest", F.xxhash64("embedding")
        )
        return cls(quantiser, spool(codes), size)

    def save(self, folder: str) -> None:
        """Save the index to ``folder`` atomically, so that other applications can search it."""
        spark, (centre, rotation) = self.codes.sparkSession, astuple(self.quantiser)
        axes = pa.table(
            {
                "axis": np.arange(len(centre)),
                "centre": centre,
                "rotation": from_matrix(rotation),
            }
        )
        tables = {"codes": self.codes, "axes": spark.createDataFrame(axes)}
        save_bundle(spark, folder, ARTIFACT_KIND, {"size": self.size}, tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BitCodeIndex":
        """Load the index most recently saved to ``folder``."""
        bundle = Bundle(spark, folder, ARTIFACT_KIND)
        axes = bundle.table("axes").toArrow().sort_by("axis")
        quantiser = Quantiser(axes["centre"].to_numpy(), to_matrix(axes["rotation"]))
        return cls(quantiser, bundle.table("codes"), bundle.values["size"])

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 2.5,
        values_per_block: int = VALUES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's top ``k`` matches by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same schema as the indexed table and is filtered by ``select_valid_vectors``. A query
        never matches the vector with its own id. Scores are exact, in double precision, and ties go to the smaller
        id. The error bounds are ``confidence`` standard deviations wide; the default gives about 99% recall or more.
        """
        return BitCodeSearcher(self, queries, k, confidence, values_per_block).nearest()


class BitCodeSearcher:
    """Implements ``BitCodeIndex.search``, partitioning queries and codes into blocks of about ``values_per_block``."""

    def __init__(
        self,
        index: BitCodeIndex,
        queries: DataFrame,
        k: int,
        confidence: float,
        values_per_block: int,
    ):
        if k < 1:
            raise ValueError("k must be at least 1")
        self._quantiser = index.quantiser
        self._k = k
        self._confidence = confidence
        self._rows_per_block = max(1, values_per_block // len(index.quantiser.centre))
        self._queries = spool(
            select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        self._n_query_blocks = max(
            1, ceil(self._queries.count() / self._rows_per_block)
        )
        self._n_blocks = max(MIN_INDEX_BLOCKS, ceil(index.size / self._rows_per_block))
        self._embeddings = index.codes.select(
            "vec_id",
            "embedding",
            _assign_block("vec_id", self._n_blocks).alias("block"),
        )
        # Ties go to the smaller id, so only a vector's first k + 1 duplicates can match (one may be the query itself).
        duplicate_rank = F.row_number().over(
            Window.partitionBy("digest", "code", "scale").orderBy("vec_id")
        )
        codes = (
            index.codes.drop("embedding")
            .withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
        )
        self._codes = spool(codes.select("vec_id", "code", "scale", "error"))

    def nearest(self) -> DataFrame:
        initial_top_k = spool(self.leaders())
        matches = (
            self.scored(self.survivors(initial_top_k))
            .unionByName(initial_top_k.drop("rank"))
            .distinct()
        )
        return _keep_top_k(matches, self._k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def leaders(self) -> DataFrame:
        """Return each query's k best exact scores among its top estimates. The k-th score is its threshold."""
        selector = partial(
            _select_top_estimates, ceil(THRESHOLD_DEPTH * self._k / self._n_blocks)
        )
        return _keep_top_k(
            self.scored(
                self.scan(self._queries.withColumn("bar", F.lit(-np.inf)), selector)
            ),
            self._k,
        )

    def survivors(self, initial_top_k: DataFrame) -> DataFrame:
        """Return rerank requests for all vectors whose upper bound reaches the query's threshold."""
        thresholds = initial_top_k.filter(F.col("rank") == self._k).selectExpr(
            "query_id", "score AS bar"
        )
        queries = self._queries.join(thresholds, "query_id", "left").fillna(
            -np.inf, ["bar"]
        )
        return self.scan(queries, partial(_select_above_threshold, self._confidence))

    def scan(self, queries: DataFrame, choose: CandidateSelector) -> DataFrame:
        """Scan the codes and return rerank requests, each a query with a ``block`` and its ``candidates`` there.

        Each pair of query block and code block is processed by one task.
        """
        schema = f"{queries.schema.toNullable().toDDL()}, block int, candidates array<bigint>"
        n_query_blocks = self._n_query_blocks
        n_blocks = self._n_blocks

        def partition_by_task(
            df: DataFrame, query_block: Column, block: Column
        ) -> DataFrame:
            assigned = df.withColumns({"query_block": query_block, "block": block})
            assigned = assigned.withColumn(
                "task", F.col("query_block") * n_blocks + F.col("block")
            ).drop("query_block")
            return assigned.repartitionById(n_query_blocks * n_blocks, "task")

        task_queries = partition_by_task(
            queries,
            _assign_block("query_id", n_query_blocks),
            _explode_block_ids(n_blocks),
        )
        task_codes = partition_by_task(
            self._codes,
            _explode_block_ids(n_query_blocks),
            _assign_block("vec_id", n_blocks),
        )
        return apply_cogrouped(
            task_queries,
            task_codes,
            ["task"],
            partial(_scan_block, self._quantiser, choose),
            schema,
        )

    def scored(self, requests: DataFrame) -> DataFrame:
        """Return the k best exact scores among each request's candidates. Hot blocks are salted to avoid skew."""
        requests = spool(requests)
        request_counts = count_rows_per_cell(requests, "block", self._n_blocks)
        salter = CellSalter(
            request_counts, np.ones_like(request_counts), self._rows_per_block, cores=1
        )
        salted_requests = salter.to_one_shard(requests, "block")
        embeddings = salter.to_every_lane(self._embeddings, "block")
        rerank = partial(_score_block, self._quantiser, self._k)
        return apply_cogrouped(
            salted_requests,
            embeddings,
            ["task"],
            rerank,
            "query_id bigint, vec_id bigint, score double",
        )


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of valid rows, deduplicated by id by keeping the greatest vector.

    A row is invalid if its id is null, or if its vector is null, empty, all zeros or has a non-finite component.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        vectors.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _assign_block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _scan_block(
    quantiser: Quantiser, choose: CandidateSelector, asking: pa.Table, codes: pa.Table
) -> pa.Table | None:
    if len(codes) == 0:
        return None
    codes = codes.sort_by("vec_id").combine_chunks()
    requests = []
    ids = codes["vec_id"].to_numpy()
    scale = codes["scale"].to_numpy()
    packed = to_utf8_buffer(codes["code"].chunk(0))[0].reshape(len(codes), -1)
    for start in range(0, len(asking), QUERIES_AT_ONCE):
        batch = asking.slice(start, QUERIES_AT_ONCE)
        queries = quantiser.matrix(batch["embedding"].combine_chunks())
        query_ids = batch["query_id"].to_numpy()
        estimates = quantiser.signed_sums(queries, packed)
        estimates *= scale
        estimates += (queries @ quantiser.centre)[:, None]
        _, rows, self_match_columns = np.intersect1d(
            query_ids, ids, assume_unique=True, return_indices=True
        )
        estimates[rows, self_match_columns] = -np.inf
        rows, columns = choose(batch, np.linalg.norm(queries, axis=1), codes, estimates)
        is_not_self = query_ids[rows] != ids[columns]
        rows, counts = np.unique(rows[is_not_self], return_counts=True)
        candidates = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids[columns[is_not_self]]
        )
        requests.append(batch.take(rows).append_column("candidates", candidates))
    return pa.concat_tables(requests)


def _select_top_estimates(
    depth: int, asking: pa.Table, _: np.ndarray, codes: pa.Table, estimates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    depth = min(depth, len(codes))
    return (
        np.repeat(np.arange(len(asking)), depth),
        np.argpartition(estimates, -depth, axis=1)[:, -depth:].ravel(),
    )


def _select_above_threshold(
    confidence: float,
    asking: pa.Table,
    lengths: np.ndarray,
    codes: pa.Table,
    estimates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    estimates += np.outer(confidence * lengths, codes["error"].to_numpy())
    return np.divmod(
        np.flatnonzero(estimates >= asking["bar"].to_numpy()[:, None]), len(codes)
    )


def _score_block(
    quantiser: Quantiser, k: int, requests: pa.Table, block: pa.Table
) -> pa.Table:
    """Rerank candidates by exact score. Each score is summed separately, so equal vectors get bit-identical scores."""
    block, matches = block.sort_by("vec_id"), []
    ids = block["vec_id"].to_numpy()
    vectors = quantiser.matrix(block["embedding"].combine_chunks())
    queries = quantiser.matrix(requests["embedding"].combine_chunks())
    for query, candidates, threshold in zip(
        queries, requests["candidates"].to_numpy(), requests["bar"].to_numpy()
    ):
        scores = (vectors[np.searchsorted(ids, candidates)] * query).sum(axis=1)
        top_indices = np.lexsort((candidates, -scores))[
            : min(k, np.count_nonzero(scores >= threshold))
        ]
        matches.append((candidates[top_indices], scores[top_indices]))
    vec_id, score = map(np.concatenate, zip(*matches))
    query_id = np.repeat(
        requests["query_id"].to_numpy(), [len(scores) for _, scores in matches]
    )
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
