from collections import defaultdict

import numpy as np
import pytest

from lapflow.llm import queries
from lapflow.llm.bit_codes import BitCodeIndex, BitCodeSearcher
from lapflow.runtime import spool
from tests.llm.building import read, collect_sorted_rows, table
from tests.plans import get_shuffle_columns


def compute_recall(
    result, vectors: dict[int, list], query_ids: list[int], k: int
) -> float:
    """Return recall@k against exact search, asserting that ranks, ordering and scores are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted_rows(result):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert sorted(neighbours_by_query) == sorted(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        nearest = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            set(nearest[nearest != query_id][:k]) & {vec_id for _, vec_id in neighbours}
        )
    return hits / k / len(neighbours_by_query)


def test_nearest_vectors_query_has_high_recall(spark, data_root):
    folder = f"{data_root}/sf0.1"
    vectors = {row["vec_id"]: row["embedding"] for row in read(folder, "embeddings")}
    assert (
        compute_recall(
            queries.nearest_vectors(spark, folder),
            vectors,
            [i for i in vectors if i % 20 == 0],
            20,
        )
        >= 0.99
    )


def test_recall_holds_for_uncentred_unnormalised_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.5, (3000, 1)) + 0.5
    ).astype(np.float32)
    matrix[::3] = matrix[0] * 3
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = spark.createDataFrame(table("embeddings", vectors.items()))
    result = BitCodeIndex.build(embeddings_df, min_bits=64).search(
        embeddings_df.where("vec_id < 700"), 10, values_per_block=15_000
    )
    assert compute_recall(result, vectors, list(range(700)), 10) >= 0.97


def test_estimates_are_unbiased_and_mostly_within_error_bounds(spark, folder):
    index = BitCodeIndex.build(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = index.codes.toPandas()
    quantiser = index.quantiser
    vectors = np.stack(codes.embedding).astype(float)
    signs = (
        np.unpackbits(np.frombuffer(b"".join(codes.code), np.uint8)).reshape(
            len(codes), -1
        )
        * 2.0
        - 1
    )
    estimates = (
        vectors @ quantiser.rotation @ signs.T * codes.scale.to_numpy()
        + (vectors @ quantiser.centre)[:, None]
    )
    deviations = (
        (estimates - vectors @ vectors.T)
        / codes.error.to_numpy()
        / np.linalg.norm(vectors, axis=1)[:, None]
    )
    packed = np.frombuffer(b"".join(codes.code), np.uint8).reshape(len(codes), -1)
    exact = vectors @ quantiser.rotation @ signs.T
    np.testing.assert_allclose(
        quantiser.signed_sums(vectors, packed), exact, atol=0.01 * exact.std()
    )
    assert abs(deviations.mean()) < 0.05 and (np.abs(deviations) <= 1.9).mean() > 0.93


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (3, [-1]),
        (4, [3e38, 3e38, 1]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, np.nan]),
        (10, [np.inf, 1]),
        (None, [9, 9]),
    ]
    embeddings_df = spark.createDataFrame(
        table("embeddings", valid_rows + invalid_rows)
    )
    result = BitCodeIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id = 0 OR vec_id > 4"), 20
    )
    assert collect_sorted_rows(result, "query_id", "rank", "vec_id") == [
        (0, 1, 4),
        (0, 2, 1),
        (0, 3, 2),
        (0, 4, 3),
    ]


def test_reloaded_index_returns_same_neighbours(spark, folder, tmp_path):
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = BitCodeIndex.build(embeddings_df)
    query_df = embeddings_df.where("vec_id < 30")
    index.save(str(tmp_path))
    assert (
        collect_sorted_rows(BitCodeIndex.load(spark, str(tmp_path)).search(query_df, 5))
        == collect_sorted_rows(index.search(query_df, 5))
        != []
    )


def test_single_vector_has_no_neighbours(spark):
    embeddings_df = spark.createDataFrame(table("embeddings", [(0, [1, 2])]))
    assert BitCodeIndex.build(embeddings_df).search(embeddings_df, 3).isEmpty()


def test_candidate_search_shuffles_codes_without_indexed_embeddings_and_reranks_few_vectors(
    spark,
):
    vectors = dict(
        enumerate(
            np.random.default_rng(2)
            .standard_normal((4000, 32))
            .astype(np.float32)
            .tolist()
        )
    )
    embeddings_df = spark.createDataFrame(table("embeddings", vectors.items()))
    searcher = BitCodeSearcher(
        BitCodeIndex.build(embeddings_df),
        embeddings_df.where("vec_id < 1100"),
        5,
        2.5,
        values_per_block=16_000,
    )
    candidates_df = searcher.survivors(spool(searcher.leaders()))
    (index_shuffle_columns,) = (
        columns for columns in get_shuffle_columns(candidates_df) if "vec_id" in columns
    )
    assert index_shuffle_columns == {
        "vec_id",
        "code",
        "scale",
        "error",
        "block",
        "task",
    }
    assert (
        candidates_df.selectExpr("sum(size(candidates))").first()[0]
        < 0.02 * 1100 * 4000
    )
    assert compute_recall(searcher.nearest(), vectors, list(range(1100)), 5) >= 0.99
