import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from lapflow.llm import queries
from lapflow.llm.lexical_search import LexicalIndex, BM25Params, Shard
from lapflow.llm.queries_sql import LEXICAL_SEARCH_SQL
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    edge_case_documents,
    make_documents_df,
    sort_rows,
    random_text,
    collect_sorted_rows,
    table,
)


def count_terms(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in tokens)


def brute_force_bm25(docs, items, k=10, k1_tenths=8, b_percent=75):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    n_docs = len(docs)
    n_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    rows = []
    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        scored_docs = []
        for doc_id, terms in docs:
            length_norm = k1_tenths * (
                100 - b_percent + b_percent * terms.total() * n_docs // n_terms
            )
            score = sum(
                query_terms[term]
                * math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * terms[term] // (1000 * terms[term] + length_norm))
                for term in query_terms.keys() & terms.keys()
            )
            scored_docs += [(-score, doc_id)] * (score > 0)
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sort_rows(scored_docs)[:k], 1)
        ]
    return sort_rows(rows)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(table("benchmark", items))


def test_lexical_search_query_matches_reference_sql(spark, folder):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    assert collect_sorted_rows(queries.lexical_search(spark, folder)) == sort_rows(
        connection.sql(LEXICAL_SEARCH_SQL).fetchall()
    )


def test_scores_match_hand_computed_values(spark):
    # With 2 indexed documents and 4 tokens, the scaled IDF is floor(1000 ln 2) = 693 for "box" and floor(1000 ln 1.2) = 182 for "now".
    index = LexicalIndex.build(
        make_documents_df(spark, [(1, "Box, box NOW"), (2, "now"), (3, "?!")])
    )
    first_score = 2 * 693 * (2 * 10**9 // (2000 + 8 * 137)) + 182 * (
        10**9 // (1000 + 8 * 137)
    )
    second_score = 182 * (10**9 // (1000 + 8 * 62))
    assert collect_sorted_rows(
        index.search(make_benchmark_df(spark, [(5, "box-box now please")]))
    ) == [(5, 1, 1, first_score), (5, 2, 2, second_score)]


@pytest.mark.parametrize(
    ("bytes_per_shard", "terms_per_block"), [(1 << 20, 10**6), (3000, 400)]
)
def test_ranking_matches_brute_force_for_edge_cases_ties_and_long_queries(
    spark, bytes_per_shard, terms_per_block
):
    rng = random.Random(3)
    words = random_text(1, 150).split()
    docs = (
        edge_case_documents()
        + [(500 - n, "the same copy") for n in range(90)]
        + [(None, "the same copy")]
    )
    docs += [
        (1000 + n, " ".join(rng.choices(words, k=rng.randint(1, 80))) + " É é")
        for n in range(150)
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "SAME"),
        (20, "SAME"),
        (None, "one"),
        (21, "absent"),
        (22, "É"),
    ]
    items += [(100 + n, random_text(1, n)) for n in (1, 5, 63, 64, 65, 70, 129, 400)]
    index = LexicalIndex.build(
        make_documents_df(spark, docs).repartition(3), bytes_per_shard
    )
    result = index.search(
        make_benchmark_df(spark, items), terms_per_block=terms_per_block
    )
    assert collect_sorted_rows(result) == brute_force_bm25(docs, items)


def test_reloaded_index_supports_custom_bm25_params(spark, tmp_path):
    docs = [(n, random_text(n % 7, 5 + n)) for n in range(40)]
    items = [(n, random_text(n, 12)) for n in range(5)]
    LexicalIndex.build(make_documents_df(spark, docs)).save(str(tmp_path))
    result = LexicalIndex.load(spark, str(tmp_path)).search(
        make_benchmark_df(spark, items), 3, BM25Params(12, 40)
    )
    assert collect_sorted_rows(result) == brute_force_bm25(docs, items, 3, 12, 40)


def test_term_in_every_document_has_zero_weight(spark):
    index = LexicalIndex.build(
        make_documents_df(spark, [(n, "the") for n in range(600)])
    )
    assert index.search(make_benchmark_df(spark, [(1, "the")])).isEmpty()


def test_term_masks_that_cannot_reach_top_k_are_pruned(spark, monkeypatch):
    rng = random.Random(1)
    common_terms = list("abcdefgh")
    docs = [
        (n, " ".join(rng.sample(common_terms, 4) + ["rare"] * (n < 5)))
        for n in range(2000)
    ]
    index = LexicalIndex.build(make_documents_df(spark, docs).coalesce(1))
    (row,) = index.shards.toArrow().to_struct_array()
    shard = Shard.read(row, BM25Params(), index.n_docs, index.n_terms)
    scored_docs = []
    original_scores = Shard.scores
    monkeypatch.setattr(
        Shard,
        "scores",
        lambda self, docs, *args: scored_docs.extend(docs)
        or original_scores(self, docs, *args),
    )
    weights = np.array(
        [5900 if term == "rare" else 690 for term in row["terms"].as_py()]
    )
    top_docs, _ = shard.best(np.arange(len(weights)), weights, k=3, bar=1)
    assert top_docs.tolist() == [0, 1, 2] and len(scored_docs) < len(docs) / 5


def test_ranking_matches_brute_force_after_merge_and_delete(spark):
    old_docs = (
        edge_case_documents()
        + [(100 + n, random_text(n % 7, 5 + n)) for n in range(60)]
        + [(200, "withdrawn secret")]
    )
    new_docs = [(300 + n, random_text(n % 5, 9 + n)) for n in range(20)] + [(4, "one")]
    deleted_ids = [4, 4, 200, 999, *range(100, 140), 305]
    items = [*((n, random_text(n, 12)) for n in range(7)), (7, "one another secret")]
    index = LexicalIndex.build(make_documents_df(spark, old_docs), 600).merged(
        LexicalIndex.build(make_documents_df(spark, new_docs))
    )
    assert collect_sorted_rows(
        index.search(make_benchmark_df(spark, items))
    ) == brute_force_bm25(old_docs + new_docs, items)

    index = index.without(
        make_documents_df(
            spark, [(doc_id,) for doc_id in [*deleted_ids, None]]
        ).withColumn("shard", F.lit(1))
    )
    remaining_docs = [doc for doc in old_docs + new_docs if doc[0] not in deleted_ids]
    assert collect_sorted_rows(
        index.search(make_benchmark_df(spark, items))
    ) == brute_force_bm25(remaining_docs, items)
    assert index.shards.filter("array_contains(terms, 'secret')").isEmpty()


def test_index_supports_deleting_all_or_no_documents(spark):
    docs_df = make_documents_df(spark, [(1, "one"), (2, "two words")])
    index = LexicalIndex.build(docs_df)
    unchanged_index = index.without(docs_df.limit(0))
    empty_index = index.without(docs_df)
    assert (
        unchanged_index.n_docs,
        unchanged_index.n_terms,
        empty_index.n_docs,
        empty_index.n_terms,
    ) == (2, 3, 0, 0)
    assert empty_index.search(make_benchmark_df(spark, [(1, "one")])).isEmpty()
