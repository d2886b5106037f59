import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lapflow.llm import queries
from lapflow.llm.mixing import MixConfig, mix_sources, plan_mix, cycle_weights
from lapflow.llm.rows import row_key
from lapflow.operators.ranking import with_prefix_sums
from tests.llm.building import (
    edge_case_documents,
    make_documents_df,
    random_text,
    read,
    collect_sorted_rows,
    write,
)

WEIGHTS = (1, 2, 3)


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_mixing_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: WEIGHTS[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(w for s, w in weights.items() if s not in capped),
        )
        targets = {
            source: capped.get(source, words_per_weight * weight)
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def skewed_documents() -> list[tuple]:
    """Return documents from a large source, sources that hit the epoch cap in turn, a blank source and a null source."""
    counts = {"Big": 200, "a": 1, "b": 12, "é": 22, "😀": 30, "￿": 25, "": 3}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (100 + i, random_text(i, 20 + i % 50), "en", source, 0)
        for i, source in enumerate(sources)
    ]
    return (
        rows + rows[:1] * 5 + [(99, " ", "en", "blank", 1)] + edge_case_documents()[:13]
    )


@pytest.mark.parametrize("uneven", [False, True])
def test_each_source_meets_its_word_target(
    spark, folder, tmp_path, many_partitions, uneven
):
    folder = write(tmp_path, documents=skewed_documents()) if uneven else folder
    docs = read(folder, "documents")
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc in docs:
        sizes[doc["source"]] += count_words(doc["text"])
    targets = reference_mixing_targets(sizes)
    result = queries.source_mix(spark, folder).collect()
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        (d["doc_id"], count_words(d["text"])) for d in docs
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = targets[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        rows_by_source[row.source].append(row)
    for source, rows in rows_by_source.items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 0.5
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(spark, skewed_documents())
    weights = cycle_weights(*WEIGHTS)
    plan = collect_sorted_rows(plan_mix(docs_df, weights))
    assert collect_sorted_rows(plan_mix(docs_df.repartition(5), weights)) == plan
    assert collect_sorted_rows(plan_mix(docs_df, weights, MixConfig(seed=1))) != plan


def test_mix_word_counts_match_plan(spark):
    rows = skewed_documents()
    weights = cycle_weights(*WEIGHTS)
    docs_df = make_documents_df(spark, rows)
    texts = {row[0]: row[1] for row in rows}
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs_df, weights).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mix_sources(docs_df, weights).collect():
        actual_counts[row.doc_id] += count_words(row.text)
        full_text = texts[row.doc_id]
        assert row.text == full_text or (
            full_text.startswith(row.text) and row.n_chars == len(row.text)
        )
    assert actual_counts == planned_counts


def test_zero_or_null_weight_sources_are_skipped_and_others_reach_epoch_cap(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b", None, "x"), (2, "c d e", None, "y"), (3, "f", None, "z")]
    )
    plan_df = plan_mix(
        docs_df,
        F.expr("CASE source WHEN 'x' THEN 1 WHEN 'y' THEN 0 END"),
        MixConfig(share=5),
    )
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 0.0, 0),
        (3, 0.0, 0),
    ]


def test_prefix_sums_carry_across_buckets_of_large_group(spark, many_partitions):
    df = spark.range(500).select("id", (F.col("id") < 450).alias("group"))
    expected = [(i, sum(range(0 if i < 450 else 450, i))) for i in range(500)]
    assert (
        collect_sorted_rows(
            with_prefix_sums(df, ["id"], ["id"], "group"), "id", "id_before"
        )
        == expected
    )


def test_plan_matches_sequential_sampling_in_hash_order(spark, many_partitions):
    docs_df = make_documents_df(spark, skewed_documents())
    docs_by_source = defaultdict(list)
    expected = []
    for row in docs_df.orderBy(
        F.xxhash64(F.lit(MixConfig.seed), row_key(docs_df))
    ).collect():
        docs_by_source[row.source].append((row.doc_id, count_words(row.text)))
    targets = reference_mixing_targets(
        {
            source: sum(size for _, size in rows)
            for source, rows in docs_by_source.items()
        }
    )
    for source, rows in docs_by_source.items():
        budget, sampled_counts = int(targets[source] + Fraction(1, 2)), [0] * len(rows)
        for i, (_, size) in [*enumerate(rows)] * 3:
            sampled_counts[i], budget = sampled_counts[i] + min(
                size, budget
            ), budget - min(size, budget)
        expected += [
            (doc_id, n_words) for (doc_id, _), n_words in zip(rows, sampled_counts)
        ]
    assert collect_sorted_rows(
        plan_mix(docs_df, cycle_weights(*WEIGHTS)), "doc_id", "taken"
    ) == sorted(expected)
