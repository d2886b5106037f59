import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from lapflow.llm import jaccard_join, queries
from lapflow.llm.jaccard_join import (
    BlockLimits,
    drop_near_duplicates,
    mark_near_duplicates,
)
from lapflow.llm.minhash import JaccardConfig, compute_band_hashes, build_ngram_sets
from tests.llm.building import (
    edge_case_documents,
    make_documents_df,
    sort_rows,
    random_text,
    read,
    collect_sorted_rows,
)


def grams(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    """Compare all pairs and return (doc_id, class_id, n_links, class_size) for each row."""
    ngram_sets, link_counts, labels = (
        [grams(text) for _, text in rows],
        Counter(),
        list(range(len(rows))),
    )
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(ngram_sets[a]), len(ngram_sets[b])))
        if 5 * min_size >= 4 * max_size and 9 * len(
            ngram_sets[a] & ngram_sets[b]
        ) >= 4 * (min_size + max_size):
            link_counts.update((a, b))
            if labels[a] != labels[b]:
                labels = [
                    labels[a] if other == labels[b] else other for other in labels
                ]
    members = {
        label: [rows[i][0] for i, other in enumerate(labels) if other == label]
        for label in set(labels)
    }
    class_ids = {
        label: min((i for i in ids if i is not None), default=None)
        for label, ids in members.items()
    }
    return sort_rows(
        (row[0], class_ids[labels[i]], link_counts[i], len(members[labels[i]]))
        for i, row in enumerate(rows)
    )


def near_duplicate_documents() -> list[tuple]:
    """Build rows covering a large near-threshold cluster, a long chain, a shared passage, and pairs at and just below 0.8."""
    rng = random.Random(5)
    base_words = random_text(2, 90).split()
    chain_words = random_text(3, 500).split()
    cluster = [
        " ".join(word if rng.random() > 0.012 else f"x{i}" for word in base_words)
        for i in range(150)
    ]
    chain = [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 10)]
    passages = [f"{random_text(4, 60)} {random_text(100 + i, 15)}" for i in range(60)]
    boundary_texts = [
        " ".join(random_text(seed, 104).split()[:n])
        for seed, n in ((5, 104), (5, 84), (6, 104), (6, 83))
    ]
    texts = cluster + chain + passages + boundary_texts + [boundary_texts[0].upper()]
    rng.shuffle(texts)
    return [*edge_case_documents(), *enumerate(texts, 100)]


def test_jaccard_join_query_matches_brute_force(spark, folder):
    rows = [(doc["doc_id"], doc["text"]) for doc in read(folder, "documents")]
    assert collect_sorted_rows(queries.jaccard_join(spark, folder)) == [
        (*row, row[0] == row[1]) for row in brute_force_jaccard_join(rows)
    ]


def test_small_blocks_count_each_link_exactly_once(spark, no_broadcast):
    rows = near_duplicate_documents()
    marked_df = mark_near_duplicates(
        make_documents_df(spark, rows), block=BlockLimits(texts=16, grams=1000)
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "class_id", "n_links", "class_size"
    ) == brute_force_jaccard_join(rows)


def test_drop_near_duplicates_keeps_one_row_with_lowest_id_per_class(spark):
    text = random_text(7, 100)
    rows = [
        (None, text),
        (3, f"{text} more"),
        (2, text),
        (2, text),
        (5, random_text(8, 100)),
        (6, None),
        (7, " "),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
    ) == [rows[2], rows[4], rows[5]]


def test_skipping_connected_tiles_yields_same_classes_as_brute_force(spark):
    rows = near_duplicate_documents()
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows),
        block=BlockLimits(texts=16, grams=1000, crowd=20),
    )
    classes = {
        (class_id, size) for _, class_id, _, size in brute_force_jaccard_join(rows)
    }
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (class_id,) for class_id, _ in classes
    )


def test_large_cluster_is_deduplicated_with_about_one_tile_per_text(spark, monkeypatch):
    original_verified = jaccard_join._verified
    load_counts = []

    def spy_verified(texts, nodes, tiles, config):
        load_counts.append(tiles.count())
        return original_verified(texts, nodes, tiles, config)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verified)
    rows = [(i, f"{random_text(9, 100)} x{i}") for i in range(2000)]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows), block=BlockLimits(texts=50, crowd=100)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,)]
    # Verifying every tile would load each text 40 times.
    assert sum(load_counts) < 1.5 * len(rows)


@pytest.mark.parametrize(
    ("threshold", "recall"),
    [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (0.95, 0.999), (1, 0.99)],
)
def test_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, rows = JaccardConfig(threshold=threshold, recall=recall).banding()
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )
    assert bands * rows <= 128


def test_banding_raises_when_recall_is_unreachable_within_hash_budget():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardConfig(threshold=0.01).banding()


def test_collision_rate_at_threshold_matches_theoretical_probability():
    config = JaccardConfig(recall=0.9)
    texts = [random_text(seed, 104).split() for seed in range(3000)]
    full_sets, truncated_sets = (
        build_ngram_sets(pa.array([" ".join(words[:n]) for words in texts]), 5)
        for n in (104, 84)
    )
    bands, rows = config.banding()
    collision_rate = (
        (
            compute_band_hashes(full_sets, config)
            == compute_band_hashes(truncated_sets, config)
        )
        .any(axis=1)
        .mean()
    )
    assert collision_rate == pytest.approx(1 - (1 - 0.8**rows) ** bands, abs=0.02)
