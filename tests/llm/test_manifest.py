from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lapflow.llm.manifest import (
    MANIFEST_COLUMNS,
    Manifest,
    MerkleTreeConfig,
    butterfly_reduce,
)
from tests.llm.building import (
    edge_case_documents,
    make_documents_df,
    collect_sorted_rows,
    table,
)
from tests.llm.merkle_by_hand import (
    digest,
    compute_root_from_proof,
    hash_leaf,
    build_manifest,
    build_merkle_tree,
)

# U+FF5E sorts before the emoji in UTF-8 byte order, but after it in UTF-16 code unit order.
SOURCE_SIZES = {
    None: 3,
    "": 1,
    "-": 16,
    "a": 17,
    "b": 256,
    "hot": 700,
    "～": 2,
    "😀": 257,
}


def collect_manifest(df) -> list[dict]:
    return df.orderBy("source", "position").toArrow().to_pylist()


@pytest.mark.parametrize(("fanout", "local_levels"), [(16, 2), (16, 1), (3, 1)])
def test_digests_and_proofs_match_reference_merkle_tree(spark, fanout, local_levels):
    rows = [
        (7 * n % 1009, f"text {n}", "en", source, n)
        for source, size in SOURCE_SIZES.items()
        for n in range(size)
    ]
    rows += [
        (n, "alone", None, f"small {n}") for n in range(11)
    ] + edge_case_documents()
    manifest = Manifest.build(
        make_documents_df(spark, rows),
        MerkleTreeConfig(fanout=fanout, local_levels=local_levels),
    )
    expected = build_manifest(table("documents", rows).to_pylist(), fanout)
    assert collect_manifest(manifest.proofs()) == [
        {name: doc[name] for name in MANIFEST_COLUMNS} for doc in expected
    ]
    assert manifest.root() == expected[0]["root"]


def test_butterfly_reduce_handles_trees_of_any_width(spark):
    nodes_by_width = {
        width: [digest(f"{width} {n}") for n in range(width)] for width in range(1, 30)
    }
    rows = [
        (width, n, node, width)
        for width, nodes in nodes_by_width.items()
        for n, node in enumerate(nodes)
    ]
    partitions_df = spark.createDataFrame(
        rows, "tree int, partition bigint, node string, width bigint"
    )
    actual = (
        butterfly_reduce(partitions_df, 29, fanout=3)
        .orderBy("tree", "partition")
        .toArrow()
        .to_pylist()
    )
    expected_trees = (build_merkle_tree(nodes, 3) for nodes in nodes_by_width.values())
    assert [(row["node"], row["proof"]) for row in actual] == [
        (root, proof) for root, proofs in expected_trees for proof in proofs
    ]


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_corpus(spark):
    leaf = digest("1:7" + "3:web" + "-" + "1:1" + "2:é")
    docs_df = make_documents_df(spark, [(7, "é", None, "web", 1)])
    conflicting_columns_df = docs_df.withColumns(
        dict.fromkeys(["leaf", "rank", "tree", "position", "name"], F.lit("clash"))
    )
    verified_df = Manifest.build(conflicting_columns_df).verify(conflicting_columns_df)
    assert collect_sorted_rows(
        verified_df, "leaf", "subroot", "root", "proof", "verified"
    ) == [(leaf, leaf, leaf, [], True)]
    empty_manifest = Manifest.build(docs_df.limit(0))
    assert empty_manifest.root() is None and empty_manifest.verify(docs_df).isEmpty()


def test_reloaded_manifest_detects_changed_missing_and_added_documents(spark, tmp_path):
    rows = [(n, f"text {n}", "en", "ab"[n % 2], 6) for n in range(40)]
    rows += [
        (50, "twin", "en", "a", 4),
        (50, "other twin", "en", "a", 10),
        (60, None),
        (None, "no id"),
    ]
    Manifest.build(make_documents_df(spark, rows)).save(str(tmp_path))
    changed_rows = [(0, "Text 0", "en", "a", 6), (1, "text 1", "en", "a", 6), (60, "")]
    current_df = make_documents_df(
        spark, [*changed_rows, *rows[3:41], rows[-1], (99, "added")]
    )

    manifest = Manifest.load(spark, str(tmp_path))
    failures = {
        row["doc_id"]: row
        for row in collect_manifest(manifest.verify(current_df))
        if not row["verified"]
    }
    assert sorted(failures) == [0, 1, 2, 50, 60] and failures[2]["folded_root"] is None
    assert failures[50]["leaf"] == hash_leaf(
        table("documents", rows[41:42]).to_pylist()[0]
    )
    for doc in table("documents", changed_rows).to_pylist():
        assert failures[doc["doc_id"]]["folded_root"] == compute_root_from_proof(
            hash_leaf(doc), failures[doc["doc_id"]]["proof"]
        )
    assert collect_sorted_rows(manifest.unlisted(current_df), "doc_id") == [
        (0,),
        (1,),
        (60,),
        (99,),
    ]


def test_manifest_diff_reports_added_removed_and_changed_documents(spark, tmp_path):
    unchanged_rows = [(n, f"text {n}", "en", "a") for n in range(600)]
    old_rows = [
        (700, "old", "en", "a"),
        (701, "gone", "en", "a"),
        (1, "moves", "en", "b"),
        (None, None),
        (5, "twice"),
    ]
    new_rows = [
        (700, "new", "en", "a"),
        (1, "moves", "en", "c"),
        (None, ""),
        (5, "twice"),
        (5, "twice"),
    ]
    Manifest.build(make_documents_df(spark, unchanged_rows + old_rows)).save(
        str(tmp_path)
    )
    old_manifest = Manifest.load(spark, str(tmp_path))
    new_manifest = Manifest.build(make_documents_df(spark, unchanged_rows + new_rows))
    assert collect_sorted_rows(
        old_manifest.changes(new_manifest),
        "source",
        "doc_id",
        "change",
        "n_removed",
        "n_added",
    ) == [
        ("a", 700, "changed", 1, 1),
        ("a", 701, "removed", 1, 0),
        ("b", 1, "removed", 1, 0),
        ("c", 1, "added", 0, 1),
        (None, 5, "added", 0, 1),
        (None, None, "changed", 1, 1),
    ]
    assert (
        old_manifest.leaves_in_doubt(new_manifest).count()
        == len(unchanged_rows + old_rows) - 2 * 256
    )
    assert new_manifest.changes(new_manifest).isEmpty()
    assert set(
        collect_sorted_rows(
            Manifest.build(make_documents_df(spark, [])).changes(new_manifest), "change"
        )
    ) == {("added",)}
    with pytest.raises(ValueError, match="shape"):
        new_manifest.changes(replace(new_manifest, shape=MerkleTreeConfig(fanout=2)))
