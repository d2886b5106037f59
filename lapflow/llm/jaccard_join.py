"""Self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. A single pass computes each text's n-gram set digest and band hashes. Identical sets collapse into one node.
2. A shuffle on the band hashes finds the buckets with multiple nodes. Nodes that share a bucket are candidates.
3. Candidates are packed into bounded-size blocks, co-locating likely matches. Two blocks that share a bucket form a
   tile, which one task verifies against the full n-gram sets. Every pair belongs to exactly one tile, however many
   bands it shares, and a skewed bucket only produces more tiles. No candidate is ever dropped.
4. Each tile emits a link count per node and a spanning forest instead of its pairs. The connected components of
   the forests are the duplicate clusters.

Exact duplicates take linear time. Counting the links among m distinct but similar texts takes m * m / 2 comparisons,
run as small matrix products across the executors. Dropping near-duplicates needs only cluster membership, so it skips
the tiles of a skewed bucket whose texts are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.llm.batches import limit_batch_bytes
from lapflow.llm.minhash import (
    JaccardConfig,
    compute_band_hashes,
    build_ngram_sets,
    count_intersections,
)
from lapflow.llm.rows import (
    KEY,
    join_by_row_key,
    lookup_by_row_key,
    valid_utf8_text,
    row_key,
)
from lapflow.ml.tasks import from_matrix, to_matrix
from lapflow.operators.components import single_graph_components
from lapflow.operators.joins import join_summary
from lapflow.runtime import spool

SIGNATURE_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BlockLimits:
    """Approximate limits on block size, which determine task memory usage. None of them affects the result.

    A bucket with more than ``crowd`` texts is treated as skewed: it has enough tiles to make pruning worthwhile.
    """

    texts: int = 512
    grams: int = 500_000
    crowd: int = 8192


def mark_near_duplicates(
    docs: DataFrame,
    rules: JaccardConfig = JaccardConfig(),
    block: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Add ``class_id``, ``class_size``, ``n_links`` and ``kept`` to every row.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates and repeated
    rows. A cluster is a connected component of these links. Its ``class_id`` is its smallest ``doc_id`` (nulls last),
    and that row is kept. Null, empty and blank texts are duplicates of each other, and a text shorter than one n-gram
    matches only texts with the same words.
    """
    class_id = F.col("keeper.id").alias("class_id")
    is_kept = (F.col(KEY) == F.col("keeper")).alias("kept")
    labels = _find_duplicate_clusters(docs, rules, block).select(
        KEY, class_id, "class_size", "n_links", is_kept
    )
    return join_by_row_key(docs, row_key(docs), labels)


def drop_near_duplicates(
    docs: DataFrame,
    rules: JaccardConfig = JaccardConfig(),
    block: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return exactly one unchanged row per cluster, as defined by ``mark_near_duplicates``."""
    texts, _, nodes = _nodes(docs, rules)
    members = _join_roots(nodes, _find_connected_components(texts, nodes, rules, block))
    return lookup_by_row_key(
        docs, members.groupBy("root").agg(_min_key().alias(KEY)).select(KEY)
    ).select("row.*")


def _nodes(
    docs: DataFrame, rules: JaccardConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the keyed texts, their signatures, and one ``node`` per distinct n-gram set."""
    rules.banding()
    texts = docs.select(row_key(docs), valid_utf8_text().alias("text"))
    signatures = spool(_compute_signatures(texts, rules))
    nodes = signatures.groupBy("digest").agg(
        _min_key().alias(KEY),
        F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in ("n_grams", "bands")),
    )
    return (
        texts,
        signatures,
        spool(nodes.withColumn("node", F.monotonically_increasing_id())),
    )


def _find_duplicate_clusters(
    docs: DataFrame, rules: JaccardConfig, block: BlockLimits
) -> DataFrame:
    """Return each distinct row's ``n_links``, with the ``keeper`` and ``class_size`` of its cluster."""
    texts, signatures, nodes = _nodes(docs, rules)
    cells = _group_into_cells(
        _drop_singleton_buckets(_explode_bands(nodes)), block, F.lit(True)
    )
    links = spool(
        _verified(texts, nodes, _build_tiles(_pair_cells(cells, cells)), rules)
    )
    roots = single_graph_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    link_counts = (
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(roots, "node")
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    root = F.coalesce("root", "node").alias("root")
    members = spool(
        nodes.join(link_counts, "node", "left").select(
            "digest", KEY, "copies", n_links, root
        )
    )

    clusters = members.groupBy("root").agg(
        _min_key().alias("keeper"), F.sum("copies").alias("class_size")
    )
    members = join_summary(members.drop(KEY), clusters, "root")
    return join_summary(signatures.select(KEY, "digest").distinct(), members, "digest")


def _find_connected_components(
    texts: DataFrame, nodes: DataFrame, rules: JaccardConfig, size: BlockLimits
) -> DataFrame:
    """Map each linked ``node`` to its component's ``root``, with the same result as verifying every tile.

    In a skewed bucket, each block is first compared only with itself. One representative per resulting component is
    then compared in the same way, for as long as each round halves their number. Finally, nodes outside a bucket's
    largest component are compared with the whole bucket, so the only pairs skipped are within a single component.
    """

    def build_forests(entries: DataFrame, is_probe: Column) -> DataFrame:
        return _verified(
            texts,
            nodes,
            _build_requested_tiles(_group_into_cells(entries, size, is_probe)),
            rules,
        ).select("node", "root")

    def merge_forests(*forests: DataFrame) -> DataFrame:
        return spool(
            single_graph_components(
                reduce(DataFrame.unionByName, forests).toDF("a", "b")
            )
        )

    entries = _drop_singleton_buckets(_explode_bands(nodes))
    is_small = F.col("n_nodes") <= size.crowd
    skewed_entries = entries.filter(~is_small)
    if not (n_entries := skewed_entries.count()):
        return merge_forests(build_forests(entries, F.lit(True)))

    roots = merge_forests(build_forests(skewed_entries, F.lit(False)))
    representative_aggs = [
        F.min_by(name, "node").alias(name) for name in ("node", "n_grams")
    ]
    while True:
        representatives = _drop_singleton_buckets(
            _join_roots(skewed_entries, roots)
            .groupBy("bucket", "root")
            .agg(*representative_aggs)
        )
        if not 0 < 2 * (n_representatives := representatives.count()) <= n_entries:
            break
        roots = merge_forests(roots, build_forests(representatives, is_small))
        n_entries = n_representatives

    with_roots = _join_roots(entries, roots)
    largest = F.max_by("root", F.struct("count", "root")).alias("largest")
    buckets = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(largest, F.count("*").alias("n_roots"))
    )
    unresolved = spool(
        join_summary(with_roots, buckets.filter("n_roots > 1"), "bucket")
    )
    return merge_forests(
        roots, build_forests(unresolved, F.col("root") != F.col("largest"))
    )


def _join_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _min_key() -> Column:
    return F.min_by(KEY, F.struct(F.col(KEY)["id"].isNull(), KEY))


def _compute_signatures(texts: DataFrame, rules: JaccardConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, SIGNATURE_BYTES_PER_BATCH):
            sets = build_ngram_sets(batch["text"], rules.words)
            digests = [xxhash.xxh3_128_digest(ngrams) for ngrams in sets]
            sizes = [len(ngrams) for ngrams in sets]
            bands = from_matrix(compute_band_hashes(sets, rules))
            yield pa.record_batch(
                {KEY: batch[KEY], "digest": digests, "n_grams": sizes, "bands": bands}
            )

    key_type = texts.schema[KEY].dataType.simpleString()
    return texts.mapInArrow(
        hash_batches,
        f"{KEY} {key_type}, digest binary, n_grams bigint, bands array<bigint>",
    )


def _explode_bands(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "n_grams", F.explode("bands").alias("bucket"))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of multi-node buckets, adding each bucket's size (``n_nodes``) and lowest node (``first``)."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n_nodes"), F.min("node").alias("first")
    )
    return spool(join_summary(entries, buckets.filter("n_nodes > 1"), "bucket"))


def _group_into_cells(
    entries: DataFrame, size: BlockLimits, is_probe: Column
) -> DataFrame:
    """Assign nodes to blocks and collect the ``nodes`` of each (``bucket``, ``block``) cell.

    ``asks`` marks the cells that contain a probe node, which must be compared with every other node in the bucket.
    """
    entries = entries.withColumn("asks", is_probe)
    has_probe = F.bool_or("asks").alias("asks")
    # Similar texts usually share their largest bucket, so keying on its first node co-locates them in few blocks.
    cohort_key = F.max_by("first", F.struct("n_nodes", -F.col("first")))
    candidates = entries.groupBy("node", "n_grams").agg(
        F.xxhash64(cohort_key, F.bool_or("asks")).alias("cohort")
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / size.texts, F.sum("n_grams") / size.grams)
    ).alias("n_blocks")
    block = F.xxhash64("cohort", F.pmod(F.xxhash64("node"), F.col("n_blocks"))).alias(
        "block"
    )
    blocks = join_summary(
        candidates, candidates.groupBy("cohort").agg(n_blocks), "cohort"
    ).select("node", block)

    # Salt the blocks of a skewed bucket so that no single task has to enumerate all of its tiles.
    n_salts = F.ceil(F.col("n_nodes") / size.texts).alias("n_lanes")
    cells = entries.join(blocks, "node").groupBy("bucket", n_salts, "block")
    cells = cells.agg(F.collect_list("node").alias("nodes"), has_probe)
    return spool(cells.withColumn("lane", F.pmod("block", "n_lanes")))


def _pair_cells(cells: DataFrame, other_cells: DataFrame) -> DataFrame:
    """Join ``cells`` to ``other_cells`` within each bucket, adding the ``partner`` block and ``partner_nodes``."""
    explode_salts = "explode(sequence(0, n_lanes - 1)) AS lane"
    other_cells = other_cells.selectExpr(
        "bucket", explode_salts, "block AS partner", "nodes AS partner_nodes"
    )
    return cells.join(other_cells, ["bucket", "lane"])


def _build_tiles(cell_pairs: DataFrame) -> DataFrame:
    """Return one row per ``node``, its ``block``, and each ``partner`` block in which it has a candidate."""
    cell_pairs = cell_pairs.filter("block != partner OR size(nodes) > 1").groupBy(
        "block", "partner"
    )
    tile_sides = cell_pairs.agg(
        F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes")
    )
    return spool(
        tile_sides.select(F.explode("nodes").alias("node"), "block", "partner")
    )


def _build_requested_tiles(cells: DataFrame) -> DataFrame:
    """Build tiles for each block with itself, and for block pairs where at least one side has a probe node."""
    probe_cells = cells.filter("asks")
    non_probe_cells = cells.filter("NOT asks")
    tile_sides = (
        _pair_cells(cells, probe_cells).select("block", "partner", "nodes"),
        _pair_cells(non_probe_cells, probe_cells).select(
            "partner", "block", "partner_nodes"
        ),
        non_probe_cells.selectExpr("block", "block AS partner", "nodes"),
    )
    return _build_tiles(reduce(DataFrame.union, tile_sides))


def _verified(
    texts: DataFrame, nodes: DataFrame, tiles: DataFrame, rules: JaccardConfig
) -> DataFrame:
    """Verify candidate pairs and return, per tile and linked ``node``, its matching row count and local ``root``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, copies, block, partner = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "partner")
        )
        left = np.flatnonzero(block <= partner)
        right = np.flatnonzero(block >= partner)
        is_candidate = np.zeros((len(left), len(right)), bool)
        for band in to_matrix(tile["bands"]).T:
            is_candidate |= band[left, None] == band[right]
        if block[0] == partner[0]:
            is_candidate = np.triu(is_candidate, 1)

        sets = build_ngram_sets(tile["text"].combine_chunks(), rules.words)
        sizes = np.array([len(ngrams) for ngrams in sets])
        overlap = count_intersections(sets, left, right)
        a, b = np.nonzero(
            is_candidate
            & (
                overlap / (sizes[left, None] + sizes[right] - overlap)
                >= rules.threshold
            )
        )
        src = np.concatenate([left[a], right[b]])
        dst = np.concatenate([right[b], left[a]])
        n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
        roots = ids[_find_local_roots(src, dst, len(ids))]
        return pa.table({"node": ids, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    candidates = nodes.join(tiles.select("node").distinct(), "node").select(
        KEY, "node", "copies", "bands"
    )
    tile_rows = (
        texts.dropDuplicates([KEY]).join(candidates, KEY).drop(KEY).join(tiles, "node")
    )
    tile_rows = tile_rows.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return tile_rows.groupBy("low", "high").applyInArrow(
        verify_tile, "node bigint, n_links bigint, root bigint"
    )


def _find_local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component. Edges must be listed in both directions."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
