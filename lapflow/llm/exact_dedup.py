"""Exact deduplication by deterministic block naming, using only DataFrame functions.

Texts are split into fixed-size blocks. Sorting assigns each distinct block a unique integer id (the ``name`` column).
Adjacent ids are then paired and assigned new ids in the same way, level by level, until each text has a single id.
Equality is never decided by a hash, so no collision, accidental or adversarial, can drop a document.
See Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in strings, trees and arrays" (1972).
"""

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapflow.functions.arrays import bind, make_struct
from lapflow.llm.rows import (
    KEY,
    join_by_row_key,
    lookup_by_row_key,
    row_key,
    text_or_empty,
)
from lapflow.operators.joins import join_summary
from lapflow.runtime import spool

BLOCK_BYTES = 2048
SORT_BUCKETS = 1 << 20
OCCURRENCE_COLUMNS = (KEY, "length", "position")


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, keeping the largest ``doc_id`` of each duplicate group.

    Texts are compared byte for byte, and null is treated as empty. ``group_size`` counts all rows, including repeated
    ones, and every copy of the retained row is marked as kept. A null id is kept only if its group has no other id.
    """
    keep_id = F.col("keeper.id")
    dedup_columns = [
        keep_id.alias("keep_id"),
        "group_size",
        keep_id.eqNullSafe(F.col(KEY)["id"]).alias("kept"),
    ]
    return join_by_row_key(
        docs,
        row_key(docs),
        _find_duplicate_groups(docs, block_bytes).select(KEY, *dedup_columns),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return exactly one unmodified row per distinct text, choosing one with the largest ``doc_id``."""
    canonical_keys = (
        _find_duplicate_groups(docs, block_bytes)
        .filter(F.col(KEY) == F.col("keeper"))
        .select(KEY)
    )
    return lookup_by_row_key(docs, spool(canonical_keys)).select("row.*")


def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct row with the canonical row key (``keeper``) and ``group_size`` of its duplicate group."""
    length = (
        F.greatest(F.ceil(F.octet_length(text_or_empty()) / block_bytes), F.lit(1))
        .cast("int")
        .alias("length")
    )
    texts = docs.select(
        row_key(docs), length, text_or_empty().cast("binary").alias("bytes")
    )
    hashes = F.transform(
        _split_into_blocks(block_bytes), lambda block: F.xxhash64(block)
    ).alias("hashes")
    distinct_rows = spool(
        texts.select(KEY, "length", hashes).groupBy(KEY, "length", "hashes").count()
    )
    n_blocks, max_length = distinct_rows.agg(
        F.sum(F.col("length") * F.col("count")), F.max("length")
    ).first()
    n_salts = isqrt(n_blocks or 1)

    blocks = texts.select(
        KEY,
        "length",
        F.posexplode(_split_into_blocks(block_bytes)).alias("position", "symbol"),
    )
    symbols = _collect_frequent_occurrences(blocks, distinct_rows, n_salts)
    text_ids_by_level = []
    for level in range(((max_length or 1) - 1).bit_length() + 1):
        symbol_ids = spool(_assign_symbol_ids(symbols))
        text_id = make_struct(level=F.lit(level), name=F.col("name")).alias("identity")
        text_ids_by_level.append(symbol_ids.filter("length = 1").select(KEY, text_id))
        symbols = _collect_occurrences(
            _pair_adjacent_ids(symbol_ids.filter("length > 1")), n_salts
        )

    text_ids = reduce(DataFrame.unionByName, text_ids_by_level).dropDuplicates([KEY])
    rows_with_ids = spool(text_ids.join(distinct_rows.select(KEY, "count"), KEY))
    groups = rows_with_ids.groupBy("identity").agg(
        F.max(KEY).alias("keeper"), F.sum("count").alias("group_size")
    )
    return join_summary(rows_with_ids, groups, "identity")


def _split_into_blocks(block_bytes: int) -> Column:
    def split_bytes(data: Column) -> Column:
        positions = F.sequence(F.lit(0), F.col("length") - 1)
        return F.transform(
            positions,
            lambda position: F.substring(data, position * block_bytes + 1, block_bytes),
        )

    return bind(F.col("bytes"), split_bytes)


def _collect_occurrences(symbols: DataFrame, n_salts: int) -> DataFrame:
    """Collect the occurrences (``uses``) of each ``symbol`` into at most ``n_salts`` rows.

    Setting ``n_salts`` to the square root of the total occurrence count keeps both rows and sort buckets small, even
    if all blocks are identical.
    """
    salt = F.pmod(F.xxhash64(KEY, "position"), F.lit(n_salts))
    return (
        symbols.groupBy("symbol", salt)
        .agg(F.collect_set(F.struct(*OCCURRENCE_COLUMNS)).alias("uses"))
        .select("symbol", "uses")
    )


def _collect_frequent_occurrences(
    blocks: DataFrame, distinct_rows: DataFrame, n_salts: int
) -> DataFrame:
    """Apply ``_collect_occurrences`` only to blocks occurring over ``n_salts`` times, so most data skips its shuffle.

    The ``hashes`` in ``distinct_rows`` only route blocks to the sort. There are fewer than ``(n_salts + 1) ** 2``
    occurrences, so at most ``n_salts`` hashes are frequent, which is a broadcast of 220,000 values for 100 TB.
    """
    hash_counts = (
        distinct_rows.select(F.explode("hashes").alias("hash"), "count")
        .groupBy("hash")
        .agg(F.sum("count").alias("n_uses"))
    )
    frequent_hashes = F.broadcast(
        spool(hash_counts.filter(F.col("n_uses") > n_salts).select("hash"))
    )
    blocks = blocks.withColumn("hash", F.xxhash64("symbol"))
    rare_blocks = blocks.join(frequent_hashes, "hash", "left_anti").select(
        "symbol", F.array(F.struct(*OCCURRENCE_COLUMNS)).alias("uses")
    )
    return rare_blocks.unionByName(
        _collect_occurrences(blocks.join(frequent_hashes, "hash", "left_semi"), n_salts)
    )


def _assign_symbol_ids(symbols: DataFrame) -> DataFrame:
    """Return each ``symbol`` occurrence with an id (``name``) derived from its sort bucket and its rank in that bucket."""
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(SORT_BUCKETS))
    rank = (
        F.dense_rank().over(Window.partitionBy("lane").orderBy("symbol")).cast("long")
    )
    with_ids = symbols.withColumn("lane", bucket).select(
        "uses", (rank * SORT_BUCKETS + F.col("lane")).alias("name")
    )
    return with_ids.select(F.inline("uses"), "name")


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's symbols. A trailing unpaired id is paired with null."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    length = F.shiftright(F.col("length") + 1, 1)
    position = F.shiftright("position", 1)
    pairs = symbol_ids.groupBy(KEY, length.alias("length"), position.alias("position"))
    return pairs.agg(make_struct(left=left, right=right).alias("symbol"))
