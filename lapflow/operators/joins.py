"""Joins that tolerate skewed keys."""

from collections.abc import Iterable
from dataclasses import dataclass
from heapq import nlargest
from itertools import chain, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.functions.arrays import array_literal
from lapflow.runtime import spool

MAX_LISTED_RACES = 2000
MAX_RACE_RANGES = 64
# Row filters are compiled into the scan loop. A long loop is slow, and the JVM won't JIT-compile it above 8,000 bytes.
RANGES_PER_ROW_FILTER = 4
BITMAP_BITS_PER_RACE = 32
# The bitmap is serialized with every task, so its size is capped at the cost of more false positives.
MAX_BITMAP_WORDS = 1 << 14
LABELS_PER_ROW = 10_000


@dataclass(frozen=True)
class LargeRaceSet:
    """A set of races too large for an IN list, held as a ``table`` plus a few id ``ranges`` for predicate pushdown.

    Ranges are not selective when the ids interleave with those of other races, so each race also sets a bit in
    ``sieve``, a bitmap used as a single-hash Bloom filter.
    """

    table: DataFrame
    ranges: list[tuple[int, int]]
    sieve: list[int]

    def admits(self) -> Column:
        """Test bitmap membership, with no false negatives and about one false positive in ``BITMAP_BITS_PER_RACE``."""
        word_idx, bit_mask = _bitmap_position(len(self.sieve))
        return (
            array_literal(self.sieve, "array<bigint>")[word_idx].bitwiseAND(bit_mask)
            != 0
        )

    def covers(self, column: str = "race_id", shift: int = 0) -> Column:
        """Test whether ``column``, a race id right-shifted by ``shift`` bits, falls in one of the ranges."""
        return _in_ranges(
            column, [(low >> shift, high >> shift) for low, high in self.ranges]
        )

    def spans(self) -> Column:
        """Return a shorter ``covers`` predicate for rows rather than partitions, excluding only the widest gaps."""
        gaps = [(high, low) for (_, high), (low, _) in pairwise(self.ranges)]
        widest_gaps = sorted(
            nlargest(RANGES_PER_ROW_FILTER - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = [self.ranges[0][0], *chain(*widest_gaps), self.ranges[-1][1]]
        return _in_ranges("race_id", zip(bounds[::2], bounds[1::2]))


Races = DataFrame | LargeRaceSet | Iterable[int]


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, such as their own aggregate, avoiding stragglers on hot keys.

    Spark broadcasts the summary if it is small at runtime and otherwise splits skewed partitions. However, it skips
    the skew optimization when an upstream or downstream operator shares the join's partitioning. Adding the key's
    hash to the join key gives the join its own partitioning without changing the result. The hash comes first
    because Spark sorts by a leading numeric column several times faster than by an array.
    """
    key = [key] if isinstance(key, str) else key
    key_hash = F.hash(
        *(F.col(name).cast(rows.schema[name].dataType.simpleString()) for name in key)
    )
    joined = rows.withColumn("key_hash", key_hash).join(
        summary.withColumn("key_hash", key_hash), ["key_hash", *key], how
    )
    return joined.drop("key_hash")


def with_exists_flag(
    rows: DataFrame, flag_col: str, other: DataFrame, key: str = "race_id"
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``. Expects unique keys in ``rows``."""
    existing_keys = other.select(key).distinct().withColumn(flag_col, F.lit(True))
    return rows.join(existing_keys, key, "left").fillna(False, [flag_col])


def cross_join_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross join ``rows`` with the distinct values of the single-column ``labels`` to produce a dense grid.

    The labels are bucketed into arrays of bounded size, so any number of labels is supported.
    """
    (label_col,), labels = labels.columns, spool(labels.distinct())
    n_buckets = max(1, ceil(labels.count() / LABELS_PER_ROW))
    buckets = labels.groupBy(
        F.pmod(F.hash(label_col), F.lit(n_buckets)).alias("pack")
    ).agg(F.collect_list(label_col).alias("labels"))
    replicated = rows.withColumn(
        "pack", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return join_summary(replicated, spool(buckets), "pack").select(
        *rows.columns, F.explode("labels").alias(label_col)
    )


def keep_races(rows: DataFrame, races: Races) -> DataFrame:
    """Filter to ``races``, given as a DataFrame with ``race_id``, or as ids or ranges that are pushed down."""
    if isinstance(races, LargeRaceSet):
        rows, races = rows.filter(races.spans()), races.table
    if isinstance(races, DataFrame):
        return join_summary(
            rows, races.select("race_id"), "race_id", "left_semi"
        ).select(*rows.columns)
    ids = ", ".join(f"{int(race_id)}L" for race_id in races)
    return rows.filter(f"race_id IN ({ids})" if ids else "false")


def skip_other_races(rows: DataFrame, races: Races) -> DataFrame:
    """Approximate ``keep_races`` without a shuffle. A later join must remove the few false positives."""
    return (
        rows.filter(races.spans() & races.admits())
        if isinstance(races, LargeRaceSet)
        else keep_races(rows, races)
    )


def races_in(rows: DataFrame) -> LargeRaceSet | list[int]:
    """Return the race ids in ``rows`` for predicate pushdown, as a list or, if there are many, a ``LargeRaceSet``."""
    races = rows.select("race_id").dropna().distinct()
    collected = races.take(MAX_LISTED_RACES + 1)
    if len(collected) <= MAX_LISTED_RACES:
        return [row.race_id for row in collected]
    partitioned = spool(
        races.repartitionByRange(MAX_RACE_RANGES, "race_id").withColumn(
            "band", F.spark_partition_id()
        )
    )
    partition_stats = (
        partitioned.groupBy("band")
        .agg(F.min("race_id"), F.max("race_id"), F.count("*"))
        .collect()
    )
    n_words = min(
        ceil(sum(size for *_, size in partition_stats) * BITMAP_BITS_PER_RACE / 64),
        MAX_BITMAP_WORDS,
    )
    word_idx, bit_mask = _bitmap_position(n_words)
    words = dict(partitioned.groupBy(word_idx).agg(F.bit_or(bit_mask)).collect())
    ranges = sorted((low, high) for _, low, high, _ in partition_stats)
    return LargeRaceSet(
        partitioned.select("race_id"), ranges, [words.get(i, 0) for i in range(n_words)]
    )


def _in_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    return F.expr(
        " OR ".join(
            dict.fromkeys(
                f"({column} >= {low}L AND {column} <= {high}L)" for low, high in ranges
            )
        )
    )


def _bitmap_position(n_words: int) -> tuple[Column, Column]:
    """Return a race's word index in the bitmap and its bit mask within that word."""
    hash_sql = "xxhash64(bigint(race_id))"
    return F.expr(f"int(pmod({hash_sql} >> 6, {n_words}))"), F.expr(
        f"shiftleft(1L, int({hash_sql} & 63))"
    )
