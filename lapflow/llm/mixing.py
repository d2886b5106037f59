"""Mix sources to target weights with exact word counts, using only DataFrame functions.

Each source is sampled in a seeded random order until its word budget is reached, repeating for further epochs if
needed. Distributed prefix sums give each document its offset, so no single task has to process an entire source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.functions.arrays import make_struct
from lapflow.llm.rows import KEY, lookup_by_row_key, row_key, text_or_empty
from lapflow.operators.joins import join_summary
from lapflow.operators.ranking import rank_globally, with_prefix_sums
from lapflow.runtime import spool

WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``share`` is the output word count as a multiple of the input's. Each source is used at most ``max_epochs`` times.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def cycle_weights(*weights: float) -> Column:
    """Return an expression that assigns the weights to sources round-robin, by source rank."""
    return F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``size`` (the document's word count), ``source_size``, ``target`` and
    ``taken`` (the number of words sampled from the document).

    ``weight`` is an expression over ``source``, ``source_size`` and ``rank``, the source's zero-based position in
    code point order. Null is treated as a separate source and sorts last. Sources with a null or non-positive weight
    are not sampled. If a source cannot meet its allocation, the shortfall is redistributed to the others by weight.

    The words taken from a source add up to its rounded target, and its documents are sampled equally often to within
    one epoch. Duplicate rows count as separate documents. A text without words has size 0 and is never sampled.
    """
    columns = [
        F.col(KEY)["id"].alias("doc_id"),
        "origin.source",
        "size",
        "source_size",
        "target",
        "taken",
    ]
    return _build_plan(docs, weight, config).select(*columns)


def mix_sources(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix described by ``plan_mix``, with the input's columns and each row repeated per sampled epoch.

    The one document per source that crosses the budget is truncated after its last sampled word, and its
    ``n_chars`` is updated if that column exists.
    """
    # Duplicate rows share a key, so sum their plans to avoid hot keys in the join.
    plan = (
        _build_plan(docs, weight, config)
        .filter("taken > 0")
        .groupBy(KEY, "size")
        .agg(F.sum("taken").alias("taken"))
    )
    words_used = F.explode(
        F.sequence(F.lit(0), F.col("taken") - 1, F.col("size"))
    ).alias("used")
    copies = lookup_by_row_key(docs, plan).select("row", "size", "taken", words_used)

    remaining_words = F.col("taken") - F.col("used")
    prefix = F.regexp_substr(
        F.col("row.text"),
        F.format_string(
            f"^(?:[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++){{%d}}+",
            remaining_words,
        ),
    )
    truncated = F.col("row").withField("text", prefix)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", F.length(prefix).cast(docs.schema["n_chars"].dataType)
        )
    return copies.select(
        F.when(remaining_words < F.col("size"), truncated)
        .otherwise(F.col("row"))
        .alias("row")
    ).select("row.*")


def _build_plan(docs: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
    source_key = make_struct(
        missing=F.col("source").isNull(), source=F.col("source")
    ).alias("origin")
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+"))
        .cast("long")
        .alias("size")
    )
    # The serial is a tie-breaker that lets range partitioning split duplicate rows, which are interchangeable.
    doc_sizes = docs.select(
        row_key(docs),
        source_key,
        word_count,
        F.monotonically_increasing_id().alias("serial"),
    )
    doc_sizes = spool(doc_sizes.withColumn("draw", F.xxhash64(F.lit(config.seed), KEY)))
    targets = _compute_source_targets(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
        weight,
        config,
    )

    budget = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, source_size)
    remainder = budget % source_size
    partial_epoch_words = F.least(
        "size", F.greatest(remainder - F.col("size_before"), F.lit(0))
    )
    doc_offsets = with_prefix_sums(
        doc_sizes, ["size"], ["draw", KEY, "serial"], "origin"
    )
    return join_summary(doc_offsets, targets, "origin").withColumn(
        "taken", full_epochs * F.col("size") + partial_epoch_words
    )


def _compute_source_targets(
    sources: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until the uncapped sources cover the shortfall of the capped ones.
    """
    sources = rank_globally(sources, ["origin"])[0].withColumn(
        "source", F.col("origin.source")
    )
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * config.max_epochs).otherwise(0)
    words_per_weight = 0.0
    while True:
        is_capped = capacity < weight * words_per_weight
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(capacity, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight
