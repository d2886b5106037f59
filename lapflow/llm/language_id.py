"""Language identification that combines a document's text, host and declared language.

    p(language | all) ~ p(text | language) * p(declared | language) * p(language | host)

Only the text model needs labels. The other two factors are estimated from the input table by summing the text-only
probabilities. Priors are smoothed hierarchically: host towards domain, domain towards top-level suffix, and suffix
towards the whole table, so a new host under ".fr" starts with the prior of the other ".fr" hosts. A row never
contributes to its own prior.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.functions.arrays import bind, array_literal, make_struct, expand_struct
from lapflow.llm.addresses import extract_host, extract_host_suffix
from lapflow.llm.language_model import UNKNOWN_LANGUAGE, LanguageModel
from lapflow.llm.rows import (
    KEY,
    join_by_row_key,
    lookup_by_row_key,
    valid_utf8_text,
    row_key,
)
from lapflow.operators.joins import join_summary
from lapflow.runtime import spool

LANG_DECLARATION_PATTERN = r"""(?i)<(?:html\b[^<>]*?[\s:]lang|meta\b[^<>]*?content-language[^<>]*?content)\s*=\s*["']?([a-z]+)"""
NON_PROSE_PATTERN = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Evidence:
    """Column mapping for a table's id, text, host and declared language tag. The host and tag may be null."""

    id_column: str
    text: Column
    host: Column
    declared: Column

    @classmethod
    def of_documents(cls) -> "Evidence":
        """Map plain documents, using ``source`` as the host. ``lang`` is a training label, not a declaration."""
        return cls(
            "doc_id", valid_utf8_text(), F.col("source"), F.lit(None).cast("string")
        )

    @classmethod
    def of_pages(cls) -> "Evidence":
        """Map web pages, extracting the host from ``url`` and the text and declared language from ``html``."""
        html = valid_utf8_text("html")
        declared = F.regexp_extract(html, LANG_DECLARATION_PATTERN, 1)
        return cls(
            "page_id",
            F.regexp_replace(html, NON_PROSE_PATTERN, " "),
            extract_host(F.col("url")),
            declared,
        )


@dataclass(frozen=True)
class FusionConfig:
    """Acceptance threshold and prior hyperparameters. ``min_confidence`` is the lowest posterior that is accepted.

    When smoothing a group's prior, the parent prior counts as ``prior_strength`` rows. ``declared_trust`` is the
    prior probability that a declared language is correct, and is weighted by the same pseudo-count.
    """

    min_confidence: float = 0.65
    prior_strength: float = 10.0
    declared_trust: float = 0.9


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    evidence: Evidence,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Add ``language``, its posterior as ``confidence``, ``accepted``, and the text-only ``text_language``.

    A text that matches no known language is labelled "und". A text that is null or has no word of at least two bytes
    is also "und", with confidence 0, regardless of its host. These rows are never accepted. Ties go to the first
    language in the model.
    """
    predictions = _predict_languages(df, model, evidence, config).drop("repeats")
    return join_by_row_key(df, row_key(df, evidence.id_column), predictions)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return the accepted documents unchanged, including duplicate rows, restricted to ``languages`` if given."""
    predictions = _predict_languages(docs, model, Evidence.of_documents(), config)
    languages = model.languages if languages is None else languages
    accepted = predictions.filter(
        F.col("accepted") & F.col("language").isin(*languages)
    )
    accepted_docs = lookup_by_row_key(docs, accepted.select(KEY, "repeats"))
    return accepted_docs.select(
        "row", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select("row.*")


def _predict_languages(
    df: DataFrame, model: LanguageModel, evidence: Evidence, config: FusionConfig
) -> DataFrame:
    n_languages = len(model.languages)
    language_codes = F.lit(list(model.languages))
    tag = F.nullif(
        F.lower(F.regexp_extract(evidence.declared, "^[A-Za-z]*", 0)), F.lit("")
    )
    features = df.select(
        row_key(df, evidence.id_column),
        evidence.host.alias("host"),
        tag.alias("tag"),
        evidence.text.alias("text"),
    )
    # A declared language that is not in the model maps to the unknown language (index 0).
    declared = F.when(
        F.col("tag").isNotNull(),
        F.greatest(F.array_position(language_codes, F.col("tag")) - 1, F.lit(0)),
    )
    derived_columns = {
        "domain": extract_host_suffix(F.col("host"), 2),
        "suffix": extract_host_suffix(F.col("host"), 1),
        "declared": declared.cast("int"),
        "vote": F.when(
            F.col("has_letters"), _softmax(F.col("log_likelihood"))
        ).otherwise(F.lit([0.0] * n_languages)),
    }
    scored = model.score(features)
    scored = spool(
        scored.groupBy(*scored.columns)
        .agg(F.count("*").alias("repeats"))
        .withColumns(derived_columns)
    )

    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(n_languages))).alias(
        "votes"
    )
    declared_counts = np.zeros((n_languages, n_languages))
    global_counts = np.ones(n_languages)
    for declared_index, totals in scored.groupBy("declared").agg(vote_sums).collect():
        global_counts += totals
        if declared_index is not None:
            declared_counts[declared_index] = totals

    fused = scored.withColumn(
        "prior", F.lit((global_counts / global_counts.sum()).tolist())
    )
    for level in HOST_LEVELS:
        totals = scored.filter(F.col(level).isNotNull()).groupBy(level).agg(vote_sums)
        fused = (
            join_summary(fused, totals, level, "left")
            .withColumn("prior", _smoothed_group_prior(config))
            .drop("votes", level)
        )

    declared_likelihoods = F.get(
        array_literal(
            _estimate_declaration_likelihoods(declared_counts, config).tolist(),
            "array<array<double>>",
        ),
        "declared",
    )
    context_prior = F.coalesce(
        F.zip_with(
            "prior", declared_likelihoods, lambda prior, likelihood: prior * likelihood
        ),
        "prior",
    )
    posterior = _softmax(
        F.zip_with(
            "log_likelihood",
            context_prior,
            lambda log_lik, prior: log_lik + F.log(prior),
        )
    )
    fused = fused.select(
        KEY,
        "repeats",
        "has_letters",
        "vote",
        expand_struct(make_struct(posterior=posterior)),
    )

    def top_language(probs_column: str) -> Column:
        position = F.array_position(probs_column, F.array_max(probs_column)).cast("int")
        return F.when(
            F.col("has_letters"), F.element_at(language_codes, position)
        ).otherwise(UNKNOWN_LANGUAGE)

    language = top_language("posterior")
    confidence = F.when(F.col("has_letters"), F.array_max("posterior")).otherwise(0.0)
    return fused.select(
        KEY,
        "repeats",
        language.alias("language"),
        confidence.alias("confidence"),
        ((language != UNKNOWN_LANGUAGE) & (confidence >= config.min_confidence)).alias(
            "accepted"
        ),
        top_language("vote").alias("text_language"),
    )


def _smoothed_group_prior(config: FusionConfig) -> Column:
    """Smooth a group's leave-one-out votes with the parent prior. Rows without a group keep the parent prior."""
    leave_one_out = F.zip_with(
        "votes", "vote", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    smoothed = F.zip_with(
        leave_one_out,
        "prior",
        lambda votes, prior: votes + prior * config.prior_strength,
    )
    return F.coalesce(_normalise(smoothed), "prior")


def _estimate_declaration_likelihoods(
    declared_counts: np.ndarray, config: FusionConfig
) -> np.ndarray:
    """Estimate p(declared | language) from summed text-only probabilities, with one row per declared language."""
    prior = config.declared_trust * np.eye(len(declared_counts)) + (
        1 - config.declared_trust
    ) / len(declared_counts)
    smoothed = declared_counts + config.prior_strength * prior
    return smoothed / smoothed.sum(axis=0)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return bind(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return bind(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalise(bind(logits, shifted_exp))
