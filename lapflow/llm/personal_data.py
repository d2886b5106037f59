"""Detect and redact PII and the terms that could re-identify it, using only DataFrame functions.

The protected entities are addresses and numbers that match a PII pattern. Masking an entity is not enough if a rare
name or place in the same text identifies the same person. The disclosure risk of a term t for an entity c is their
pointwise mutual information (PMI) over the corpus, normalised by the information content of c:

    disclosure(c, t) = log(p(c | t) / p(c)) / log(1 / p(c))

It is 1 if the term never occurs without the entity, and 0 if the two are independent.
See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.functions.arrays import bind, make_struct, expand_struct
from lapflow.llm.rows import KEY, join_by_row_key, text_or_empty
from lapflow.llm.spans import running_max_end, find_match_spans, replace_spans
from lapflow.operators.joins import join_summary
from lapflow.runtime import run_concurrently, spool

# Look-behinds and possessive quantifiers do not affect the matches. They keep matching time linear and prevent stack
# overflows on long runs of characters.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Texts with more entities than this, such as directories, are entity-dense (``is_crowded``) and have their entities
# grouped. This affects performance only, not results.
ENTITY_GROUPING_THRESHOLD = 16


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for detecting and redacting disclosing terms.

    Every term in a text is scored against each entity in that text, regardless of distance. A term that reaches
    ``max_disclosure`` is generalised throughout the text to its first ``stem_length`` characters if that stem is
    safe, and removed otherwise. Terms that co-occur with the entity in fewer than ``min_texts`` distinct texts are
    exempt, so raising it leaves unique names unredacted.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    stem_length: int = 3


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Add the columns ``spans`` and ``sanitised``, the text with every span replaced.

    A span has ``start``, ``end``, ``replacement`` and ``kind``: a key of ``PII_PATTERNS``, "generalised" or "removed".
    Spans are sorted by start, then by kind in that order. Terms are compared in lower case and are redacted only in
    texts that contain the entity they disclose. Other texts are returned with no spans, and null is treated as empty.
    Every row counts towards the probabilities, but duplicate texts count once towards ``min_texts``.
    """
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    texts = docs.select(text_or_empty().alias("text"))
    candidate_texts = texts.filter(F.col("text").rlike("[0-9@]"))
    pii_texts = candidate_texts.select(
        "text", expand_struct(make_struct(entities=find_entity_spans(F.col("text"))))
    ).filter("size(entities) > 0")
    pii_texts = pii_texts.groupBy(digest.alias(KEY)).agg(
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
        F.first("entities").alias("entities"),
    )
    vocabulary = (
        texts.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    pii_texts, vocabulary, n_docs = run_concurrently(
        docs.sparkSession,
        lambda: spool(pii_texts),
        lambda: spool(vocabulary.filter(F.col("n_term") > 1)),
        texts.count,
    )

    term_spans = _find_term_spans(
        pii_texts, spool(_find_disclosing_terms(pii_texts, vocabulary, n_docs, config))
    )
    redactions = pii_texts.join(term_spans, KEY, "left").select(
        KEY, "text", expand_struct(make_struct(spans=_merge_spans()))
    )
    redactions = spool(
        redactions.select(
            KEY,
            "spans",
            replace_spans(F.col("text"), F.col("spans")).alias("sanitised"),
        )
    )
    defaults = {
        "spans": F.coalesce("spans", F.array()),
        "sanitised": F.coalesce("sanitised", text_or_empty()),
    }
    return join_by_row_key(docs, digest, redactions).withColumns(defaults)


def find_entity_spans(text: Column) -> Column:
    """Return the ``PII_PATTERNS`` matches that pass validation, each with its ``span`` and normalised ``entity``."""

    def find_entities_of_kind(order: int, kind: str) -> Column:
        def build_entity(match: Column) -> Column:
            normalised = (
                _extract_digits(match["value"])
                if kind in ("card", "phone")
                else F.lower(match["value"])
            )
            span = _make_span(match, order, F.lit(kind), F.lit(f"[{kind}]"))
            return make_struct(
                span=span, entity=F.concat(F.lit(f"{kind}:"), normalised)
            )

        valid_matches = F.filter(
            find_match_spans(text, PII_PATTERNS[kind]),
            lambda match: _is_valid_entity(kind, match["value"]),
        )
        return F.transform(valid_matches, build_entity)

    return F.concat(
        *(find_entities_of_kind(order, kind) for order, kind in enumerate(PII_PATTERNS))
    )


def _is_valid_entity(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        )
    if kind == "card":
        return bind(
            _extract_digits(value),
            lambda digits: F.length(digits).between(14, 19) & _passes_luhn(digits),
        )
    return (
        F.length(_extract_digits(value)).between(10, 15)
        if kind == "phone"
        else F.lit(True)
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return F.when((i % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    weighted_digits = F.transform(
        F.split(F.reverse(digits), "").cast("array<int>"), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _make_span(match: Column, order: int, kind: Column, replacement: Column) -> Column:
    return make_struct(
        start=match["start"],
        order=F.lit(order),
        end=match["end"],
        kind=kind,
        replacement=replacement,
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def _explode_distinct_terms() -> Column:
    return F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")


def _find_candidate_terms(pii_texts: DataFrame) -> DataFrame:
    """Return one row per text and ``term``, with the text's entities to score it against in ``partners``.

    Entities that occur in exactly the same texts are disclosed by the same terms and are merged, so a list of a
    thousand addresses costs no more than one address. ``n_entity`` is the number of rows that contain the entity.

    Entities with the same frequency that occur in the same entity-dense texts form a group (``circle``), regardless
    of where else they occur. In an entity-dense text the group replaces its members, which avoids pairing every term
    of a directory with each of its addresses.
    """
    entities = F.array_distinct("entities.entity")
    is_entity_dense = (F.size(entities) > ENTITY_GROUPING_THRESHOLD).alias("is_crowded")
    mentions = pii_texts.select(
        KEY, "copies", is_entity_dense, entities.alias("entities")
    )
    mentions = mentions.select(
        KEY, "copies", "is_crowded", F.explode("entities").alias("entity")
    )
    text_hash = F.xxhash64(KEY)
    n_entity = F.sum("copies")
    group_id = F.xxhash64(F.bit_xor(F.when(F.col("is_crowded"), text_hash)), n_entity)
    entity_stats = mentions.groupBy("entity").agg(
        F.bit_xor(text_hash).alias("texts"),
        group_id.alias("circle"),
        n_entity.alias("n_entity"),
    )
    entity_struct = F.expr(
        "struct(if(is_crowded, circle, texts) AS entity, circle, n_entity)"
    )
    entities_by_text = (
        join_summary(mentions, entity_stats, "entity")
        .groupBy(KEY)
        .agg(F.collect_set(entity_struct).alias("partners"))
    )
    return pii_texts.join(entities_by_text, KEY).select(
        KEY, "copies", "partners", _explode_distinct_terms()
    )


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    """Count the rows (``n_both``) and distinct texts (``n_texts``) in which each entity and term co-occur.

    An entity's counts include those of its group. A group's own counts are a lower bound for each of its members.
    """
    counts = pairs.groupBy("entity", "circle", "term", "n_term", "n_entity")
    counts = counts.agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
    group_counts = counts.filter("entity = circle").select(
        "circle", "term", F.struct("n_both", "n_texts").alias("shared")
    )
    totals = {
        n: F.expr(f"{n} + if(entity = circle, 0, coalesce(shared.{n}, 0))")
        for n in ("n_both", "n_texts")
    }
    return join_summary(counts, group_counts, ["circle", "term"], "left").withColumns(
        totals
    )


def _find_disclosing_terms(
    pii_texts: DataFrame, vocabulary: DataFrame, n_docs: int, config: DisclosureConfig
) -> DataFrame:
    """Return each ``term`` that discloses an entity in its text, with the redaction ``kind`` and ``replacement``."""

    def discloses(n_both: Column, n_term: Column, n_entity: Column) -> Column:
        information = F.log(n_docs / n_entity)
        return (information > 0) & (
            F.log(n_both / n_term) + information >= information * config.max_disclosure
        )

    def may_disclose(n_term: Column, n_entity: Column) -> Column:
        return discloses(F.least(n_term, n_entity), n_term, n_entity)

    n_term = F.col("n_term")
    n_entity = F.col("n_entity")
    # The vocabulary omits terms that occur in only one row, so missing counts default to 1.
    terms = join_summary(
        _find_candidate_terms(pii_texts), vocabulary, "term", "left"
    ).fillna(1, ["n_term"])
    # Unless both occur in other texts, a term and an entity co-occur only in duplicates of this text. Only their
    # counts matter then, so entities can be deduplicated by frequency.
    entities_by_frequency = F.transform(
        F.array_distinct("partners.n_entity"),
        lambda n: make_struct(entity=n, circle=n, n_entity=n),
    )
    entities = F.when(n_term > F.col("copies"), F.col("partners")).otherwise(
        entities_by_frequency
    )
    # Frequent terms cannot reach the threshold, so most pairs are pruned before the explode.
    candidate_entities = F.filter(
        entities, lambda entity: may_disclose(n_term, entity["n_entity"])
    )
    pairs = spool(
        terms.select(KEY, "copies", "term", "n_term", F.inline(candidate_entities))
    )

    both_recur = F.least(n_term, n_entity) > F.col("copies")
    risky_pairs = _count_cooccurrences(pairs.filter(both_recur)).filter(
        F.col("n_texts") >= config.min_texts
    )
    # A term that discloses one member of a group does so in all of the group's entity-dense texts.
    risky_pairs = risky_pairs.filter(discloses(F.col("n_both"), n_term, n_entity))
    risky_pairs = risky_pairs.select(
        "term", F.explode(F.array("entity", "circle")).alias("entity")
    ).distinct()
    disclosures = join_summary(
        pairs.filter(both_recur), risky_pairs, ["entity", "term"]
    )
    if config.min_texts <= 1:
        disclosures = disclosures.unionByName(
            pairs.filter(~both_recur & discloses(F.col("copies"), n_term, n_entity))
        )

    # A stem is at least as frequent as its most frequent term, which gives an upper bound on its disclosure risk.
    stem = F.left("term", F.lit(config.stem_length))
    stem_counts = vocabulary.groupBy(stem.alias("stem")).agg(
        F.max("n_term").alias("n_stem")
    )
    is_safe = (F.length("term") > config.stem_length) & ~may_disclose(
        F.greatest("n_stem", n_term), n_entity
    )
    grouped_terms = join_summary(
        disclosures.withColumn("stem", stem), stem_counts, "stem", "left"
    ).groupBy(KEY, "term")
    return grouped_terms.agg(F.bool_and(is_safe).alias("safe")).select(
        KEY,
        "term",
        F.when(F.col("safe"), "generalised").otherwise("removed").alias("kind"),
        F.when(F.col("safe"), F.concat(stem, F.lit("*")))
        .otherwise("[removed]")
        .alias("replacement"),
    )


def _find_term_spans(pii_texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    affected_texts = pii_texts.join(
        disclosing_terms.select(KEY).distinct(), KEY, "left_semi"
    )
    occurrences = affected_texts.select(
        KEY, F.explode(find_match_spans(F.col("text"), TERM_PATTERN)).alias("match")
    )
    occurrences = join_summary(
        occurrences.withColumn("term", F.lower("match.value")),
        disclosing_terms,
        [KEY, "term"],
    )
    span = _make_span(
        F.col("match"), len(PII_PATTERNS), F.col("kind"), F.col("replacement")
    )
    return occurrences.groupBy(KEY).agg(F.collect_list(span).alias("term_spans"))


def _merge_spans() -> Column:
    """Merge entity and term spans in sorted order, dropping term spans contained in an entity span."""

    def drop_nested_terms(spans: Column, max_ends: Column) -> Column:
        filtered_spans = F.filter(
            spans,
            lambda span, i: (span["order"] < len(PII_PATTERNS))
            | (span["end"] > max_ends[i]),
        )
        return F.transform(filtered_spans, lambda span: span.dropFields("order"))

    sorted_spans = F.sort_array(
        F.concat("entities.span", F.coalesce("term_spans", F.array()))
    )
    return bind(
        sorted_spans,
        lambda spans: bind(
            running_max_end(spans), lambda max_ends: drop_nested_terms(spans, max_ends)
        ),
    )
