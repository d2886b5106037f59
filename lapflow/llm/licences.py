"""Licence detection by hashing canonicalised text.

Only complete licence texts match, but they can appear anywhere in a document. Every span of lines with the same prefix
and length as a catalogue entry is hashed, then joined to the catalogue on its digest. A sentence that only mentions a
licence, or a licence with a modified condition, does not match.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapflow.llm.batches import limit_batch_bytes
from lapflow.llm.licence_texts import iter_licence_texts
from lapflow.llm.licence_wording import (
    RIGHTS_RESERVED,
    canonicalise_lines,
    join_canonical_lines,
)
from lapflow.llm.rows import KEY, join_by_row_key, valid_utf8_text, row_key
from lapflow.operators.joins import join_summary
from lapflow.runtime import collect_bounded, spool

# Ordered from least to most restrictive.
CATEGORIES = ["public-domain", "permissive", "copyleft", "restricted", "proprietary"]
ADDED_RESTRICTION_ID = "Added-Restriction"
MAX_PREFIXES = 1_000_000
PREFIX_CHARS = 12
# Number of lines before and after a licence to check for added restrictions.
CONTEXT_LINES = 2
BYTES_PER_BATCH = 1 << 22
SPAN_SCHEMA = "digest binary, start bigint, stop bigint, is_whole boolean, is_restricted boolean, is_reserved boolean"

# Patterns over canonical text: grants of rights, restrictions, and commonly restricted uses.
GRANT_PATTERN = re.compile(
    "redistributionanduse|permissionis(?:hereby)?granted|permissiontouse|licensedunder|spdxlicense|publiclicense"
    "|stylelicense|isfreesoftware"
)
RESTRICTION_PATTERN = re.compile(
    "forbidden|prohibited|not(?:allowed|permitted|for)|(?:may|must|shall|can)not|only|non?commercial"
)
USAGE_PATTERN = re.compile(
    "commercial|redistribut|resell|resale|military|(?:personal|academic|research|educational|evaluation)(?:use|purpose)"
    "|(?:use|sell)th(?:e|is)software"
)
# A licence appendix shows an example header below a placeholder copyright line. Skip it, since it grants no rights.
APPENDIX = "howtoapply"
BLANK_HOLDERS = ("nameofauthor", "nameofcopyrightholder")


def build_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of ``licence``, ``category`` and ``text``. Append rows to add custom licences."""
    return spark.createDataFrame(
        pa.table(
            list(map(list, zip(*iter_licence_texts()))), ["licence", "category", "text"]
        )
    )


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    max_prefixes: int = MAX_PREFIXES,
) -> DataFrame:
    """Add the sorted ``licences`` found, the most restrictive ``category``, and ``is_licence_text`` to each row.

    ``is_licence_text`` is true if the entire document is a licence or notice. Matches nested in a longer match are
    ignored. A licence with an adjacent usage restriction also reports ``ADDED_RESTRICTION_ID``, in the ``restricted``
    category. "All rights reserved" is reported only if the text grants no rights under any licence, known or unknown.

    Null or unmatched texts get an empty ``licences`` array and a null category. Categories not in ``CATEGORIES`` rank
    as the most restrictive. A catalogue text listed under several licences reports all of them, and one that is empty
    after canonicalisation is ignored. The prefixes and lengths of all catalogue texts are sent to every task, so more
    than ``max_prefixes`` distinct (prefix, length) pairs raise ``TableTooLargeError``.
    """
    catalogue = (
        build_licence_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    entries = catalogue.dropna(subset="licence").select(
        "licence", "category", valid_utf8_text().alias("text")
    )
    canonical_entries = spool(
        entries.mapInArrow(
            _fingerprint_licence_texts, "licence string, category string, words string"
        ).filter("words != ''")
    )
    prefix_length_pairs = canonical_entries.select(
        F.left("words", F.lit(PREFIX_CHARS)), F.length("words")
    ).distinct()
    lengths_by_prefix = defaultdict(list)
    for prefix, length in collect_bounded(
        prefix_length_pairs, max_prefixes, "different openings in the licence catalogue"
    ):
        lengths_by_prefix[prefix].append(length)
    prefix_sizes = set(map(len, lengths_by_prefix))

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, BYTES_PER_BATCH):
            texts = enumerate(batch["text"].to_pylist())
            if candidates := [
                (i, span)
                for i, text in texts
                for span in _find_candidate_spans(text, lengths_by_prefix, prefix_sizes)
            ]:
                row_indices, spans = zip(*candidates)
                yield pa.RecordBatch.from_pylist(spans).append_column(
                    KEY, batch[KEY].take(list(row_indices))
                )

    texts = docs.select(row_key(docs), valid_utf8_text().alias("text"))
    spans = texts.mapInArrow(
        hash_spans, f"{SPAN_SCHEMA}, {texts.select(KEY).schema.toNullable().toDDL()}"
    )
    digests = canonical_entries.select(
        F.unhex(F.sha2("words", 256)).alias("digest"), "licence", "category"
    ).distinct()
    scanned = join_by_row_key(
        docs,
        row_key(docs),
        spool(_summarise_matches(join_summary(spans, digests, "digest").distinct())),
    )
    defaults = {"licences": F.array(), "is_licence_text": F.lit(False)}
    return scanned.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _fingerprint_licence_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, BYTES_PER_BATCH):
        canonical_texts = [
            join_canonical_lines(canonicalise_lines(text))
            for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "words", pa.array(canonical_texts)
        )


def _find_candidate_spans(
    text: str, lengths_by_prefix: dict[str, list[int]], prefix_sizes: set[int]
) -> Iterator[dict]:
    """Yield a ``SPAN_SCHEMA`` record for each span of lines with the prefix and length of a catalogue entry."""
    all_lines = canonicalise_lines(text)
    lines = [
        stripped
        for line in all_lines
        if (stripped := line.replace(RIGHTS_RESERVED, ""))
    ]
    canonical_text = "".join(lines)
    offsets = [0, *accumulate(map(len, lines))]

    def build_span(
        span_text: str, start: int, stop: int, is_restricted: bool = False
    ) -> dict:
        flags = {
            "is_whole": stop - start == len(canonical_text),
            "is_restricted": is_restricted,
            "is_reserved": start == stop,
        }
        return {
            "digest": sha256(span_text.encode()).digest(),
            "start": start,
            "stop": stop,
            **flags,
        }

    appendix_offset = canonical_text.find(APPENDIX)
    for start_line, start in enumerate(offsets[:-1]):
        if 0 <= appendix_offset < start and lines[start_line - 1].endswith(
            BLANK_HOLDERS
        ):
            continue
        for prefix in {canonical_text[start : start + size] for size in prefix_sizes}:
            for stop in (
                start + length
                for length in lengths_by_prefix.get(prefix, ())
                if start + length <= len(canonical_text)
            ):
                if offsets[stop_line := bisect_left(offsets, stop)] == stop:
                    contexts = (
                        lines[max(start_line - CONTEXT_LINES, 0) : start_line],
                        lines[stop_line : stop_line + CONTEXT_LINES],
                    )
                    is_restricted = any(
                        RESTRICTION_PATTERN.search(context)
                        and USAGE_PATTERN.search(context)
                        for context in map("".join, contexts)
                    )
                    yield build_span(
                        canonical_text[start:stop], start, stop, is_restricted
                    )
    if len(canonical_text) < sum(map(len, all_lines)) and not GRANT_PATTERN.search(
        canonical_text
    ):
        yield build_span(RIGHTS_RESERVED, 0, 0)


def _summarise_matches(matches: DataFrame) -> DataFrame:
    """Aggregate the outermost matches for each row key. Any other match supersedes "All rights reserved"."""
    outermost_first = Window.partitionBy(KEY).orderBy(
        "is_reserved", "start", F.desc("stop")
    )
    widest_span = F.max(F.struct("stop", -F.col("start"))).over(outermost_first)
    outermost_matches = matches.withColumn(
        "is_widest", widest_span == F.struct("stop", -F.col("start"))
    ).filter("is_widest")
    stacked_licences = F.expr(
        f"stack(2, licence, category, if(is_restricted, '{ADDED_RESTRICTION_ID}', NULL), 'restricted')"
    )
    licence_rows = outermost_matches.select(
        KEY, "is_whole", stacked_licences.alias("licence", "category")
    ).dropna(subset="licence")
    category_rank = F.nullif(
        F.array_position(F.lit(CATEGORIES), F.col("category")), F.lit(0)
    )
    return licence_rows.groupBy(KEY).agg(
        F.bool_or("is_whole").alias("is_licence_text"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.max_by(
            "category", F.struct(category_rank.isNull(), category_rank, "category")
        ).alias("category"),
    )
