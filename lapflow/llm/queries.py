"""Queries that run each corpus operator on a full table. Each takes a SparkSession and a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). Tokenizer files are read from the folder set in
the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.errors import LapflowError
from lapflow.functions.arrays import count_where
from lapflow.llm.bit_codes import BitCodeIndex
from lapflow.llm.exact_dedup import mark_exact_duplicates
from lapflow.llm.html_extraction import extract_main_text
from lapflow.llm.jaccard_join import mark_near_duplicates
from lapflow.llm.language_id import Evidence, identify_languages
from lapflow.llm.language_model import LanguageModel
from lapflow.llm.lexical_search import LexicalIndex
from lapflow.llm.licences import scan_licences
from lapflow.llm.mixing import plan_mix, cycle_weights
from lapflow.llm.packing import pack_documents
from lapflow.llm.personal_data import PII_PATTERNS, sanitise
from lapflow.llm.pieces import encode_pieces
from lapflow.llm.rows import text_or_empty
from lapflow.llm.token_files import read_token_files, write_token_files
from lapflow.runtime import run_concurrently, scratch_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise LapflowError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and page, using a text model trained on a sample of the documents.

    Each row has either a ``doc_id`` or a ``page_id``. The declared language and URL are used as additional signals
    for pages, and the source for documents.
    """
    docs = _read_table(spark, folder, "documents")
    pages = _read_table(spark, folder, "pages")
    model = LanguageModel.fit(docs)
    result_cols = ["language", "confidence", "accepted", "text_language"]
    doc_results, page_results = run_concurrently(
        spark,
        lambda: identify_languages(docs, model, Evidence.of_documents()).select(
            "doc_id", *result_cols
        ),
        lambda: identify_languages(pages, model, Evidence.of_pages()).select(
            "page_id", *result_cols
        ),
    )
    return doc_results.unionByName(page_results, allowMissingColumns=True).select(
        "doc_id", "page_id", *result_cols
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind and all detected spans, including terms that could reveal the PII."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            count_where(F.col("spans"), lambda span: span["kind"] == kind)
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_spans = F.filter("spans", lambda span: span["kind"].isin(*PII_PATTERNS))
    return sanitise(_read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, PII_PATTERNS),
        F.sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("generalised"),
        count_spans("removed"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, using Jaccard similarity >= 0.8 on word 5-grams."""
    marked = mark_near_duplicates(_read_table(spark, folder, "documents"))
    return marked.select("doc_id", "class_id", "n_links", "class_size", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding the query itself."""
    vectors = _read_table(spark, folder, "embeddings")
    return BitCodeIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and hash of each document's SentencePiece ids, including EOS, and the decoded text's hash."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    return encode_pieces(
        _read_table(spark, folder, "documents"), model_path, round_trip=True
    ).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, with boilerplate removed."""
    articles = extract_main_text(_read_table(spark, folder, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to binary token files, read them back, and return each document's offset and checksum."""
    output_path = scratch_path(spark, "tokens")
    write_token_files(
        _read_table(spark, folder, "documents"),
        output_path,
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=0,
    )
    stored = read_token_files(spark, output_path, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per document, the id retained from its exact-duplicate group, the group size and the text hash."""
    docs = _read_table(spark, folder, "documents")
    marked = mark_exact_duplicates(
        docs.select("doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    plan = plan_mix(
        _read_table(spark, folder, "documents"), cycle_weights(*SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comma-separated licences whose text or notice appears in each document, and their strictest category."""
    scanned = scan_licences(_read_table(spark, folder, "documents"))
    return scanned.select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "category",
        "is_licence_text",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return each segment's source, position and checksum."""
    segments = pack_documents(
        _read_table(spark, folder, "documents"),
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents for every benchmark item, with their rank and BM25 score."""
    return LexicalIndex.build(_read_table(spark, folder, "documents")).search(
        _read_table(spark, folder, "benchmark")
    )


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
