"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, source mixing, tokenisation.

Each stage takes the session, the previous stage's output, and the input table directory. All stages but the last
preserve the input columns. See the operators' docstrings for how nulls and duplicates are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.llm.exact_dedup import drop_exact_duplicates
from lapflow.llm.jaccard_join import drop_near_duplicates
from lapflow.llm.language_id import filter_by_language
from lapflow.llm.language_model import LanguageModel
from lapflow.llm.mixing import mix_sources, cycle_weights
from lapflow.llm.pieces import encode_pieces
from lapflow.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    get_tokenizer_path,
)
from lapflow.runtime import spool

LANGUAGE_MODEL_CONF_KEY = "spark.lapflow.languageModel"


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified with high confidence by a language model fitted on their ``lang`` labels.

    If ``LANGUAGE_MODEL_CONF_KEY`` is set in the session config, the ``LanguageModel`` saved at that path is used
    instead. Otherwise, raises ``InsufficientDataError`` if no document is labelled.
    """
    model_path = spark.conf.get(LANGUAGE_MODEL_CONF_KEY, None)
    return filter_by_language(
        docs,
        (
            LanguageModel.load(spark, model_path)
            if model_path
            else LanguageModel.fit(docs)
        ),
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (word 5-gram Jaccard similarity >= 0.8), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample sources to the cyclic weights 1, 2, 3, 1, ..., preserving the total size."""
    return mix_sources(docs, cycle_weights(*SOURCE_WEIGHTS))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise with SentencePiece, returning ``doc_id``, ``ids`` (with EOS), ``n_tokens`` and ``decoded_sha256``."""
    return encode_pieces(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE), round_trip=True
    ).select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
