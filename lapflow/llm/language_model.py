"""Naive Bayes model that scores a text's likelihood in each language from hashed byte 4-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.errors import InsufficientDataError
from lapflow.functions.arrays import array_literal
from lapflow.llm.batches import (
    SPACE,
    limit_batch_bytes,
    lengths_to_offsets,
    to_utf8_buffer,
)
from lapflow.llm.rows import valid_utf8_text
from lapflow.ml.tasks import from_matrix, to_matrix
from lapflow.runtime import collect_bounded
from lapflow.sources.bundles import Bundle, save_bundle

ARTIFACT_KIND = "language model"
UNKNOWN_LANGUAGE = "und"
MAX_LANGUAGES = 200
TRAINING_DOCS = 5000
NGRAM_BYTES = 4
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
SMOOTHING_WEIGHT = 0.01
BYTES_PER_BATCH = 1 << 20
LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language ``weights`` (1 MB each): the log-likelihood ratio of each hash bucket against uniform random text.

    The first language is ``UNKNOWN_LANGUAGE``, the uniform baseline. It scores highest when no other language fits.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = TRAINING_DOCS,
        seed: int = 42,
        max_languages: int = MAX_LANGUAGES,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, using a seeded sample of about ``docs_per_language`` full texts per label.

        Unlabelled rows are ignored. A non-empty table with no labels raises ``InsufficientDataError``, since the
        model would reject every text; an empty table gives a model with no known languages. The weights are
        broadcast, so more than ``max_languages`` labels raise ``TableTooLargeError``.
        """
        labelled = docs.filter(F.col("lang") != UNKNOWN_LANGUAGE).select(
            "doc_id", "lang", valid_utf8_text().alias("text")
        )
        doc_counts = sorted(
            collect_bounded(
                labelled.groupBy("lang").count(), max_languages, "languages"
            )
        )
        if not doc_counts and not docs.isEmpty():
            raise InsufficientDataError(
                "no document has a label in lang; label some, or use a saved language model"
            )
        languages = (UNKNOWN_LANGUAGE, *(language for language, _ in doc_counts))
        sample_rates = array_literal(
            [0.0, *(docs_per_language / n_docs for _, n_docs in doc_counts)],
            "array<double>",
        )
        label = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
            "int"
        )
        uniform_hash = F.pmod(
            F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)
        ) / (1 << 40)
        sample = labelled.filter(uniform_hash < F.get(sample_rates, label)).select(
            label.alias("label"), "text"
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(languages) * (NUM_BUCKETS + 1), np.int64)
            for batch in limit_batch_bytes(batches, BYTES_PER_BATCH):
                buckets, lengths = _hash_ngrams_to_buckets(batch["text"])
                np.add.at(
                    totals,
                    np.repeat(batch["label"].to_numpy(), lengths) * (NUM_BUCKETS + 1)
                    + buckets,
                    1,
                )
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_indices, "n": totals[nonzero_indices]}
            )

        sparse_counts = (
            sample.mapInArrow(count_ngrams, "cell bigint, n bigint")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), NUM_BUCKETS + 1), np.float32)
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
        frequencies = counts / np.maximum(
            counts[:, :NUM_BUCKETS].sum(axis=1, keepdims=True), 1
        )
        weights = np.log(
            (1 - SMOOTHING_WEIGHT) * NUM_BUCKETS * frequencies + SMOOTHING_WEIGHT
        )
        weights[0], weights[:, NUM_BUCKETS] = 0, 0
        return cls(languages, weights)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` so that it can later be applied to unlabelled corpora."""
        table = pa.table(
            {
                "label": np.arange(len(self.languages)),
                "weights": from_matrix(self.weights),
            }
        )
        save_bundle(
            spark,
            folder,
            ARTIFACT_KIND,
            {"languages": self.languages},
            {"weights": spark.createDataFrame(table)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model most recently saved to ``folder``."""
        bundle = Bundle(spark, folder, ARTIFACT_KIND)
        weights = bundle.table("weights").toArrow().sort_by("label")["weights"]
        return cls(tuple(bundle.values["languages"]), to_matrix(weights))

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``has_letters`` and ``log_likelihood``, an array in the order of ``languages``."""
        weights = df.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_bytes(batches, BYTES_PER_BATCH):
                buckets, lengths = _hash_ngrams_to_buckets(batch["text"])
                starts = lengths_to_offsets(lengths)[:-1]
                sums = np.column_stack(
                    [
                        np.add.reduceat(row.take(buckets), starts)
                        for row in weights.value
                    ]
                )
                # The n-grams overlap, so without rescaling each byte would be counted NGRAM_BYTES times.
                scores = from_matrix(sums.astype(np.float64) / NGRAM_BYTES)
                scored = batch.drop_columns("text").append_column(
                    "has_letters", pa.array(lengths >= NGRAM_BYTES)
                )
                yield scored.append_column("log_likelihood", scores)

        passthrough_ddl = df.drop("text").schema.toNullable().toDDL()
        return df.mapInArrow(
            score_batches,
            f"{passthrough_ddl}, has_letters boolean, log_likelihood array<double>",
        )


def _hash_ngrams_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram at each byte of the normalised texts, and each one's length in bytes.

    Texts are normalised to lower-case words. N-grams that run past the end of a text go to an extra zero-weight bucket.
    """
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    data = LETTER_BYTE_TABLE.take(data)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)

    padded = np.append(data[keep_mask], np.zeros(NGRAM_BYTES - 1, np.uint8))
    ngrams = np.ndarray(lengths.sum(), "<u4", padded, strides=(1,))
    buckets = ((ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(
        np.intp
    )
    for offset_from_end in range(1, NGRAM_BYTES):
        buckets[np.cumsum(lengths) - np.minimum(lengths, offset_from_end)] = NUM_BUCKETS
    return buckets, lengths
