import random
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lapflow.llm import queries
from lapflow.llm.batches import NEWLINE, SPACE
from lapflow.llm.pieces import (
    ENTRY_BYTES,
    ENTRY_BYTES_PER_BYTE,
    decode_pieces,
    encode_pieces,
    estimate_shard_count,
)
from tests.llm.building import (
    edge_case_documents,
    make_documents_df,
    sort_rows,
    read,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def model():
    return queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


def test_query_matches_sentencepiece(spark, folder, model):
    tokenizer = SentencePieceProcessor(model_file=model)
    expected = []
    for doc in read(folder, "documents"):
        ids = tokenizer.encode(doc["text"] or "", add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), tokenizer.decode(ids))
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(queries.sentence_pieces(spark, folder)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("add_bos", "add_eos", "block_bytes"),
    [(True, True, 1 << 20), (False, False, 20_000)],
)
def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, model, add_bos, add_eos, block_bytes
):
    rng = random.Random(2)
    tokenizer = SentencePieceProcessor(model_file=model)
    fragments = [" ", " ", "    ", "▁", "\n", "the", "ing", "é", "🏎", "7"]
    rows = edge_case_documents() + [
        (100 + i, "".join(rng.choices(fragments, k=i % 30))) for i in range(2000)
    ]
    encoded_df = encode_pieces(
        make_documents_df(spark, rows), model, add_bos, add_eos, block_bytes
    )
    expected_ids = [
        tokenizer.encode(text or "", add_bos=add_bos, add_eos=add_eos)
        for _, text in rows
    ]
    expected = sort_rows(
        (row[0], ids, tokenizer.decode(ids)) for row, ids in zip(rows, expected_ids)
    )
    assert (
        collect_sorted_rows(
            encoded_df.withColumn("text", decode_pieces(F.col("ids"), model))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("n_words", "width", "repeats"),
    [(60_000, 6, 1), (60_000, 6, 5), (600, 5000, 2), (0, 1, 1)],
)
def test_shard_count_scales_with_vocabulary_size_not_corpus_size(
    spark, n_words, width, repeats
):
    text = " ".join(f"{i:0{width}}" for i in range(n_words))
    shard_bytes = 1 << 19
    docs_df = make_documents_df(spark, [(i, text or None) for i in range(repeats)])
    expected = n_words * (ENTRY_BYTES + ENTRY_BYTES_PER_BYTE * width) / shard_bytes
    assert estimate_shard_count(
        docs_df, [SPACE, NEWLINE], shard_bytes
    ) == pytest.approx(expected, rel=0.1)


def test_null_and_empty_texts_encode_to_eos_id(spark, model):
    assert collect_sorted_rows(
        encode_pieces(make_documents_df(spark, [(1, None), (2, "")]), model)
    ) == [(1, [2]), (2, [2])]


def test_null_ids_decode_to_null(spark, model):
    assert (
        spark.range(1)
        .select(decode_pieces(F.lit(None).cast("array<int>"), model))
        .first()[0]
        is None
    )


def test_rejects_model_with_piece_crossing_word_boundary(spark, model, tmp_path):
    piece = "of▁the".encode()
    extra_piece_field = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "wide.model").write_bytes(Path(model).read_bytes() + extra_piece_field)
    with pytest.raises(ValueError, match="cross"):
        encode_pieces(make_documents_df(spark, []), str(tmp_path / "wide.model"))
