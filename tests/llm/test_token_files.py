import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapflow.llm import queries, stream_vbyte
from lapflow.llm.byte_pairs import BatchEncoder
from lapflow.llm.token_files import parse_shard, read_token_files, write_token_files
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    edge_case_documents,
    make_documents_df,
    sort_rows,
    read,
    collect_sorted_rows,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "the",
    "'s",
    "é",
    "😀",
    "1",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [".", ",", "?!", "'", "…", "Z:"]


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def batch_encoder(path):
    return BatchEncoder(Path(path).read_text())


def test_query_matches_reference_tokenizer(spark, folder, encode):
    expected, start = [], 0
    for doc in sorted(read(folder, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*encode(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_files(spark, folder)) == expected


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, path, encode, many_partitions
):
    rows = edge_case_documents() + [(i, f"text {i}") for i in range(300, 100, -1)]
    output_dir = tmp_path / "my tokens"
    write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        path,
        end_id=50256,
        tokens_per_shard=20,
    )
    shards = [
        parse_shard(file.read_bytes())
        for file in sorted(output_dir.glob("shards/*.bin"))
    ]
    # Simulate a partial shard left behind by a failed task.
    (output_dir / "shards" / "0000000-00000-lost.bin").write_bytes(b"half a shard")

    stored = collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
    )
    assert sort_rows(row[1:] for row in stored) == sort_rows(
        (i, [*encode(text), 50256]) for i, text in rows
    )
    assert [row[1:2] for row in stored] == sort_rows(row[:1] for row in rows)
    assert [row[0] for row in stored] == [
        0,
        *accumulate(len(row[2]) for row in stored[:-1]),
    ]
    assert len(shards) > 20 and [
        i for doc_ids, _, _ in shards for i in doc_ids.to_pylist()
    ] == [r[1] for r in stored]
    counts = Counter(token for row in stored for token in row[2])
    assert np.fromfile(output_dir / "ranking.bin", "<u4").tolist() == sorted(
        counts, key=lambda i: (-counts[i], i)
    )

    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows), str(output_dir), path, end_id=0
        )
    with pytest.raises(ValueError, match="damaged"):
        parse_shard(max(output_dir.glob("shards/*.bin")).read_bytes()[:-1])


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=8),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(batch_encoder, encode, texts):
    assert [ids.tolist() for ids in batch_encoder.encode(pa.array(texts))] == [
        encode(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = queries.get_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        ids.tolist()
        for ids in BatchEncoder(Path(path).read_text()).encode(pa.array(texts))
    ] == expected


def test_stream_vbyte_stores_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 1 << 24, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips_uint32_values(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )
