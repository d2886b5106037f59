import zlib
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapflow.llm import queries
from lapflow.llm.packing import pack_documents, build_packing_report, assemble_sequences
from lapflow.llm.packing_plan import (
    PackingPlan,
    enumerate_exact_fills,
    solve_nnls_counts,
)
from tests.llm.building import (
    edge_case_documents,
    make_documents_df,
    random_text,
    read,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_sequence_tokens(pieces: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous and non-empty."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == token_counts[piece["sequence_id"]]
            and piece["length"] > 0
        )
        token_counts[piece["sequence_id"]] += piece["length"]
    return [token_counts[sequence_id] for sequence_id in range(len(token_counts))]


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_each_exact_fill_once(depth):
    lengths = [1, 2, 3, 5, 6, 9, 12]
    expected = [
        fill
        for fill in combinations_with_replacement([*lengths[::-1], 0], depth)
        if sum(fill) == 12
    ]
    assert sorted(
        map(tuple, enumerate_exact_fills(np.array(lengths), 12, depth).tolist())
    ) == sorted(expected)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=7, max_size=7))
def test_nnls_residual_matches_brute_force_minimum(counts):
    fills = enumerate_exact_fills(np.arange(1, 8), 7, 3)
    histogram = np.array([0, *counts])
    matrix = np.array([np.bincount(fill, minlength=8)[1:] for fill in fills]).T
    residuals = [np.linalg.norm(counts)]
    for support in (
        list(s) for size in range(1, 8) for s in combinations(range(len(fills)), size)
    ):
        solution = np.linalg.lstsq(matrix[:, support], counts)[0]
        residuals += [np.linalg.norm(matrix[:, support] @ solution - counts)] * bool(
            (solution >= 0).all()
        )
    actual = solve_nnls_counts(fills, histogram, least_gain=1e-9)
    assert (actual >= 0).all() and np.linalg.norm(
        matrix @ actual - counts
    ) == pytest.approx(min(residuals), abs=1e-5)


def test_nnls_finds_fills_missed_by_greedy_packing():
    # Greedy longest-first packing would pair 4 with 4, leaving a gap of 2 that no piece fits.
    plan = PackingPlan.solve(
        np.array([0, 0, 0, 2, 1, 0, 0, 0, 0, 0, 0]) * 10**12, depth=3, cut_to_fill=False
    )
    assert plan.solved_share == 1
    starts = plan.first_tokens(
        np.array([0, 1, 2, 3 * 10**12 - 1]), np.array([3, 3, 3, 4])
    )
    assert starts.tolist() == [4, 7, 14, 10**13 - 10]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 90]), min_size=1, max_size=24),
    st.integers(1, 4),
    st.booleans(),
)
def test_pieces_never_overlap_for_any_histogram(counts, depth, cut_to_fill):
    histogram = np.array([0, *counts])
    window = len(counts)
    lengths = np.repeat(np.arange(window + 1), histogram)
    starts = PackingPlan.solve(histogram, depth, cut_to_fill).first_tokens(
        np.arange(len(lengths)), lengths
    )
    positions = sorted(
        position
        for start, length in zip(starts, lengths)
        for position in range(start, start + length)
    )
    if cut_to_fill:
        assert positions == list(range(lengths.sum()))
    else:
        assert (
            len(set(positions)) == lengths.sum()
            and (starts % window + lengths <= window).all()
        )


def test_packs_every_token_once_with_few_splits_and_no_padding(spark, folder, ids_of):
    expected = {doc["doc_id"]: ids_of(doc["text"]) for doc in read(folder, "documents")}
    pieces = (
        queries.packed_sequences(spark, folder).toArrow().sort_by("start").to_pylist()
    )
    packed_counts = Counter()
    for piece in pieces:
        ids, start = expected[piece["doc_id"]], packed_counts[piece["doc_id"]]
        checksum = zlib.crc32(np.array(ids[start : start + piece["length"]], "<u4"))
        assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
            start,
            len(ids),
            checksum,
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert set(count_sequence_tokens(pieces)[:-1]) == {1024}
    assert len(pieces) < 1.1 * sum(-(-len(ids) // 1024) for ids in expected.values())


@pytest.mark.parametrize("cut_to_fill", [True, False])
def test_packing_edge_cases_is_lossless_and_order_independent(
    spark, tokenizer_path, ids_of, cut_to_fill
):
    rows = edge_case_documents() + [(100 + n, random_text(5, 9)) for n in range(300)]
    packed_df, packed_reversed_df = (
        pack_documents(
            make_documents_df(spark, input_rows).repartition(n),
            tokenizer_path,
            0,
            window=32,
            cut_to_fill=cut_to_fill,
        )
        for input_rows, n in ((rows, 1), (rows[::-1], 3))
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(packed_reversed_df)
    pieces = packed_df.toArrow().to_pylist()
    actual = Counter(
        (piece["doc_id"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(ids_of(text))
    )
    assert (
        0 < min(sequence_lengths := count_sequence_tokens(pieces))
        and max(sequence_lengths) == 32
    )
    assert cut_to_fill or all(piece["start"] % 32 == 0 for piece in pieces)


def test_pads_short_sequences_unless_length_is_power_of_two(
    spark, tokenizer_path, ids_of
):
    texts = ["a b c d e", "f", "g h i j", "k l m"]
    pieces_df = pack_documents(
        make_documents_df(spark, enumerate(texts)),
        tokenizer_path,
        0,
        window=8,
        cut_to_fill=False,
    )
    sequences = collect_sorted_rows(assemble_sequences(pieces_df, pad_id=9, window=8))
    assert [
        (np.frombuffer(ids, "<u4").tolist(), *rest) for _, ids, *rest in sequences
    ] == [
        (ids_of(texts[0]) + ids_of(texts[1]), 8, [0, 1], [0, 6]),
        (ids_of(texts[2]) + [9, 9, 9], 5, [2], [0]),
        (ids_of(texts[3]), 4, [3], [0]),
    ]


def test_report_counts_padding_and_splits(spark):
    """Document 1 needs one split but is split twice. The four-token sequence is short but is not padded."""
    rows = [
        (1, 13, 0, 8, 0),
        (1, 13, 8, 2, 1),
        (2, 6, 0, 6, 1),
        (1, 13, 10, 3, 2),
        (3, 4, 0, 4, 3),
        (4, 8, 0, 8, 4),
    ]
    pieces_df = spark.createDataFrame(
        rows, ["doc_id", "doc_tokens", "start", "length", "sequence_id"]
    )
    expected = {
        "n_sequences": 5,
        "n_tokens": 31,
        "n_padding": 5,
        "n_documents": 4,
        "n_cuts": 2,
        "n_avoidable_cuts": 1,
    }
    assert build_packing_report(pieces_df, window=8).first().asDict() == expected
    assert collect_sorted_rows(build_packing_report(pieces_df.limit(0))) == [(0,) * 6]
