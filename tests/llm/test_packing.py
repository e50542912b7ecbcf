import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quadmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack,
    tokenize_into_pieces,
)
from quadmart.llm.queries import PACKING_TOKENIZER, packed_pieces
from quadmart.llm.tokenizer import Tokenizer
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import create_df, values


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(PACKING_TOKENIZER)


def brute_force_min_bins(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:n], load + lengths[0], *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
        if load + lengths[0] <= capacity
    }
    return min(
        brute_force_min_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
    )


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Assert (sequence_id, offset, length) placements are contiguous and fit; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 25).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(instance):
    capacity = instance[0]
    lengths = np.array([1, *instance[1][:7]])
    bins = best_fit_decreasing(lengths, capacity)
    bound = lower_bound(lengths, capacity)

    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lengths.sum() / capacity
        <= bound
        <= brute_force_min_bins([*lengths], capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 51), 100) == 30
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(2)
    pieces_df = create_df(
        spark, [(n, rng.randint(15, 60)) for n in range(4_000)], "n int, length int"
    )
    packing = pack(pieces_df, capacity=100, partition_size=150)
    certificates = packing.certificates.collect()
    sequence_count = validate_and_count_sequences(
        values(packing.pieces, "sequence_id", "offset", "length"), 100
    )

    assert values(packing.pieces, "n", "length") == values(pieces_df)
    assert all(row.sequences >= row.lower_bound for row in certificates)
    assert max(row["round"] for row in certificates) > 0
    assert sequence_count < sum(
        row.sequences for row in certificates if row["round"] == 0
    )


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    rows = [(None, "ka"), (1, None), (2, ""), (3, "a b"), (3, "a b")]
    rows += [(4, "a " * 63), (5, "a " * 64), (6, generate_text(1, 100_000))]
    documents_df = create_df(
        spark, [(*row, 1) for row in rows], "doc_id long, text string, length int"
    )
    pieces_df = tokenize_into_pieces(documents_df, tokenizer, capacity=64).selectExpr(
        "*", "7 item", "7 offset"
    )
    packed_df = pack(pieces_df, capacity=64).pieces
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "token_ids"))

    restored = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        ids = np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
        )
        restored[piece.doc_id] += ids.tolist()
        assert (piece.item, piece.start) == (7, 64 * piece.piece)
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert restored == expected
    assert values(packed_df.filter("doc_id IN (4, 5)"), "length") == [64, 64, 1]
    assert (
        pack(tokenize_into_pieces(documents_df.limit(0), tokenizer)).pieces.collect()
        == []
    )


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(Exception, match="a length from 1 to 10"):
        pack(create_df(spark, [(11,)], "length int"), capacity=10)


def test_query_matches_reference_tokenizer_and_packs_efficiently(
    spark, medium_data, tokenizer
):
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    expected = []
    for row in read_table_rows(medium_data, "documents"):
        ids = np.array(
            [*reference_tokenizer.encode(row["text"], add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    actual = values(packed_pieces(spark, medium_data))

    assert [row[:5] for row in actual] == sorted(expected)
    sequence_count = validate_and_count_sequences(
        [(row[5], row[6], row[3]) for row in actual], 2048
    )
    assert sequence_count <= 1.01 * sum(row[3] for row in actual) / 2048
