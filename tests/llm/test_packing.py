"""Test packing plans against optimal solutions and packed documents against tokenizer output."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelpace.llm.corpus_queries import best_fit_packing
from parcelpace.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_packing,
    reduce_by_dominance,
)
from parcelpace.llm.subwords import read_tokenizer
from tests.llm.corpora import (
    create_test_df,
    generate_text,
    rows_equal,
    with_edge_case_rows,
)

CAPACITY = 30


@cache
def fewest_sequences(lengths: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(rooms)
    options = [(*rooms, CAPACITY - lengths[0])]
    options += [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= lengths[0]
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(option))) for option in options
    )


def assert_contiguous_packing(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert (sequence, offset, length) placements are contiguous and fit; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(4, CAPACITY), max_size=9))
def test_dominance_reduction_preserves_optimality(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(
        np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    )
    remaining_lengths = tuple(
        np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()[::-1]
    )
    optimum = fewest_sequences(tuple(sorted(lengths, reverse=True)))
    assert (
        sum(copies for _, copies in fixed_patterns)
        + fewest_sequences(remaining_lengths)
        == optimum
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=200))
def test_plan_places_every_piece_exactly_once(lengths):
    placements = [
        (p.first_sequence + n, p.first_offset + k * p.length, p.length)
        for p in plan_packing(
            np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
        )
        for n in range(p.n_sequences)
        for k in range(p.per_sequence)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert_contiguous_packing(placements, CAPACITY)


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(0)
    counts = np.array([0, *(rng.randrange(10**7) for _ in range(2048))])
    plan = plan_packing(counts)
    assert len(plan) < 20_000
    assert sum(p.n_sequences * p.per_sequence for p in plan) == counts.sum()


def test_token_ids_round_trip_through_packed_sequences(spark):
    texts = [
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(50)),
    ]
    rows = with_edge_case_rows(texts)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [
            (doc_id, n // 64, n, ids[n : n + 64]) for n in range(0, len(ids), 64)
        ]
    packed_df = pack_documents(create_test_df(spark, rows), capacity=64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual, pieces = [], packed_df.collect()
    for p in pieces:
        piece_bytes = sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)]
        assert zlib.crc32(piece_bytes) == p.ids_crc32
        actual.append(
            (p.doc_id, p.piece, p.start, np.frombuffer(piece_bytes, "<u4").tolist())
        )
    assert rows_equal(actual, expected)
    assert_contiguous_packing([(p.sequence_id, p.offset, p.length) for p in pieces], 64)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_test_df(spark, [])).collect() == []


def test_query_packs_sequences_to_near_full_capacity(spark, corpus):
    placements = (
        best_fit_packing(spark, corpus)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert (
        assert_contiguous_packing(placements, 2048)
        <= 1.01 * sum(row.length for row in placements) / 2048 + 1
    )
