"""Tests for substring deduplication against a brute-force reference that indexes every window."""

import hashlib

import numpy as np
import pytest

from parcelpace.llm.corpus_queries import substring_dedup
from parcelpace.llm.substring_dedup import build_subtree, remove_repeated_passages
from tests.llm.corpora import (
    replace_random_words,
    create_test_df,
    generate_text,
    rows_equal,
    with_edge_case_rows,
    reference_substring_dedup,
)

PASSAGE = generate_text(0, 120)
ROWS = with_edge_case_rows(
    [
        PASSAGE,
        f"{generate_text(1, 30)}\n{PASSAGE.replace(' ', '  ')}\t{generate_text(2, 9)}",
        " ".join(PASSAGE.split()[:49]),
        " ".join(PASSAGE.split()[70:]),
        *(replace_random_words(PASSAGE, seed, 1) for seed in range(12)),
        f"{generate_text(3, 60)} {generate_text(3, 60)}",
        "again " * 300,
        "again " * 80 + "and " + "again " * 49,
        generate_text(4, 150_000) + " " + PASSAGE,
        *(generate_text(seed, 200, vocabulary=3) for seed in range(5)),
    ]
)


@pytest.mark.parametrize(
    "window, group_suffixes", [(50, 100_000), (50, 60), (7, 300), (1, 50)]
)
def test_dedup_matches_brute_force_regardless_of_group_size(
    spark, window, group_suffixes
):
    deduplicated = remove_repeated_passages(
        create_test_df(spark, ROWS), window, group_suffixes
    ).collect()
    assert rows_equal(
        [row[:4] for row in deduplicated], reference_substring_dedup(ROWS, window)
    )
    for row in deduplicated:
        assert sum(end - start for start, end in row.removed) == row.n_removed
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_build_subtree_returns_suffix_order_and_lcp_lengths():
    symbols = np.frombuffer(b"banana$$$", np.uint8)
    suffix_order, lcp_lengths = build_subtree(symbols, np.arange(6), depth=3)
    assert (suffix_order.tolist(), lcp_lengths.tolist()) == (
        [5, 1, 3, 0, 4, 2],
        [0, 1, 3, 0, 0, 2],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_test_df(spark, [])).collect() == []


def test_query_hashes_deduplicated_text(spark, corpus, corpus_rows):
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_words, n_removed in reference_substring_dedup(
            corpus_rows, 50
        )
    ]
    assert rows_equal(
        substring_dedup(spark, corpus).drop("removed").collect(), expected
    )
