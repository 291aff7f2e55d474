"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelpace.llm import near_dedup
from parcelpace.llm.corpus_queries import minhash_dedup
from parcelpace.llm.near_dedup import (
    MinHash,
    find_near_duplicates,
    probe_ranks,
    compute_signature,
)
from parcelpace.llm.words import mix64
from parcelpace.storage.scratch import ScratchSpace
from tests.llm.corpora import (
    reference_near_dedup,
    replace_random_words,
    create_test_df,
    generate_text,
    rows_equal,
    with_edge_case_rows,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def make_near_duplicate_chain(text: str, steps: int) -> list[str]:
    """Return a reordered chain of edited texts where only consecutive edits are near-duplicates."""
    texts = [text]
    for seed in range(steps):
        texts.append(replace_random_words(texts[-1], seed, 3))
    return texts[::2] + texts[1::2]


def make_distinct_words(start: int, stop: int) -> str:
    return " ".join(f"d{n}" for n in range(start, stop))


ROWS = with_edge_case_rows(
    [
        *make_near_duplicate_chain(generate_text(0, 200), 10),
        *(
            replace_random_words(generate_text(1, 150), seed, 1 + seed % 5)
            for seed in range(30)
        ),
        *(make_distinct_words(0, n + 2) for n in (100, 85)),
        *(make_distinct_words(200, n + 202) for n in (100, 84)),
        "Two Words",
        "two\nwords",
        "two words more",
        generate_text(2, 60_000),
        generate_text(2, 60_000).upper() + " tail",
    ]
)


@pytest.mark.parametrize("settings", [MinHash(3, 85), MinHash()])
def test_clusters_match_all_pairs_reference(spark, settings):
    clustered_df = find_near_duplicates(create_test_df(spark, ROWS), settings)
    expected = reference_near_dedup(ROWS, settings.shingle_words, settings.percent)
    assert rows_equal(clustered_df.select(*RESULT_COLUMNS).collect(), expected)
    assert (
        clustered_df.columns.count("kept") == 1
        and clustered_df.first()["version"] == "extra"
    )


@pytest.mark.parametrize("size", [20, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    ranks, match_rates = probe_ranks(252), []
    for trial in range(100):
        hashes = mix64(
            mix64(np.arange(size, dtype=np.uint64) + np.uint64(trial * size))
        )
        a = np.sort(hashes[: size * 9 // 10])
        b = np.sort(hashes[size // 10 :])
        match_rates.append(
            (compute_signature(a, ranks) == compute_signature(b, ranks)).mean()
        )
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.02)


def test_candidate_pairs_scale_linearly_when_documents_share_only_a_template(
    spark, monkeypatch
):
    original_star_edges = near_dedup.star_edges
    pair_counts = []

    def spy_star_edges(centres, members):
        pair_counts[-1] += original_star_edges(centres, members).count()
        return original_star_edges(centres, members)

    monkeypatch.setattr(near_dedup, "star_edges", spy_star_edges)
    for n_docs in (400, 800):
        pair_counts.append(0)
        suffixes = (
            make_distinct_words(1000 + 30 * n, 1030 + 30 * n) for n in range(n_docs)
        )
        rows = [
            (n, f"{make_distinct_words(0, 172)} {text}", None)
            for n, text in enumerate(suffixes)
        ]
        assert (
            find_near_duplicates(create_test_df(spark, rows), MinHash(3, 85))
            .filter("kept")
            .count()
            == n_docs
        )
    assert (
        pair_counts[1] < 2.3 * pair_counts[0] and pair_counts[1] < 800 * MinHash().bands
    )


def test_finds_near_duplicates_after_regrouping_oversized_bucket(spark):
    rng = random.Random(0)
    template = make_distinct_words(0, 172)
    starts = (1000 + 40 * rng.randrange(200) + rng.randrange(30) for _ in range(500))
    suffixes = (
        make_distinct_words(start, start + rng.randint(16, 30)) for start in starts
    )
    rows = [(n, f"{template} {text}", None) for n, text in enumerate(suffixes)]
    expected = reference_near_dedup(rows, 3, 85)
    clustered_df = find_near_duplicates(create_test_df(spark, rows), MinHash(3, 85))
    assert rows_equal(clustered_df.select(*RESULT_COLUMNS).collect(), expected)
    assert 150 < sum(is_kept for *_, is_kept in expected) < 400


@pytest.mark.parametrize(
    "max_common", [1, 60, 10**6], ids=["joined", "both ways", "in the row"]
)
def test_shingle_ranking_is_independent_of_broadcast_limit(spark, max_common):
    rng, nodes = random.Random(0), list(range(60))
    shingle_sets = [
        sorted({int(rng.paretovariate(0.5)) - 9 for _ in range(20)}) for _ in nodes
    ]
    counts = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    expected = []
    for node, shingles in enumerate(shingle_sets):
        shared = sorted(
            (s for s in shingles if counts[s] > 1), key=lambda s: (-counts[s], s)
        )
        expected += [
            (node, node, len(shingles), s, rank) for rank, s in enumerate(shared, 1)
        ]
    shingles_df = spark.createDataFrame(
        pa.table({"node": nodes, "root": nodes, "shingles": shingle_sets})
    )
    ranked_df = near_dedup.rank_shingles(
        shingles_df.coalesce(2), ScratchSpace(spark), max_common
    )
    assert rows_equal(ranked_df.collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_test_df(spark, [])).collect() == []


def test_query_finds_all_near_duplicates_in_sample_corpus(spark, corpus, corpus_rows):
    assert rows_equal(
        minhash_dedup(spark, corpus).collect(), reference_near_dedup(corpus_rows, 3, 85)
    )
