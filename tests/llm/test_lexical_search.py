"""Test ranked search against brute-force BM25 scoring of every document for every item."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parcelpace.llm import corpus_queries
from parcelpace.llm.lexical_search import Bm25, InvertedIndex, rank_documents
from parcelpace.llm.term_sharing import SharingGraph
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_test_df,
    generate_text,
    rows_equal,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"

DOCUMENTS = with_edge_case_rows(
    [
        *(generate_text(n, 5 + n % 60, 300) for n in range(300)),
        *["tied W1, w2"] * 30,
        generate_text(-2, 50_000),
    ]
)
ITEMS = [
    *enumerate(
        [generate_text(n, 12, 300) for n in range(1000, 1030)] + EDGE_CASE_TEXTS
    ),
    *(
        (50 + n, replace_random_words(generate_text(7, 40, 300), n, 2))
        for n in range(5)
    ),
    *[
        (60, "TIED tied"),
        (60, "TIED tied"),
        (61, "w5"),
        (61, "w5 w6"),
        (None, "w9"),
        (62, "nil"),
    ],
    (63, generate_text(-3, 100_000)),
]


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_ranking(
    documents: list[tuple], items: list[tuple], k: int, k1: int = 8, b: int = 75
) -> list:
    doc_terms = [
        (doc_id, terms) for doc_id, text, _ in documents if (terms := count_terms(text))
    ]
    n_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    queries = defaultdict(Counter)
    for item_id, text in set(items):
        queries[item_id] += count_terms(text)

    def score(query: Counter, terms: Counter) -> int:
        length_norm = 100 - b + b * terms.total() * n_docs // total_terms
        return sum(
            query[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for term, tf in terms.items()
        )

    result = []
    for item_id, query in queries.items():
        scored = sorted(
            (-score(query, terms), doc_id is None, doc_id)
            for doc_id, terms in doc_terms
        )
        top_k = enumerate(scored[:k], 1)
        result += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in top_k
            if neg_score
        ]
    return result


def test_ranking_matches_brute_force_on_edge_cases(spark):
    ranked_df = rank_documents(
        create_test_df(spark, DOCUMENTS[::-1]),
        create_test_df(spark, ITEMS, ITEM_SCHEMA),
    )
    assert rows_equal(ranked_df.collect(), reference_bm25_ranking(DOCUMENTS, ITEMS, 10))


def test_ranking_is_independent_of_shard_and_block_size(spark):
    index = InvertedIndex.build(create_test_df(spark, DOCUMENTS), shard_bytes=1500)
    ranked_df = index.search(
        create_test_df(spark, ITEMS, ITEM_SCHEMA), 3, Bm25(12, 40), block_terms=200
    )
    assert rows_equal(
        ranked_df.collect(), reference_bm25_ranking(DOCUMENTS, ITEMS, 3, k1=12, b=40)
    )


def test_tie_breaking_is_consistent_across_shard_slices(spark):
    documents = [(n, f"same rare{n}", None) for n in range(3000)]
    items = [
        (0, " ".join(f"rare{n}" for n in range(3000))),
        (1, "rare2999 rare5 rare1500"),
    ]
    ranked_df = rank_documents(
        create_test_df(spark, documents[::-1]).coalesce(1),
        create_test_df(spark, items, ITEM_SCHEMA),
    )
    assert rows_equal(ranked_df.collect(), reference_bm25_ranking(documents, items, 10))


@pytest.mark.parametrize("documents, items", [([], ITEMS[:3]), (DOCUMENTS[:3], [])])
def test_empty_input_returns_no_rows(spark, documents, items):
    ranked_df = rank_documents(
        create_test_df(spark, documents), create_test_df(spark, items, ITEM_SCHEMA)
    )
    assert (
        ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
        and ranked_df.collect() == []
    )


def test_query_matches_reference_sql(spark, corpus):
    ranked_df = corpus_queries.lexical_search(spark, corpus)
    assert assert_matches_sql(ranked_df, corpus, corpus_queries.BEST_DOCUMENTS_SQL) > 0


@pytest.mark.parametrize("seed", range(5))
def test_sharing_graph_scores_match_matrix_product(seed):
    rng = random.Random(seed)
    queries = [
        Counter(int(40 ** rng.random()) for _ in range(n % 25)) for n in range(80)
    ]
    graph = SharingGraph(
        [list(query.items()) for query in queries], 1 / np.arange(1, 41)
    )
    impacts = np.random.default_rng(seed).integers(0, 3, (40, 17))
    terms, columns = np.nonzero(impacts)
    term_counts = np.array([[query[term] for term in range(40)] for query in queries])
    assert (
        graph.scores(terms, columns, impacts[terms, columns], 17)
        == term_counts @ impacts
    ).all()
    assert graph.n_feeds < sum(map(len, queries)) / 2


def test_shared_terms_use_one_accumulator_and_read_postings_once():
    shared_terms = [(term, 1) for term in range(100)]
    graph = SharingGraph(
        [[*shared_terms, (100 + n, 1)] for n in range(20)], [0.01] * 120
    )
    assert (graph.n_nodes, graph.n_feeds) == (21, 120)
