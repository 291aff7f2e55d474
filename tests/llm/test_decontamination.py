"""Tests for detecting injected benchmark items and for recall against exact cosines and alignments."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from parcelpace.llm import decontamination as search
from parcelpace.llm import passages
from parcelpace.llm.corpus_queries import benchmark_decontamination, read_table
from parcelpace.llm.decontamination import RetrievalSettings, find_contamination
from parcelpace.llm.frames import select_keyed_texts
from parcelpace.storage.scratch import ScratchSpace
from tests.llm.corpora import (
    common_length,
    replace_random_words,
    create_test_df,
    generate_text,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string, answer string"
SHORT, MEDIUM, LONG, QUESTION = (generate_text(-n, n, 10**6) for n in (12, 40, 150, 30))


def test_flags_only_copies_and_paraphrases(spark):
    items = [(1, SHORT, None), (2, MEDIUM, None), (2, MEDIUM, None), (3, LONG, None)]
    items += [(4, QUESTION, "Forty Two"), (5, "Is five words enough here?", None)]
    items += [(6, None, None), (7, "?!", None), (8, "lone", None), (9, "one no", None)]
    items += [(None, generate_text(-7, 20, 10**6), None)]
    items += [(n, generate_text(-n, 25), None) for n in range(200, 230)]
    paraphrase = " ".join(
        w if n % 2 else f"other{n}" for n, w in enumerate(QUESTION.split())
    )
    item_ids_by_snippet = {
        SHORT: [1],
        "is FIVE words, enough here": [5],
        "is five words not enough here": None,
        "alone lone": [8],
        MEDIUM.upper().replace(" ", ",\n"): [2],
        replace_random_words(MEDIUM, 0, 12): [2],
        f"{LONG} {SHORT}": [1, 3],
        f"{paraphrase} so forty two": [4],
        paraphrase: None,
        " ".join(random.Random(0).sample(MEDIUM.split(), 40)): None,
        " ".join(MEDIUM.split()[:9]): None,
        generate_text(-7, 20, 10**6): [],
        f"{generate_text(5, 90_000)} {MEDIUM}": [2],
    }
    texts = [
        f"{generate_text(n, 37 * n)} {snippet} {generate_text(n + 50, 20)}"
        for n, snippet in enumerate(item_ids_by_snippet)
    ]
    rows = with_edge_case_rows(
        [*texts, *(generate_text(n, 300) for n in range(100, 160))]
    )
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    small_block_settings = RetrievalSettings(block_passages=20)
    result_rows = find_contamination(
        create_test_df(spark, rows), benchmark_df, small_block_settings
    ).collect()
    expected = dict(zip(texts, item_ids_by_snippet.values()))
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert (row.item_ids if row.contaminated else None) == expected.get(
            row.text
        ), row.doc_id
        assert (row.overlap > 0) == row.contaminated and row.version == "extra"


def test_detects_excerpt_of_long_item_at_any_offset(spark):
    items = {n: generate_text(-n, n, 10**6).split() for n in (64, 65, 128, 200)}
    excerpts = [(items[128][29:99], [128]), (items[128][54:74], [])]
    excerpts += [(items[n][:32], []) for n in (64, 65)]
    for n, length in ((64, 39), (65, 39), (128, 39), (200, 39)):
        excerpts += [
            (items[n][start : start + length], [n]) for start in range(n - length + 1)
        ]
    rows = [
        (
            n,
            f"{generate_text(n, 40 + n % 16)} {' '.join(words)} {generate_text(n + 500, 40)}",
            None,
        )
        for n, (words, _) in enumerate(excerpts)
    ]
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(words), None) for n, words in items.items()], ITEM_SCHEMA
    )
    result_df = find_contamination(create_test_df(spark, rows), benchmark_df).select(
        "doc_id", "item_ids"
    )
    assert dict(result_df.collect()) == {n: ids for n, (_, ids) in enumerate(excerpts)}


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = spark.createDataFrame([(1, MEDIUM)], "item_id long, text string")
    assert find_contamination(create_test_df(spark, []), benchmark_df).collect() == []
    result_df = find_contamination(
        create_test_df(spark, [(1, MEDIUM, None)]), benchmark_df.limit(0)
    )
    assert [row.contaminated for row in result_df.collect()] == [False]


def test_latent_search_recalls_exact_neighbours(spark, corpus, corpus_rows):
    settings = RetrievalSettings()
    texts_df = select_keyed_texts(read_table(spark, corpus, "documents"))
    queries_df = search.build_item_passages(read_table(spark, corpus, "benchmark"))
    with ScratchSpace(spark) as scratch:
        latent_space = search.fit_latent_space(queries_df, texts_df, settings, scratch)
    block = search.QueryBlock(queries_df.toArrow(), latent_space, settings)
    idf = latent_space.idf
    words = passages.split_words(pa.array([text for _, text, _ in corpus_rows]))
    terms = passages.passage_terms(words.hashes(), words.offsets)[0]
    exact_pairs = set()
    for query_index, query_terms in enumerate(block.terms):
        dot_products = (idf[terms] ** 2 * np.isin(terms, query_terms)).sum(axis=1)
        cosines = (
            dot_products
            / np.linalg.norm(idf[terms], axis=1)
            / np.linalg.norm(idf[query_terms])
        )
        exact_pairs |= {
            (passage, query_index)
            for passage in np.flatnonzero(cosines >= block.limits[query_index])
        }
    candidate_pairs = {candidate[:2] for candidate in block.candidates(terms)}
    assert len(candidate_pairs & exact_pairs) >= 0.9 * len(exact_pairs) > 0


def test_latent_space_is_fitted_on_all_documents(spark):
    def compute_similarities(rows: list[tuple]) -> np.ndarray:
        with ScratchSpace(spark) as scratch:
            texts_df = select_keyed_texts(create_test_df(spark, rows))
            basis = search.fit_latent_space(
                queries_df, texts_df, RetrievalSettings(dimensions=4), scratch
            ).basis
        return basis @ basis.T

    queries_df = search.build_item_passages(
        spark.createDataFrame([(1, MEDIUM, None)], ITEM_SCHEMA)
    )
    words = MEDIUM.split()
    unrelated_rows = [(n, "unrelated", None) for n in range(2, 4000)]
    # Both pairs of documents have the same words, so only their co-occurrence differs.
    contiguous_rows = [(0, " ".join(words[:20]), None), (1, " ".join(words[20:]), None)]
    interleaved_rows = [
        (0, " ".join(words[::2]), None),
        (1, " ".join(words[1::2]), None),
    ]
    contiguous_sims = compute_similarities(contiguous_rows + unrelated_rows)
    interleaved_sims = compute_similarities(interleaved_rows + unrelated_rows)
    assert (
        np.abs(contiguous_sims - interleaved_sims).max()
        > 0.1 * np.abs(contiguous_sims).max()
    )
    assert contiguous_sims[:-1].any(axis=1).all()


def test_large_benchmark_runs_in_one_pass_and_recalls_brute_force_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    items = [
        generate_text(-n, rng.randint(10, 64), 10**5).split() for n in range(1, 5001)
    ]
    texts = []
    for n in range(300):
        item = rng.choice(items)
        snippet = replace_random_words(
            " ".join(item), n, int(len(item) * rng.uniform(0, 0.6))
        )
        texts.append(
            f"{generate_text(n, rng.randrange(20), 10**5)} {snippet} {generate_text(n + 999, 5, 10**5)}"
        )
    inverted_index = defaultdict(list)
    expected = set()
    for item_id, item in enumerate(items):
        for word in item:
            inverted_index[word].append(item_id)
    for n, text in enumerate(texts):
        # The number of item words present in the text is an upper bound on the LCS length.
        for item_id, upper_bound in Counter(
            i for w in set(text.split()) for i in inverted_index[w]
        ).items():
            item = items[item_id]
            min_overlap_ratio = 0.4 if f" {' '.join(item[-4:])} " in text else 0.6
            min_lcs_length = max(8, min_overlap_ratio * len(item))
            if (
                upper_bound >= min_lcs_length
                and common_length(item, text.split()) >= min_lcs_length
            ):
                expected.add((n, item_id))

    block_calls = []
    original_query_block = search.QueryBlock
    monkeypatch.setattr(
        search,
        "QueryBlock",
        lambda *args: block_calls.append(1) or original_query_block(*args),
    )
    benchmark_df = create_test_df(
        spark,
        [(n, " ".join(words), None) for n, words in enumerate(items)],
        ITEM_SCHEMA,
    )
    result_df = find_contamination(
        create_test_df(spark, [(*row, None) for row in enumerate(texts)]), benchmark_df
    )
    actual = {
        (row.doc_id, item_id) for row in result_df.collect() for item_id in row.item_ids
    }
    assert (
        len(block_calls) == 1
        and actual <= expected
        and len(actual) >= 0.9 * len(expected) > 150
    )


def test_query_flags_documents_quoting_benchmark_items(spark, corpus, corpus_rows):
    items = pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        doc_id for doc_id, text, _ in corpus_rows if any(item in text for item in items)
    }
    result_rows = benchmark_decontamination(spark, corpus).collect()
    flagged_ids = {row.doc_id for row in result_rows if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= 0.003 * len(result_rows)
    )
