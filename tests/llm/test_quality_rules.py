"""Tests for document quality metrics against a Python reference, and for host blocking."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelpace.llm.corpus_queries import quality_rules, read_table
from parcelpace.llm.quality_rules import evaluate_hosts, evaluate_documents
from tests.llm.corpora import (
    create_test_df,
    generate_text,
    get_ngrams,
    rows_equal,
    with_edge_case_rows,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def measures(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams := get_ngrams(words, 5))
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    metrics = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *metrics, failed


def test_metrics_match_python_reference(spark):
    threshold_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = [
        threshold_text,
        threshold_text.replace(" 7 ", " "),
        "x\n \nx\n \nx \n#<|>",
        "go " * 6,
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            generate_text(0, 300, vocabulary=4),
            generate_text(1, 100_000),
            "go " * 50_000,
        ]
    )
    evaluated_df = evaluate_documents(create_test_df(spark, rows))
    assert rows_equal(
        evaluated_df.select(*METRIC_COLUMNS).collect(), [measures(*row) for row in rows]
    )
    assert (
        evaluated_df.columns.count("kept") == 1
        and evaluated_df.first()["host"] == "extra"
    )


def test_blocks_low_quality_host_but_not_small_sample_host(spark):
    host_counts = {"farm": (40, 36), "tiny": (2, 1), None: (20, 19)}
    host_counts |= {f"site{n}": (30, n % 4) for n in range(10)}
    rows = [
        (
            1000 * host_index + n,
            "buy now" if n < n_failures else generate_text(n, 60),
            host,
        )
        for host_index, (host, (n_docs, n_failures)) in enumerate(host_counts.items())
        for n in range(n_docs)
    ]
    by_host = evaluate_documents(create_test_df(spark, rows)).groupBy("source")
    totals = by_host.agg(F.count_if("kept"), F.max("host_failure_rate")).collect()
    host_stats = {row[0]: row[1:] for row in totals}
    assert {host: n_kept for host, (n_kept, _) in host_stats.items()} == {
        host: 0 if host == "farm" else n_docs - n_failures
        for host, (n_docs, n_failures) in host_counts.items()
    }
    assert (
        0.5 < host_stats["farm"][1] < 0.9
        and host_stats["tiny"][1] < 0.5
        and host_stats["site0"][1] > 0
    )
    assert host_stats[None][1] is None


@pytest.mark.parametrize("alpha, beta", [(2, 8), (3, 2), (10, 40)])
def test_shrinkage_estimates_approximate_posterior_mean_under_true_prior(
    spark, alpha, beta
):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 3000)
    true_rates = rng.beta(alpha, beta, 3000)
    hosts = np.repeat(np.arange(len(doc_counts)), doc_counts)
    failed = rng.random(len(hosts)) < true_rates[hosts]
    evaluated_df = spark.createDataFrame(
        pa.table({"host": hosts, "rule_failed": failed})
    )
    estimates = (
        evaluate_hosts(evaluated_df)
        .toArrow()
        .sort_by("host")["host_failure_rate"]
        .to_numpy()
    )
    failures = np.bincount(hosts, failed)
    assert estimates == pytest.approx(
        (failures + alpha) / (doc_counts + alpha + beta), abs=0.025
    )
    assert np.mean((estimates - true_rates) ** 2) < 0.7 * np.mean(
        (failures / doc_counts - true_rates) ** 2
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(create_test_df(spark, [])).collect() == []


def test_query_agrees_with_quality_labels(spark, corpus, corpus_rows):
    evaluated_df = quality_rules(spark, corpus)
    assert rows_equal(
        evaluated_df.select(*METRIC_COLUMNS).collect(),
        [measures(*row) for row in corpus_rows],
    )
    by_label = evaluated_df.join(read_table(spark, corpus, "labels"), "doc_id").groupBy(
        "quality"
    )
    pass_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.25
