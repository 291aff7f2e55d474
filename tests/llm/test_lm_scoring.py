"""Test network numerics, the unigram baseline against pure Python, and held-out perplexity."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelpace.llm import attention
from parcelpace.llm.corpus_queries import lm_scoring
from parcelpace.llm.language_model import ModelSettings, score_texts, train_model
from parcelpace.llm.lm_scoring import _encode_batches, score_documents
from parcelpace.llm.subwords import SubwordEncoder, read_tokenizer
from tests.llm.corpora import (
    create_test_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)

SMALL_MODEL_SETTINGS = ModelSettings(context=8, stride=4, n_classes=8, min_steps=600)


@pytest.fixture
def weights() -> attention.Weights:
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(7, 6, 4, np.zeros(3), seed=0)
    return {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }


def compute_unigram_baseline(rows: list[tuple], is_held_out) -> list[tuple]:
    texts = [[*split_words(text, fold=True), None] for _, text, _ in rows]
    counts = Counter(
        w for row, words in zip(rows, texts) if not is_held_out(row[0]) for w in words
    )
    total = counts.total()
    return [
        (
            (
                row[0],
                is_held_out(row[0]),
                len(words),
                sum(word in counts for word in words),
                total,
            ),
            sum(
                math.log10((counts[word] + 1) / (total + len(counts) + 1))
                for word in words
            ),
        )
        for row, words in zip(rows, texts)
    ]


def assert_matches_baseline(scored: list, expected: list[tuple]) -> None:
    actual = sorted(((tuple(row[:5]), row.base_score) for row in scored), key=repr)
    expected = sorted(expected, key=repr)
    assert [counts for counts, _ in actual] == [counts for counts, _ in expected]
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected]
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    inputs = rng.integers(7, size=(5, 6))
    targets = rng.integers(3, size=(5, 4))
    loss_mask = rng.random((5, 4)) < 0.8
    params = attention.flatten(weights)

    def loss(delta: np.ndarray) -> float:
        perturbed = attention.unflatten_weights(params + delta, weights)
        return -attention.log_probabilities(perturbed, inputs, targets)[
            loss_mask
        ].mean()

    numeric = [(loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(params))]
    analytic = attention.flatten(
        attention.compute_gradients(weights, inputs, targets, loss_mask)
    )
    assert analytic == pytest.approx(numeric, abs=1e-6)


def test_attention_is_causal(weights):
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 0, 0]])
    log_probs = attention.log_probabilities(weights, inputs, np.ones((2, 6), int))
    assert log_probs[0, :4] == pytest.approx(log_probs[1, :4]) and log_probs[
        0, 4
    ] != pytest.approx(log_probs[1, 4])


def test_model_is_normalised_scores_each_token_once_and_uses_context(spark):
    rng = np.random.default_rng(0)
    # Every second token ID is the same, so predicting the token after it requires attention.
    texts = [
        np.array([first, 9] * 20 + [12], "<u2") for first in rng.integers(4, size=200)
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(map(bytes, texts))), "row long, ids binary"
    )
    model, _ = train_model(
        tokens_df.coalesce(2), end_id=12, settings=SMALL_MODEL_SETTINGS
    )

    def score(ids: list[int]) -> float:
        return model.log10_probabilities(np.array(ids), np.array([0, len(ids)]))[0][0]

    for prefix in ([1], [2, 9, 2, 9], [2, 9] * 6):
        next_token_probs = [
            10 ** (score([*prefix, n]) - score(prefix)) for n in range(13)
        ]
        assert sum(next_token_probs) == pytest.approx(1, abs=1e-3)
    assert next_token_probs[2] > 0.6


def predict_class_probabilities(
    weights: attention.Weights, window: list[int]
) -> np.ndarray:
    """Return next-token class probabilities for a window using an unbatched forward pass."""
    x = weights["symbols"][window].astype(float) + weights["positions"][: len(window)]
    exp_logits = [
        math.exp(x[-1] @ weights["query"] @ (x_i @ weights["key"])) for x_i in x
    ]
    attended = x[-1] + sum(
        weight * x_i @ weights["value"] for weight, x_i in zip(exp_logits, x)
    ) / sum(exp_logits)
    exp_logits = np.exp(
        np.maximum(attended @ weights["hidden"], 0) @ weights["output"]
        + weights["bias"]
    )
    return exp_logits / exp_logits.sum()


def test_large_vocabulary_scores_match_reference_regardless_of_partitioning(spark):
    rng, end_id = np.random.default_rng(0), 40_000
    texts = [
        [*(end_id ** rng.random(n)).astype(int).tolist(), end_id]
        for n in range(0, 1200, 5)
    ]
    rows = [(n, np.array(ids, "<u2").tobytes()) for n, ids in enumerate(texts)]
    tokens_df = spark.createDataFrame(rows, "row long, ids binary")
    settings = ModelSettings(shard_tokens=20_000, min_steps=10)
    scores = []
    for df, max_pairs in (
        (tokens_df.coalesce(1), 1 << 20),
        (tokens_df.repartition(5), 20_000),
    ):
        run_settings = replace(settings, max_broadcast_pairs=max_pairs)
        model, rare_pairs = train_model(df.filter("row != 7"), end_id, run_settings)
        scores.append(
            {r.row: r.score for r in score_texts(df, model, rare_pairs).collect()}
        )
    assert (
        scores[0] == pytest.approx(scores[1], rel=1e-7)
        and 1 < len(model.pairs) < 20_000
    )

    bigram_counts = Counter(
        pair
        for n, ids in enumerate(texts)
        if n != 7
        for pair in pairwise([end_id, *ids])
    )
    weights = model.network.weights
    class_of = model.network.class_of
    token_counts = np.full(end_id + 1, 0.1)
    class_totals = Counter()
    for (prev_id, token_id), n in bigram_counts.items():
        token_counts[token_id] += n
        class_totals[prev_id, class_of[token_id]] += n
    priors = 4 * token_counts / np.bincount(class_of, token_counts)[class_of]
    assert (token_counts > 1).sum() > 10_000 and len(
        np.unique(weights["symbols"], axis=0)
    ) == end_id + 1
    for row in (0, 3, 7, 40):
        padded, expected = [end_id] * 5 + texts[row], 0.0
        for pos, (prev_id, token_id) in enumerate(pairwise(padded[4:])):
            class_probs = predict_class_probabilities(
                weights, padded[pos // 16 * 16 : pos + 5]
            )
            in_class_prob = (bigram_counts[prev_id, token_id] + priors[token_id]) / (
                class_totals[prev_id, class_of[token_id]] + 4
            )
            expected += math.log10(class_probs[class_of[token_id]] * in_class_prob)
        assert scores[1][row] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(
    "max_broadcast_words, all_held_out", [(50, False), (1 << 22, True)]
)
def test_baseline_matches_python_reference(spark, max_broadcast_words, all_held_out):
    rows = with_edge_case_rows(
        [
            *(generate_text(n, 10 * n + 5) for n in range(20)),
            generate_text(30, 80_000).upper(),
        ]
    )
    held_out = F.lit(True) if all_held_out else F.col("doc_id") % 3 == 2
    scored_df = score_documents(
        create_test_df(spark, rows),
        held_out,
        ModelSettings(min_steps=5),
        None,
        max_broadcast_words,
    )
    expected = compute_unigram_baseline(
        rows, lambda n: all_held_out or (n is not None and n % 3 == 2)
    )
    assert_matches_baseline(scored_df.collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(create_test_df(spark, []), F.lit(False)).collect() == []


def test_held_out_perplexity_is_far_better_than_chance(spark, corpus, corpus_rows):
    scored = lm_scoring(spark, corpus).collect()
    assert_matches_baseline(
        scored,
        compute_unigram_baseline(corpus_rows, lambda n: zlib.crc32(b"%d" % n) % 7 == 2),
    )
    held_out = [row for row in scored if row.held_out]
    perplexity = 10 ** -(
        sum(r.score for r in held_out) / sum(r.n_subwords for r in held_out)
    )
    assert perplexity < 120


def test_worker_reuses_tokenization_cache_across_tasks(monkeypatch):
    def run_task(text: str) -> list[int]:
        batch = pa.record_batch({"doc_id": [1], "held_out": [False], "text": [text]})
        (encoded,) = _encode_batches([batch], tokenizer_json, frequent_words, 0)
        return np.frombuffer(encoded["ids"][0].as_py(), "<u2").tolist()

    tokenizer_json = read_tokenizer()
    frequent_words = pa.table({"key": [0], "n": [1]})
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("words some", add_special_tokens=False)
        .ids
    )
    run_task("some other words")
    cache_misses = []
    original_encode_each = SubwordEncoder._encode_each
    monkeypatch.setattr(
        SubwordEncoder,
        "_encode_each",
        lambda *args: cache_misses.extend(args[1]) or original_encode_each(*args),
    )
    assert run_task("words some") == [*expected, 0] and not cache_misses
