"""A causal self-attention language model over subword ids, and its distributed training.

Every token id has its own embedding. A softmax over the full vocabulary would cost far more than
the attention itself, so the output is factorised: the network predicts the next token's frequency
class from its context window, and bigram counts over all training texts give the token's
probability within that class. The counts are a sparse Spark table that grows with the corpus.

Texts are hash-partitioned into shards. Each shard trains a replica of the network, and the replicas
are averaged using fixed-point sums after each phase, so the model does not depend on the input's
file layout or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, cycle, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm import attention
from parcelpace.llm.frames import stored
from parcelpace.llm.words import (
    CHUNK_BYTES,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    unpack,
)
from parcelpace.storage.scratch import ScratchSpace

TOKEN_ID_DTYPE = "<u2"

_ID_BITS = 16
_WINDOWS_PER_BATCH = 256
_BACKOFF_TOKENS = 4.0
_COUNT_CHUNK_BYTES = 16 * CHUNK_BYTES
_WEIGHT_UNIT = 2.0**-20
_WEIGHTS_PER_ROW = 12


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Counts and gradient steps both cover every token of every training text. In each of ``phases``,
    texts are partitioned into shards of about ``shard_tokens`` tokens. A shard has several times
    ``min_steps`` batches; if the corpus is too small, batches are repeated to reach ``min_steps``.

    At most ``max_broadcast_pairs`` of the most frequent bigrams are broadcast with the model, and
    the rest are looked up with a join. This limit does not affect scores.
    """

    context: int = 20
    stride: int = 16
    width: int = 12
    n_classes: int = 32
    phases: int = 2
    shard_tokens: int = 1 << 20
    min_steps: int = 60
    learning_rate: float = 0.01
    seed: int = 0
    max_broadcast_pairs: int = 1 << 21


@dataclass(frozen=True)
class Network:
    """Predicts each token's frequency class.

    The id after the vocabulary is the end-of-text token, which is also used for left padding.
    """

    settings: ModelSettings
    class_of: np.ndarray
    weights: attention.Weights

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return sliding windows of ids, a mask of valid targets and each window's text index."""
        context = self.settings.context
        stride = self.settings.stride
        lengths = np.diff(offsets)
        left_pad = context + 1 - stride
        n_windows = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(left_pad + n_windows * stride)
        padded = np.full(padded_offsets[-1], len(self.class_of) - 1, np.int32)
        padded[concat_ranges(padded_offsets[:-1] + left_pad, lengths)] = ids
        rows = np.repeat(np.arange(len(lengths)), n_windows)
        starts = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        mask = np.arange(stride) < (lengths[rows] - starts)[:, None]
        return (
            sliding_window_view(padded, context + 1)[padded_offsets[rows] + starts],
            mask,
            rows,
        )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum natural-log class probabilities per text, scoring each token in one window."""
        windows, mask, rows = self.windows(ids, offsets)
        classes = self.class_of[windows[:, -self.settings.stride :]]
        log_probs = np.empty(mask.shape)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            log_probs[batch] = attention.log_probabilities(
                self.weights, windows[batch, :-1], classes[batch]
            )
        return np.bincount(rows, np.einsum("ij,ij->i", log_probs, mask))


@dataclass(frozen=True)
class LanguageModel:
    """The network and size-bounded lookup tables for within-class token probabilities.

    A token's within-class log probability is its ``log_prior`` minus the ``log_total`` of its class
    given the previous token, plus a gain if the bigram was seen in training. ``pairs`` holds the
    sorted bigram keys and ends with a zero-gain sentinel.
    """

    network: Network
    log_prior: np.ndarray
    log_total: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray

    def log10_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's partial log10 score and its bigrams that are missing from ``pairs``.

        Each text's ids must include the end-of-text token. Add the gains of the missing bigrams,
        if they have any, to get the final score.
        """
        class_of = self.network.class_of
        n_texts = len(offsets) - 1
        rows = np.repeat(np.arange(n_texts), np.diff(offsets))
        # Sort the bigrams so that table lookups are sequential rather than random access.
        bigrams = _pairs(ids, offsets, len(class_of) - 1)
        bigrams, rows = np.divmod(np.sort(bigrams * n_texts + rows), n_texts)
        starts = np.flatnonzero(np.diff(bigrams, prepend=-1))
        unique_bigrams = bigrams[starts]
        counts = np.diff(starts, append=len(bigrams))
        previous_ids, current_ids = np.divmod(unique_bigrams, 1 << _ID_BITS)
        positions = np.searchsorted(self.pairs, unique_bigrams.astype(np.uint32))
        is_matched = self.pairs[positions] == unique_bigrams
        log_probs = (
            self.log_prior[current_ids]
            - self.log_total[previous_ids, class_of[current_ids]]
        )
        log_probs += self.gains[positions] * is_matched
        totals = np.bincount(rows, np.repeat(log_probs, counts))
        totals += self.network.log_probabilities(ids, offsets)
        unmatched = concat_ranges(starts[~is_matched], counts[~is_matched])
        unmatched = unmatched[np.argsort(rows[unmatched])]
        unmatched_offsets = lengths_to_offsets(
            np.bincount(rows[unmatched], minlength=n_texts)
        )
        return totals / math.log(10), list_array(bigrams[unmatched], unmatched_offsets)


def train_model(
    texts: DataFrame,
    end_id: int,
    settings: ModelSettings,
    scratch: ScratchSpace | None = None,
) -> tuple[LanguageModel, DataFrame]:
    """Fit the model to an ``ids`` column of 16-bit subword ids, each text ending in ``end_id``.

    Texts are sharded by a hash of all columns. Also returns a DataFrame with the ``key`` and
    natural-log ``gain`` of bigrams too rare to broadcast, valid for the lifetime of ``scratch``.
    """
    bigrams = stored(
        sum_counts_by_key(texts.select("ids"), partial(_count_pairs, end_id=end_id)),
        scratch,
    )
    counts_by_id = bigrams.groupBy((F.col("key") % (1 << _ID_BITS)).alias("key")).agg(
        F.sum("n").alias("n")
    )
    counts = _to_dense_vector(counts_by_id, end_id + 1)
    n_tokens, counts = int(counts.sum()), counts + 0.1
    class_of = _assign_frequency_classes(counts, settings.n_classes)
    class_counts = np.bincount(class_of, counts)
    prior = _BACKOFF_TOKENS * counts / class_counts[class_of]
    n_classes = len(class_counts)

    def add_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            previous_ids, current_ids = np.divmod(
                batch["key"].to_numpy(), 1 << _ID_BITS
            )
            gains = np.log1p(batch["n"].to_numpy() / prior[current_ids]).astype(
                np.float32
            )
            cells = previous_ids * n_classes + class_of[current_ids]
            yield batch.append_column("gain", gains).append_column("cell", cells)

    bigrams = stored(
        bigrams.mapInArrow(add_gains, "key long, n long, gain float, cell long"),
        scratch,
    )
    counts_by_cell = bigrams.groupBy(F.col("cell").alias("key")).agg(
        F.sum("n").alias("n")
    )
    totals = (
        _to_dense_vector(counts_by_cell, len(counts) * n_classes).reshape(-1, n_classes)
        + _BACKOFF_TOKENS
    )
    can_broadcast_all = bigrams.count() <= settings.max_broadcast_pairs
    should_broadcast = F.col("n") > (
        0 if can_broadcast_all else n_tokens // settings.max_broadcast_pairs
    )
    broadcast_bigrams = (
        bigrams.filter(should_broadcast).select("key", "gain").toArrow().sort_by("key")
    )

    class_log_priors = np.log(class_counts / class_counts.sum())
    shape = len(counts), settings.context, settings.width
    network = Network(
        settings,
        class_of,
        attention.init_weights(*shape, class_log_priors, settings.seed),
    )
    n_shards = -(-n_tokens // (settings.phases * settings.shard_tokens))
    for phase in range(settings.phases if n_tokens else 0):
        network = _train_phase(network, texts, phase, n_shards)
    model = LanguageModel(
        network,
        np.log(prior),
        np.log(totals).astype(np.float32),
        np.append(broadcast_bigrams["key"].to_numpy(), (1 << 2 * _ID_BITS) - 1).astype(
            np.uint32
        ),
        np.append(broadcast_bigrams["gain"].to_numpy(), np.float32(0)),
    )
    return model, bigrams.filter(~should_broadcast).select("key", "gain")


def score_texts(
    texts: DataFrame,
    model: LanguageModel,
    rare_bigrams: DataFrame,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Compute ``n_subwords`` and the log10 ``score`` of ``ids`` for each distinct ``row``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids"):
            ids, offsets = unpack(chunk["ids"], TOKEN_ID_DTYPE)
            columns = [
                chunk["row"],
                np.diff(offsets),
                *model.log10_probabilities(ids, offsets),
            ]
            yield pa.record_batch(
                columns, names=["row", "n_subwords", "score", "pairs"]
            )

    schema = "row long, n_subwords long, score double, pairs array<long>"
    scores = stored(
        texts.select("row", "ids").mapInArrow(score_batches, schema), scratch
    )
    gains = (
        scores.select("row", F.explode("pairs").alias("key"))
        .join(rare_bigrams, "key")
        .groupBy("row")
        .agg((F.sum("gain") / math.log(10)).alias("gain"))
    )
    total_score = F.col("score") + F.coalesce("gain", F.lit(0.0))
    return scores.join(gains, "row", "left").select(
        "row", "n_subwords", total_score.alias("score")
    )


def sum_counts_by_key(df: DataFrame, count_fn: Callable) -> DataFrame:
    """Apply ``count_fn`` to each partition's Arrow batches and sum the counts ``n`` by ``key``."""
    return (
        df.mapInArrow(count_fn, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _to_dense_vector(counts: DataFrame, size: int) -> np.ndarray:
    """Collect counts into a dense vector indexed by key. Keys must be less than ``size``."""
    table, vector = counts.toArrow(), np.zeros(size)
    vector[table["key"].to_numpy()] = table["n"].to_numpy()
    return vector


def _pairs(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> np.ndarray:
    """Pack each id and its predecessor into a bigram key, using ``end_id`` at the start of a text."""
    previous_ids = np.roll(ids, 1).astype(np.int64)
    previous_ids[offsets[:-1]] = end_id
    return previous_ids << _ID_BITS | ids


def _count_pairs(
    batches: Iterator[pa.RecordBatch], end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "ids", _COUNT_CHUNK_BYTES):
        parts = (
            _pairs(*unpack(part["ids"], TOKEN_ID_DTYPE), end_id)
            for part in iter_chunks([chunk], "ids")
        )
        bigrams = np.concatenate([part.astype(np.uint32) for part in parts])
        keys, counts = np.unique(bigrams, return_counts=True)
        yield pa.record_batch({"key": keys.astype(np.int64), "n": counts})


def _assign_frequency_classes(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin ids by frequency into classes that each cover about the same share of all tokens."""
    order = np.argsort(-counts, kind="stable")
    cumulative_share = (np.cumsum(counts[order]) - counts[order]) / counts.sum()
    class_of = np.empty(len(counts), np.int64)
    class_of[order] = np.unique(
        np.floor(cumulative_share * n_classes), return_inverse=True
    )[1]
    return class_of


def _train_phase(
    network: Network, texts: DataFrame, phase: int, n_shards: int
) -> Network:
    """Train one replica per shard and return their average, weighted by step count."""
    row_hash = F.xxhash64(*texts.columns)
    delta_sums = F.array(*(F.sum(F.col("moves")[i]) for i in range(_WEIGHTS_PER_ROW)))
    table = (
        texts.filter(
            F.pmod(F.shiftright(row_hash, 32), F.lit(network.settings.phases)) == phase
        )
        .select(
            F.pmod(row_hash, F.lit(n_shards)).alias("shard"),
            row_hash.alias("lot"),
            "ids",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "lot")
        .mapInArrow(
            partial(_train_replicas, network, phase), "row long, moves array<long>"
        )
        .groupBy("row")
        .agg(delta_sums.alias("moves"))
        .toArrow()
    )
    if not len(table):
        return network
    weights = attention.flatten(network.weights)
    deltas = _zero_weight_deltas(weights)
    flat_deltas = table["moves"].combine_chunks().flatten().to_numpy()
    deltas[table["row"].to_numpy()] = flat_deltas.reshape(-1, _WEIGHTS_PER_ROW)
    weights += deltas.ravel()[: len(weights)] * (_WEIGHT_UNIT / deltas[-1, -1])
    return replace(
        network, weights=attention.unflatten_weights(weights, network.weights)
    )


def _zero_weight_deltas(weights: np.ndarray) -> np.ndarray:
    """Allocate an integer matrix with one cell per weight and the last cell for the step count."""
    return np.zeros((len(weights) // _WEIGHTS_PER_ROW + 1, _WEIGHTS_PER_ROW), np.int64)


def _train_replicas(
    network: Network, phase: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train each shard in a partition and yield the summed weight deltas, scaled by step count."""
    initial_weights = attention.flatten(network.weights)
    deltas = _zero_weight_deltas(initial_weights)
    learning_rate = network.settings.learning_rate / (1 + phase)
    chunks = iter_chunks(batches, "ids")
    texts = chain.from_iterable(
        zip(chunk["shard"].to_pylist(), chunk["ids"].to_pylist()) for chunk in chunks
    )
    for _, shard_rows in groupby(texts, itemgetter(0)):
        minibatches = _steps(network, map(itemgetter(1), shard_rows))
        weights, n_steps = attention.train_with_adam(
            network.weights, minibatches, learning_rate
        )
        deltas.ravel()[: len(initial_weights)] += n_steps * (
            (weights - initial_weights) / _WEIGHT_UNIT
        ).astype(np.int64)
        deltas[-1, -1] += n_steps
    rows = np.flatnonzero(deltas.any(axis=1))
    offsets = np.arange(len(rows) + 1) * _WEIGHTS_PER_ROW
    yield pa.record_batch(
        {"row": rows, "moves": list_array(deltas[rows].ravel(), offsets)}
    )


def _steps(
    network: Network, texts: Iterator[bytes]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a shard's (inputs, targets, mask) minibatches, deterministic given its texts."""
    settings, replay_buffer = network.settings, []
    rng = np.random.default_rng(settings.seed)
    while chunk := _next_run(texts):
        windows, mask, _ = network.windows(*unpack(pa.array(chunk), TOKEN_ID_DTYPE))
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, -(-len(order) // _WINDOWS_PER_BATCH)):
            batch_windows = windows[rows]
            minibatch = (
                batch_windows[:, :-1],
                network.class_of[batch_windows[:, -settings.stride :]],
                mask[rows],
            )
            if len(replay_buffer) < settings.min_steps:
                replay_buffer.append(minibatch)
            yield minibatch
    yield from islice(cycle(replay_buffer), settings.min_steps - len(replay_buffer))


def _next_run(texts: Iterator[bytes]) -> list[bytes]:
    chunk, n_bytes = [], 0
    while n_bytes < CHUNK_BYTES and (text := next(texts, None)):
        chunk.append(text)
        n_bytes += len(text)
    return chunk
