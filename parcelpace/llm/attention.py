"""The arithmetic of a one-layer causal self-attention network, for use inside tasks."""

from collections.abc import Iterable

import numpy as np

Weights = dict[str, np.ndarray]

_MAX_LOGIT = 30.0


def init_weights(
    n_symbols: int, context: int, width: int, class_log_shares: np.ndarray, seed: int
) -> Weights:
    """Random weights whose output starts at the given shares of the classes."""
    random = np.random.default_rng(seed)
    weights = {
        "symbols": random.normal(0, 0.3, (n_symbols, width)),
        "positions": random.normal(0, 0.1, (context, width)),
        "query": random.normal(0, 0.5 / width**0.5, (width, width)),
        "key": random.normal(0, 0.5 / width**0.5, (width, width)),
        "value": random.normal(0, 0.5 / width**0.5, (width, width)),
        "hidden": random.normal(0, 1 / width**0.5, (width, 2 * width)),
        "output": np.zeros((2 * width, len(class_log_shares))),
        "bias": class_log_shares,
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def flatten(weights: Weights) -> np.ndarray:
    """All weights as one vector."""
    return np.concatenate([values.ravel() for values in weights.values()])


def unflatten_weights(vector: np.ndarray, weights: Weights) -> Weights:
    """Views of a vector in the shapes of ``weights``."""
    parts = np.split(
        vector, np.cumsum([values.size for values in weights.values()])[:-1]
    )
    return {
        name: part.reshape(weights[name].shape) for name, part in zip(weights, parts)
    }


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    # A product is several times quicker than a reduction over a short last axis.
    return _flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _forward(
    weights: Weights, inputs: np.ndarray, n_scored: int
) -> dict[str, np.ndarray]:
    """Activations for the last ``n_scored`` positions of a batch of windows."""
    n_windows, context = inputs.shape
    x = weights["symbols"].take(inputs, axis=0)
    x += weights["positions"]
    own = _flatten_to_2d(x[:, -n_scored:])
    query = (own @ weights["query"]).reshape(n_windows, n_scored, -1)
    key = (_flatten_to_2d(x) @ weights["key"]).reshape(x.shape)
    value = (_flatten_to_2d(x) @ weights["value"]).reshape(x.shape)
    attention = _clipped_exp(query @ key.transpose(0, 2, 1))
    attention *= np.tri(context, dtype=x.dtype)[-n_scored:]
    attention *= (1 / _row_sums(attention)).reshape(n_windows, n_scored, 1)
    mixed = own + _flatten_to_2d(attention @ value)
    hidden = np.maximum(mixed @ weights["hidden"], 0)
    logits = hidden @ weights["output"]
    logits += weights["bias"]
    return {
        "x": x,
        "own": own,
        "query": query,
        "key": key,
        "value": value,
        "attention": attention,
        "mixed": mixed,
        "hidden": hidden,
        "odds": _clipped_exp(logits),
    }


def log_probabilities(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """The natural log of each target class, given the inputs up to its position.

    ``targets`` has one column for each of the last positions of ``inputs``.
    """
    odds = _forward(weights, inputs, targets.shape[1])["odds"]
    chosen = odds[np.arange(targets.size), targets.ravel()]
    return np.log(chosen / _row_sums(odds)).reshape(targets.shape)


def compute_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray
) -> Weights:
    """The gradient of the mean negative log probability of the ``counted`` targets."""
    n_scored = targets.shape[1]
    seen = _forward(weights, inputs, n_scored)
    x, attention = seen["x"], seen["attention"]
    d_logits = seen["odds"] / _row_sums(seen["odds"])[:, None]
    d_logits[np.arange(targets.size), targets.ravel()] -= 1
    d_logits *= (counted / counted.sum()).reshape(-1, 1).astype(x.dtype)
    d_hidden = (d_logits @ weights["output"].T) * (seen["hidden"] > 0)
    d_mixed = (d_hidden @ weights["hidden"].T).reshape(seen["query"].shape)
    d_value = _flatten_to_2d(attention.transpose(0, 2, 1) @ d_mixed)
    d_scores = attention * (d_mixed @ seen["value"].transpose(0, 2, 1))
    d_scores -= attention * _row_sums(d_scores).reshape(-1, n_scored, 1)
    d_query = _flatten_to_2d(d_scores @ seen["key"])
    d_key = _flatten_to_2d(d_scores.transpose(0, 2, 1) @ seen["query"])
    d_x = (d_key @ weights["key"].T + d_value @ weights["value"].T).reshape(x.shape)
    d_x[:, -n_scored:] += d_mixed + (d_query @ weights["query"].T).reshape(
        d_mixed.shape
    )
    cells = inputs[..., None].astype(np.int64) * x.shape[-1] + np.arange(x.shape[-1])
    return {
        "symbols": np.bincount(
            cells.ravel(), d_x.ravel(), weights["symbols"].size
        ).astype(x.dtype),
        "positions": d_x.sum(axis=0),
        "query": seen["own"].T @ d_query,
        "key": _flatten_to_2d(x).T @ d_key,
        "value": _flatten_to_2d(x).T @ d_value,
        "hidden": seen["mixed"].T @ d_hidden,
        "output": seen["hidden"].T @ d_logits,
        "bias": d_logits.sum(axis=0),
    }


def train_with_adam(
    weights: Weights, batches: Iterable[tuple[np.ndarray, ...]], rate: float
) -> tuple[np.ndarray, int]:
    """Take one Adam step per batch of inputs, targets and mask; return weights and steps.

    A step moves only the embeddings of the symbols in its batch, so its cost does not depend on the
    size of the vocabulary.
    """
    vector, step = flatten(weights), 0
    current = unflatten_weights(vector, weights)
    table = current["symbols"]
    rest = vector[table.size :]
    places = np.zeros(len(table), np.int64)
    means, squares = np.zeros((2, *table.shape), vector.dtype)
    moments = np.zeros((2, len(rest)), vector.dtype)
    for step, (inputs, targets, counted) in enumerate(batches, 1):
        places[inputs] = numbers = np.arange(inputs.size).reshape(inputs.shape)
        used = inputs[places[inputs] == numbers]
        places[used] = np.arange(len(used))
        own = [rows.take(used, axis=0) for rows in (table, means, squares)]
        compact = current | {"symbols": own[0]}
        gradient = flatten(compute_gradients(compact, places[inputs], targets, counted))
        size = rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        _adam_step(*own, gradient[: own[0].size].reshape(own[0].shape), size)
        _adam_step(rest, *moments, gradient[own[0].size :], size)
        table[used], means[used], squares[used] = own
    return vector, step


def _adam_step(
    values: np.ndarray,
    mean: np.ndarray,
    square: np.ndarray,
    gradient: np.ndarray,
    size: float,
) -> None:
    # The offset keeps the moments of idle weights out of the slow subnormal range.
    gradient = gradient + np.float32(1e-15)
    mean += 0.1 * (gradient - mean)
    square += 0.01 * (gradient * gradient - square)
    values -= size * mean / (np.sqrt(square) + 1e-7)
