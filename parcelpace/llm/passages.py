"""Split texts into overlapping passages, represented as TF-IDF vectors over hashed words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from parcelpace.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
)

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2

_TERM_BITS = 18
NO_TERM = 1 << _TERM_BITS


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, dropping ASCII punctuation."""
    return Words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def passage_terms(
    hashes: np.ndarray, offsets: np.ndarray, width: int = PASSAGE_WORDS
) -> tuple[np.ndarray, ...]:
    """Return each passage's distinct terms (padded), source text index and starting word offset.

    The stride is half of ``width``, and a text of up to ``width`` words is a single passage.
    """
    lengths, stride = np.diff(offsets), width // 2
    n_passages = np.maximum(-(-lengths // stride) - 1, np.minimum(lengths, 1))
    padded_offsets = lengths_to_offsets((n_passages + 1) * stride)
    padded = np.full(padded_offsets[-1] + width, NO_TERM, np.int32)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes >> np.uint64(
        64 - _TERM_BITS
    )
    row_indices = np.repeat(np.arange(len(lengths)), n_passages)
    starts = concat_ranges(np.zeros_like(n_passages), n_passages) * stride
    terms = np.sort(
        sliding_window_view(padded, width)[padded_offsets[row_indices] + starts], axis=1
    )
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
    return terms, row_indices, starts


def iter_passage_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the passage terms of the ``text`` column in bounded chunks."""
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        yield passage_terms(words.hashes(), words.offsets)[0]


def norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    weights = idf[terms]
    return np.sqrt(np.einsum("ij,ij->i", weights, weights))


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each hashed term's smoothed IDF over all passages, appending a zero for padding."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NO_TERM + 1, np.int64)
        for terms in iter_passage_terms(batches):
            counts[:-1] += np.bincount(terms.ravel(), minlength=NO_TERM + 1)[:-1]
            counts[-1] += len(terms)
        seen_terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": seen_terms, "n": counts[seen_terms]})

    term_counts = (
        texts.select("text")
        .mapInArrow(count_terms, "term long, n long")
        .groupBy("term")
        .sum("n")
    )
    table = term_counts.toArrow()
    counts = np.zeros(NO_TERM + 1)
    counts[table[0].to_numpy()] = table[1].to_numpy()
    return np.append(1 + np.log((1 + counts[-1]) / (1 + counts[:-1])), 0).astype(
        np.float32
    )
