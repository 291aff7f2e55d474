"""A latent space of TF-IDF passages, fitted with distributed randomised SVD (Halko et al., 2011).

Only terms in the query passages get a column, since no others affect cosine similarity with them.
If there are too many, rare terms of similar frequency share columns, which bounds the size of the
basis. Each term's row of the basis is L2-normalised: otherwise frequent terms, which a truncated
SVD preserves best, would dominate the rare terms that identify a passage.

The fit covers every corpus passage in a single pass: each is added with a random sign to one row of
a CountSketch (Clarkson and Woodruff, 2013), whose Gram matrix equals the corpus's in expectation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.frames import ROW_KEY
from parcelpace.llm.passages import NO_TERM, norms, passage_terms, split_words
from parcelpace.llm.words import binary_array, iter_chunks, list_array, mix64, unpack

_MAX_COLUMNS = 8192
_OVERSAMPLING = 16
_POWER_ITERATIONS = 1
_NUM_FIT_TASKS = 4
_ROWS_PER_BATCH = 512
_SKETCH_ROWS = 512


@dataclass(frozen=True)
class LatentSpace:
    """An IDF-weighted vector per column. The last row of ``basis`` is zero, for unmapped terms."""

    idf: np.ndarray
    column_of: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        queries: DataFrame,
        texts: DataFrame,
        corpus_weight: float,
        idf: np.ndarray,
        dimensions: int,
    ) -> LatentSpace:
        """Fit to the padded ``terms`` of ``queries`` and all passages of the keyed ``texts``.

        The corpus passages' total weight is at most ``corpus_weight`` times that of the queries.
        """
        terms = queries.select(F.explode("terms")).distinct().toArrow()[0].to_numpy()
        terms = np.setdiff1d(terms, [NO_TERM])
        terms = terms[np.argsort(idf[terms], kind="stable")]
        n_columns = min(len(terms), _MAX_COLUMNS)
        columns = np.arange(len(terms))
        n_unshared = n_columns // 2
        columns[n_unshared:] = n_unshared + (columns[n_unshared:] - n_unshared) * (
            n_columns - n_unshared
        ) // (len(terms) - n_unshared)
        column_of = np.full(NO_TERM + 1, n_columns, np.int32)
        column_of[terms] = columns

        matrix = queries.repartition(_NUM_FIT_TASKS, "terms")
        n_queries = queries.count()
        sketch, n_passages = _sketch(texts, idf, column_of, n_columns)
        sketch *= (corpus_weight * n_queries / max(n_passages, n_queries)) ** 0.5

        def gram_product(factor: np.ndarray) -> np.ndarray:
            return _gram_product(matrix, idf, column_of, factor) + sketch.T @ (
                sketch @ factor
            )

        n_components = min(dimensions, n_queries + _OVERSAMPLING, n_columns)
        basis = np.random.default_rng(0).standard_normal(
            (n_columns, n_components), np.float32
        )
        for _ in range(1 + _POWER_ITERATIONS):
            basis = np.linalg.qr(gram_product(basis))[0]
        _, rotation = np.linalg.eigh(basis.T @ gram_product(basis))
        basis = basis @ rotation[:, ::-1]

        mean_idf = np.bincount(columns, idf[terms]) / np.bincount(columns)
        basis *= (mean_idf / np.maximum(np.linalg.norm(basis, axis=1), 1e-12))[:, None]
        return cls(
            idf, column_of, np.vstack([basis, np.zeros(n_components, np.float32)])
        )

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        latent = np.zeros((len(terms), self.basis.shape[1]), np.float32)
        # Sort each row so that unmapped terms, which are the majority, come last.
        columns = np.sort(self.column_of[terms], axis=1)
        for column in columns.T[(columns < len(self.basis) - 1).any(axis=0)]:
            latent += self.basis.take(column, axis=0)
        return latent / norms(terms, self.idf)[:, None]


def _sketch(
    texts: DataFrame, idf: np.ndarray, column_of: np.ndarray, n_columns: int
) -> tuple[np.ndarray, int]:
    """Return the CountSketch of all L2-normalised passage vectors, and the passage count."""
    broadcast = texts.sparkSession.sparkContext.broadcast((idf, column_of))
    schema = "row long, n long, sums binary"

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, columns = broadcast.value
        total = np.zeros(_SKETCH_ROWS * (n_columns + 1), np.float32)
        counts = np.zeros(_SKETCH_ROWS, np.int64)
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            terms, text_indices, starts = passage_terms(words.hashes(), words.offsets)
            hashes = mix64(
                (chunk["seed"].to_numpy()[text_indices] + starts).view(np.uint64)
            ).view(np.int64)
            rows = hashes % _SKETCH_ROWS
            signs = np.where(hashes < 0, -1, 1).astype(np.float32)
            values = weights[terms] * (signs / norms(terms, weights))[:, None]
            flat_indices = rows[:, None] * (n_columns + 1) + columns[terms]
            np.add.at(total, flat_indices.ravel(), values.ravel())
            counts += np.bincount(rows, minlength=_SKETCH_ROWS)
        if len(nonempty_rows := np.flatnonzero(counts)):
            partial_sketch = total.reshape(_SKETCH_ROWS, -1)[nonempty_rows, :-1]
            sums = binary_array(
                partial_sketch.ravel(), np.arange(len(nonempty_rows) + 1) * n_columns
            )
            yield pa.record_batch(
                {"row": nonempty_rows, "n": counts[nonempty_rows], "sums": sums}
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = (
            unpack(partials["sums"], "<f4")[0]
            .reshape(-1, n_columns)
            .sum(axis=0, dtype=np.float64)
        )
        sums = [total.astype("<f4").tobytes()]
        return pa.table(
            {
                "row": partials["row"][:1],
                "n": [pc.sum(partials["n"]).as_py()],
                "sums": sums,
            }
        )

    partials = texts.select(F.xxhash64(*ROW_KEY).alias("seed"), "text").mapInArrow(
        sketch_partition, schema
    )
    table = partials.groupBy("row").applyInArrow(merge_partials, schema).toArrow()
    broadcast.destroy()
    sketch = np.zeros((_SKETCH_ROWS, n_columns), np.float32)
    for row, sums in zip(table["row"].to_pylist(), table["sums"].to_pylist()):
        sketch[row] = np.frombuffer(sums, "<f4")
    return sketch, sum(table["n"].to_pylist())


def _gram_product(
    matrix: DataFrame, idf: np.ndarray, column_of: np.ndarray, factor: np.ndarray
) -> np.ndarray:
    """Compute ``matrix.T @ matrix @ factor`` by summing per-partition products."""
    broadcast = matrix.sparkSession.sparkContext.broadcast((idf, column_of, factor))
    n_columns, n_components = factor.shape

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights, columns, right_factor = broadcast.value
        total = np.zeros((n_columns, n_components), np.float32)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                terms = chunk["terms"].flatten().to_numpy()
                rows = np.repeat(
                    np.arange(len(chunk)), pc.list_value_length(chunk["terms"])
                )
                inverse_norms = 1 / np.sqrt(np.bincount(rows, weights[terms] ** 2))
                dense = np.zeros((len(chunk), n_columns + 1), np.float32)
                np.add.at(
                    dense, (rows, columns[terms]), weights[terms] * inverse_norms[rows]
                )
                total += dense[:, :-1].T @ (dense[:, :-1] @ right_factor)
        sums = list_array(total.ravel(), np.arange(n_columns + 1) * n_components)
        yield pa.record_batch({"column": np.arange(n_columns), "sums": sums})

    elementwise_sum = F.aggregate(
        F.collect_list("sums"),
        F.array_repeat(F.lit(0.0), n_components),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    partials = matrix.mapInArrow(
        multiply_partition, "column long, sums array<float>"
    ).groupBy("column")
    table = (
        partials.agg(elementwise_sum.cast("array<float>").alias("sums"))
        .toArrow()
        .sort_by("column")
    )
    broadcast.destroy()
    return pc.list_flatten(table["sums"]).to_numpy().reshape(n_columns, n_components)
