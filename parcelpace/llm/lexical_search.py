"""Batch document ranking with integer-arithmetic BM25.

The corpus is read once into an inverted index, sharded into a few megabytes of text each, so
posting lists stay short even for terms that occur in every document. Queries are evaluated in
batches: shared term sets are mined, summed once per shard into partial document accumulators, and
combined along a graph (see ``term_sharing``). Scoring is exhaustive; no posting is skipped.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.llm.frames import stored
from parcelpace.llm.term_sharing import SharingGraph
from parcelpace.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    iter_chunks,
    list_array,
    lengths_to_offsets,
)
from parcelpace.operators.ranking import with_running_totals
from parcelpace.operators.reshaping import empty_dataframe, union_by_name
from parcelpace.schemas import INT, LONG, schema_of
from parcelpace.storage.scratch import ScratchSpace

# Terms are runs of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The empty term marks a shard's metadata row, which holds document ids and (in counts) lengths.
_ALL_TERMS_KEY = ""
_POSTINGS_SCHEMA = (
    "shard long, term string, rows array<int>, counts array<int>, doc_ids array<long>"
)
_TERM_FILTER_BITS = 22
_ACCUMULATOR_CELLS = 1 << 22


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. Integers keep sums order-independent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_length: int, n_documents: int, n_terms: int) -> int:
        """Return ``k1`` times a document's length normalization factor, in thousandths."""
        relative_length = self.b_percent * doc_length * n_documents // n_terms
        return self.k1_tenths * (100 - self.b_percent + relative_length)

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to the score."""
        return weights * (
            1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)
        )


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized posting lists keyed by ``shard`` and ``term``, with corpus statistics.

    ``n_documents`` counts documents with at least one term; ``n_terms`` counts term occurrences.
    """

    postings: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        query_items: DataFrame | None = None,
        shard_bytes: int = 4 << 20,
        scratch: ScratchSpace | None = None,
    ) -> InvertedIndex:
        """Index ``text`` by ``doc_id`` without a shuffle. Valid for the lifetime of ``scratch``.

        If ``query_items`` is given, most posting lists for terms they do not contain are pruned.
        """
        term_filter = None if query_items is None else _build_term_filter(query_items)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << 32
            for shard_id, chunk in enumerate(
                iter_chunks(batches, size=shard_bytes), first_shard_id
            ):
                yield from _build_posting_lists(
                    shard_id, chunk.sort_by("doc_id"), term_filter
                )

        texts = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        postings = stored(texts.mapInArrow(index_partition, _POSTINGS_SCHEMA), scratch)
        doc_lengths = postings.filter(F.col("term") == _ALL_TERMS_KEY).select(
            F.explode("counts")
        )
        n_documents, n_terms = doc_lengths.agg(F.count("*"), F.sum("col")).first()
        return cls(postings, n_documents, n_terms or 0)

    def search(
        self,
        items: DataFrame,
        k: int = 10,
        scoring: Bm25 = Bm25(),
        block_terms: int = 200_000,
    ) -> DataFrame:
        """Return each item's top ``k`` documents from this index (see ``rank_documents``).

        Items are evaluated in blocks of ``block_terms`` terms, exceeded by at most one item. This
        bounds what the Spark driver collects and broadcasts, and does not affect the result.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = items.sparkSession
        id_type = items.schema["item_id"].dataType
        result_schema = schema_of(
            {"item_id": id_type, "rank": INT, "doc_id": LONG, "score": LONG}
        )
        results = [empty_dataframe(spark, result_schema)]
        with ScratchSpace(spark) as scratch:
            queries = self._queries(items, block_terms, scratch)
            for (block_id,) in queries.select("block").distinct().collect():
                block = queries.filter(F.col("block") == block_id)
                results.append(stored(self._best(block, k, scoring)))
        return union_by_name(results)

    def _queries(
        self, items: DataFrame, block_terms: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Return each item's block and indexed terms, with their query and document frequencies."""
        doc_freqs = self.postings.groupBy("term").agg(
            F.sum(F.size("rows")).alias("n_holding")
        )
        queries = (
            items.select("item_id", "text")
            .distinct()
            .select("item_id", F.explode(_terms(F.col("text"))).alias("term"))
            .groupBy("item_id", "term")
            .agg(F.count("*").alias("repeats"))
            .join(doc_freqs, "term")
            .groupBy("item_id")
            .agg(
                F.collect_list(F.struct("term", "repeats", "n_holding")).alias("terms")
            )
        )
        with_sizes = stored(queries.withColumn("size", F.size("terms")), scratch)
        with_totals = with_running_totals(
            with_sizes, ["item_id"], ["size"], scratch=scratch
        )
        block_id = F.expr(f"size_before div {block_terms}").alias("block")
        return stored(with_totals.select(block_id, "item_id", "terms"), scratch)

    def _best(self, queries: DataFrame, k: int, scoring: Bm25) -> DataFrame:
        """Rank documents for one block. Each shard, then each task, emits only its top ``k``."""
        block = _QueryBlock(
            queries.toArrow(), self.n_documents, self.n_terms, scoring, k
        )
        required_terms = F.array_append(F.col("terms.term"), _ALL_TERMS_KEY)
        terms = queries.select(F.explode(required_terms).alias("term")).distinct()
        hit_fields = {
            "item_id": queries.schema["item_id"].dataType,
            "doc_id": LONG,
            "score": LONG,
        }
        window = Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        return (
            self.postings.join(F.broadcast(terms), "term", "left_semi")
            .groupBy("shard")
            .applyInArrow(lambda shard: block.best_in(shard), schema_of(hit_fields))
            .withColumn("rank", F.row_number().over(window))
            .filter(F.col("rank") <= k)
        )


def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return each item's top ``k`` hits: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are
    never truncated. Each term is weighted by its frequency in the item. Only positive scores are
    returned, and ties are broken by ascending ``doc_id``, nulls last.

    A null or empty text has no terms and never matches. Rows of ``documents`` are not deduplicated.
    Rows of ``items`` are, and different texts with the same id (including null) are merged into one
    item. Other columns are ignored. If either input is empty, the result is empty.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        return InvertedIndex.build(documents, items, scratch=scratch).search(
            items, k, scoring
        )


def _terms(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)


def _term_filter_positions(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(64 - _TERM_FILTER_BITS)).astype(np.int32)


def _build_term_filter(items: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter of the items' terms."""

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            positions = np.unique(
                _term_filter_positions(
                    Words(chunk["text"], NOT_ALPHANUMERIC, fold=True)
                )
            )
            yield pa.record_batch({"mesh": positions})

    texts = items.select(F.col("text").cast("string"))
    bitmap = np.zeros(1 << _TERM_FILTER_BITS, bool)
    bitmap[
        texts.mapInArrow(hash_terms, "mesh int").distinct().toArrow()["mesh"].to_numpy()
    ] = True
    return np.packbits(bitmap)


def _build_posting_lists(
    shard_id: int, documents: pa.RecordBatch, term_filter: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's posting lists. Documents with at least one term are numbered in id order."""
    words = Words(documents["text"], NOT_ALPHANUMERIC, fold=True)
    nonempty_rows = np.flatnonzero(words.counts)
    if not len(nonempty_rows):
        return
    doc_lengths = words.counts[nonempty_rows]
    doc_indices = np.arange(len(nonempty_rows))

    def build_batch(
        terms: pa.Array,
        sizes: np.ndarray,
        rows: np.ndarray,
        counts: np.ndarray,
        ids: pa.Array,
    ) -> pa.RecordBatch:
        list_columns = (
            list_array(arr.astype(np.int32), lengths_to_offsets(sizes))
            for arr in (rows, counts)
        )
        columns = [
            np.full(len(terms), shard_id),
            terms.cast(pa.string()),
            *list_columns,
            ids,
        ]
        return pa.record_batch(
            columns, names=["shard", "term", "rows", "counts", "doc_ids"]
        )

    shard_size = np.array([len(nonempty_rows)])
    doc_ids = list_array(
        documents["doc_id"].take(nonempty_rows), lengths_to_offsets(shard_size)
    )
    yield build_batch(
        pa.array([_ALL_TERMS_KEY]), shard_size, doc_indices, doc_lengths, doc_ids
    )

    tokens, rows = words.strings(), np.repeat(doc_indices, doc_lengths)
    if term_filter is not None:
        mask = np.unpackbits(term_filter).view(bool)[_term_filter_positions(words)]
        tokens, rows = tokens.filter(mask), rows[mask]
    encoded = tokens.dictionary_encode()
    posting_keys = (
        encoded.indices.to_numpy().astype(np.int64) * len(nonempty_rows) + rows
    )
    posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
    term_ids, rows = np.divmod(posting_keys, len(nonempty_rows))
    null_doc_ids = pa.nulls(len(encoded.dictionary), doc_ids.type)
    yield build_batch(
        encoded.dictionary, np.bincount(term_ids), rows, term_freqs, null_doc_ids
    )


class _QueryBlock:
    """A block of queries with their term weights and sharing graph, serialized to every task."""

    def __init__(
        self, queries: pa.Table, n_documents: int, n_terms: int, scoring: Bm25, k: int
    ):
        term_lists = queries["terms"].to_pylist()
        doc_freqs = {
            e["term"]: e["n_holding"] for entries in term_lists for e in entries
        }
        term_to_id = {term: term_id for term_id, term in enumerate(doc_freqs)}
        query_terms = [
            [(term_to_id[e["term"]], e["repeats"]) for e in entries]
            for entries in term_lists
        ]
        self._graph = SharingGraph(
            query_terms, [n / n_documents for n in doc_freqs.values()]
        )
        self._item_ids = queries["item_id"].combine_chunks()
        self._terms = pa.array(doc_freqs.keys(), pa.string())
        self._weights = np.array(
            [scoring.weight(n, n_documents) for n in doc_freqs.values()]
        )
        self._totals = (n_documents, n_terms)
        self._scoring = scoring
        self._k = k

    def best_in(self, shard: pa.Table) -> pa.Table:
        """Return each query's top ``k`` documents in a shard, scored in slices to bound memory."""
        is_metadata = pc.equal(shard["term"], _ALL_TERMS_KEY)
        metadata = shard.filter(is_metadata)
        doc_lengths = metadata["counts"][0].as_py()
        term_ids, rows, impacts = self._postings(
            shard.filter(pc.invert(is_metadata)), doc_lengths
        )
        graph = self._graph
        step = max(1, _ACCUMULATOR_CELLS // (graph.n_nodes + graph.n_feeds))
        top_scores = top_rows = np.empty((graph.n_queries, 0), np.int64)
        for start in range(0, len(doc_lengths), step):
            doc_indices = np.arange(start, min(start + step, len(doc_lengths)))
            span = slice(*np.searchsorted(rows, [start, start + step]))
            scores = graph.scores(
                term_ids[span], rows[span] - start, impacts[span], len(doc_indices)
            )
            top_scores = np.hstack([top_scores, scores])
            top_rows = np.hstack([top_rows, np.broadcast_to(doc_indices, scores.shape)])
            mask = _top_k_mask(top_scores, self._k)
            top_scores, top_rows = (
                a[mask].reshape(graph.n_queries, -1) for a in (top_scores, top_rows)
            )
        query_indices, hit_indices = np.nonzero(top_scores > 0)
        return pa.table(
            {
                "item_id": self._item_ids.take(query_indices),
                "doc_id": metadata["doc_ids"][0].values.take(
                    top_rows[query_indices, hit_indices]
                ),
                "score": top_scores[query_indices, hit_indices],
            }
        )

    def _postings(
        self, postings: pa.Table, doc_lengths: list[int]
    ) -> tuple[np.ndarray, ...]:
        """Return the term id, document index and impact of every posting, sorted by document."""
        list_term_ids = pc.index_in(postings["term"], self._terms).to_numpy()
        term_ids = np.repeat(
            list_term_ids, pc.list_value_length(postings["rows"]).to_numpy()
        )
        rows, counts = (
            pc.list_flatten(postings[name]).to_numpy() for name in ("rows", "counts")
        )
        length_norms = np.array(
            [self._scoring.damping(n, *self._totals) for n in doc_lengths]
        )
        impacts = self._scoring.impacts(
            self._weights[term_ids], counts.astype(np.int64), length_norms[rows]
        )
        order = np.argsort(rows)
        return term_ids[order], rows[order], impacts[order]


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
