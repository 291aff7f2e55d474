"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Documents and items are split into overlapping passages, represented as TF-IDF vectors over hashed
words. One latent space is fitted for the whole benchmark (see ``latent_space``). Each corpus
passage is projected into it and compared with the benchmark passages by cosine similarity. A
candidate matches if its longest common subsequence with the item meets the overlap threshold, or a
lower threshold when the item's answer is nearby. Items of only a few words have no meaningful
vector, so they use exact matching.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType

from parcelpace.llm.alignment import Pattern
from parcelpace.llm.frames import ROW_KEY, join_results, select_keyed_texts, stored
from parcelpace.llm.latent_space import LatentSpace
from parcelpace.llm.passages import (
    PASSAGE_WORDS,
    STRIDE,
    compute_idf,
    norms,
    passage_terms,
    split_words,
)
from parcelpace.llm.words import iter_chunks, list_array, window_hashes
from parcelpace.operators.reshaping import empty_dataframe, union_by_name
from parcelpace.schemas import DOUBLE, LONG, schema_of
from parcelpace.storage.scratch import ScratchSpace

QUERY_WORDS = 2 * PASSAGE_WORDS

_FALLBACK_ANSWER_WORDS = 4
_CORPUS_WEIGHT = 0.25
_COSINES_PER_BATCH = 1 << 21
_ROWS_PER_BATCH = 512
_QUERY_SCHEMA = schema_of(
    {"item_id": LONG, "words": ArrayType(LONG), "answer": ArrayType(LONG)}
)
_MATCH_FIELDS = {
    "item_id": LONG,
    "overlap": DOUBLE,
    "cosine": DOUBLE,
    "answer": BooleanType(),
}
_MATCH_SCHEMA = schema_of({"doc_id": LONG, "version": LONG, **_MATCH_FIELDS})


@dataclass(frozen=True)
class RetrievalSettings:
    """Match thresholds and index size limits for contamination detection.

    The latent space has at most ``dimensions`` dimensions. It is fitted on all benchmark and corpus
    passages; term weighting and search also use all rows.
    Each corpus scan handles about ``block_passages`` benchmark passages, which are broadcast at
    2 kB each. Items shorter than ``min_passage_words`` require an exact match.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_passage_words: int = 6
    min_common_words: int = 8
    dimensions: int = 256
    block_passages: int = 32_768


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, ``overlap`` and ``matches`` columns to each document.

    Existing columns with these names are replaced. ``benchmark`` has ``item_id``, ``text`` and an
    optional ``answer``, which defaults to the item's last four words. Matching ignores case and
    punctuation. ``overlap`` is the largest fraction of an item passage matched in order, or 0 with
    no match. Items over 64 words are searched as 64-word windows with a stride of 16, so the
    minimum excerpt length does not depend on position. For each item, ties on overlap are broken by
    higher cosine similarity, then by presence of the answer.

    Null and empty texts are never flagged. Items with no words match nothing; items with a null id
    flag the document but are omitted from ``item_ids``. Duplicate rows get the same result, and
    null document ids are handled like any other. Texts are not truncated. An empty benchmark flags
    no rows, and empty input gives empty output.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    match_dfs = [empty_dataframe(spark, _MATCH_SCHEMA)]
    with ScratchSpace(spark) as scratch:
        queries = stored(build_item_passages(benchmark), scratch)
        if n_blocks := -(-queries.count() // settings.block_passages):
            space = fit_latent_space(queries, texts, settings, scratch)
        for block_id in range(n_blocks):
            block_queries = queries.where(
                F.pmod(F.xxhash64(*queries.columns), F.lit(n_blocks)) == block_id
            )
            block = QueryBlock(block_queries.toArrow(), space, settings)
            match_dfs.append(
                stored(
                    texts.mapInArrow(
                        partial(_search_passages, block=block), _MATCH_SCHEMA
                    ),
                    scratch,
                )
            )
        best_match = F.max(F.struct(*_MATCH_FIELDS)).alias("match")
        item_matches = (
            union_by_name(match_dfs).groupBy(*ROW_KEY, "item_id").agg(best_match)
        )
        sorted_matches = F.sort_array(F.collect_list("match")).alias("matches")
        results = stored(item_matches.groupBy(*ROW_KEY).agg(sorted_matches))
    matches = F.coalesce("matches", F.array().cast(results.schema["matches"].dataType))
    return join_results(documents, results).withColumns(
        {
            "contaminated": F.size(matches) > 0,
            "item_ids": F.array_compact(matches["item_id"]),
            "overlap": F.coalesce(F.array_max(matches["overlap"]), F.lit(0.0)),
            "matches": matches,
        }
    )


def build_item_passages(benchmark: DataFrame) -> DataFrame:
    """Split items into distinct windows with ``item_id`` and hashed ``words`` and ``answer``."""
    struct_type = pa.struct(to_arrow_schema(_QUERY_SCHEMA))

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts, answers = (_hash_words(chunk[name]) for name in ("text", "answer"))
            rows = []
            for item_id, words, answer in zip(
                chunk["item_id"].to_pylist(), texts, answers
            ):
                answer = answer if len(answer) else words[-_FALLBACK_ANSWER_WORDS:]
                last_start = max(len(words) - QUERY_WORDS, 0)
                starts = (
                    [*range(0, last_start, STRIDE), last_start] if len(words) else []
                )
                rows += [
                    (item_id, words[start : start + QUERY_WORDS], answer)
                    for start in starts
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))

    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    columns = (
        F.col("item_id").cast("long"),
        "text",
        answer.cast("string").alias("answer"),
    )
    return (
        benchmark.select(*columns)
        .mapInArrow(generate_windows, _QUERY_SCHEMA)
        .distinct()
    )


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    return np.split(words.hashes().view(np.int64), words.offsets[1:-1])


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy().view(np.uint64), offsets - offsets[0]


def fit_latent_space(
    queries: DataFrame,
    texts: DataFrame,
    settings: RetrievalSettings,
    scratch: ScratchSpace,
) -> LatentSpace:
    """Fit the latent space on all benchmark and corpus passages, down-weighting the corpus."""

    def to_record_batch(terms: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(terms) + 1) * terms.shape[1]
        return pa.record_batch({"terms": list_array(terms.ravel(), offsets)})

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(
                passage_terms(*_flatten_lists(batch["words"]), QUERY_WORDS)[0]
            )
            for batch in batches
        )

    query_terms = stored(
        queries.select("words").mapInArrow(extract_terms, "terms array<int>"), scratch
    )
    idf = compute_idf(texts)
    return LatentSpace.fit(query_terms, texts, _CORPUS_WEIGHT, idf, settings.dimensions)


class QueryBlock:
    """A size-bounded block of benchmark passages and their latent vectors, sent to each task."""

    def __init__(
        self, queries: pa.Table, space: LatentSpace, settings: RetrievalSettings
    ):
        self.space, self.settings = space, settings
        self.item_ids = queries["item_id"].combine_chunks()
        self._words = _flatten_lists(queries["words"].combine_chunks())
        self._answers = _flatten_lists(queries["answer"].combine_chunks())
        lengths = np.diff(self._words[1])
        self.terms = passage_terms(*self._words, QUERY_WORDS)[0]
        vectors = space.project(self.terms)
        # Divide by the query's squared norm so an identical passage has cosine similarity 1.
        self._vectors = vectors / np.maximum(
            (vectors**2).sum(axis=1, keepdims=True), 1e-12
        )
        # A query shorter than a passage can only match part of it, so scale its threshold down.
        thresholds = settings.min_cosine * np.sqrt(
            np.minimum(lengths / PASSAGE_WORDS, 1)
        )
        is_short = lengths < settings.min_passage_words
        self.limits = np.where(is_short, np.inf, thresholds).astype(np.float32)
        self.short = defaultdict(partial(defaultdict, list))
        for query_idx in np.flatnonzero(is_short):
            words = self.words(query_idx)
            self.short[len(words)][int(window_hashes(words, len(words))[0])].append(
                query_idx
            )

    def words(self, number: int) -> np.ndarray:
        """Return the word hashes of the query at index ``number``."""
        return self._words[0][slice(*self._words[1][number : number + 2])]

    def answer(self, number: int) -> np.ndarray:
        """Return the answer's word hashes for the query at index ``number``."""
        return self._answers[0][slice(*self._answers[1][number : number + 2])]

    def candidates(self, terms: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, query index, estimated cosine) where a query's threshold is met."""
        batch_size = min(
            _ROWS_PER_BATCH, _COSINES_PER_BATCH // max(len(self.limits), 1) + 1
        )
        for offset in range(0, len(terms), batch_size):
            cosines = (
                self.space.project(terms[offset : offset + batch_size])
                @ self._vectors.T
            )
            hits = np.flatnonzero(cosines >= self.limits)
            for start in range(0, len(hits), _ROWS_PER_BATCH):
                rows, query_indices = np.divmod(
                    hits[start : start + _ROWS_PER_BATCH], len(self.limits)
                )
                is_valid = (
                    self._exact_cosines(terms[offset + rows], query_indices)
                    >= self.limits[query_indices] / 2
                )
                yield from zip(
                    offset + rows[is_valid],
                    query_indices[is_valid],
                    cosines[rows, query_indices][is_valid],
                )

    def _exact_cosines(self, terms: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Compute exact cosine similarities, used to filter out the projection's false positives."""
        idf = self.space.idf
        query_terms = self.terms[numbers]
        merged = np.sort(np.hstack([terms, query_terms]), axis=1)
        dot_products = (
            idf[merged[:, 1:]] ** 2 * (merged[:, 1:] == merged[:, :-1])
        ).sum(axis=1)
        return dot_products / (norms(terms, idf) * norms(query_terms, idf))


def _search_passages(
    batches: Iterator[pa.RecordBatch], block: QueryBlock
) -> Iterator[pa.RecordBatch]:
    get_pattern = lru_cache(4096)(lambda number: Pattern(block.words(number).tolist()))
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        hashes = words.hashes()
        terms, rows, starts = passage_terms(hashes, words.offsets)
        candidates = [
            (rows[p], starts[p], *rest) for p, *rest in block.candidates(terms)
        ]
        matches = []
        for row, start, query_idx, cosine in [
            *candidates,
            *_find_exact_matches(hashes, words.offsets, block),
        ]:
            text = hashes[words.offsets[row] : words.offsets[row + 1]]
            query = get_pattern(query_idx), block.answer(query_idx)
            if match := _verify_match(text, start, *query, block.settings):
                matches.append((row, query_idx, *match, float(cosine)))
        if matches:
            row, query_idx, overlap, has_answer, cosine = map(list, zip(*matches))
            key_columns = (chunk[name].take(row) for name in ROW_KEY)
            columns = [
                *key_columns,
                block.item_ids.take(query_idx),
                overlap,
                cosine,
                has_answer,
            ]
            yield pa.record_batch(columns, names=_MATCH_SCHEMA.names)


def _find_exact_matches(
    hashes: np.ndarray, offsets: np.ndarray, block: QueryBlock
) -> Iterator[tuple]:
    """Yield (text index, word offset, query index, cosine 1.0) for exact short-query matches."""
    for length, queries_by_hash in block.short.items():
        ngram_hashes = window_hashes(hashes, length)
        starts = np.flatnonzero(
            np.isin(ngram_hashes, np.fromiter(queries_by_hash, np.uint64))
        )
        for start, row in zip(starts, np.searchsorted(offsets, starts, "right") - 1):
            if start + length <= offsets[row + 1]:
                yield from (
                    (row, start - offsets[row], i, 1.0)
                    for i in queries_by_hash[int(ngram_hashes[start])]
                )


def _verify_match(
    text: np.ndarray,
    start: int,
    pattern: Pattern,
    answer: np.ndarray,
    settings: RetrievalSettings,
) -> tuple[float, bool] | None:
    """Return (overlap, has_answer) if the text around a passage matches the query, else None."""
    margin = max(pattern.length - STRIDE, STRIDE // 2)
    window_start = max(start - margin, 0)
    window_end = start + PASSAGE_WORDS + margin
    lcs_length = pattern.common_length(text[window_start:window_end].tolist())
    overlap = lcs_length / pattern.length
    if overlap < settings.min_overlap_with_answer or lcs_length < min(
        settings.min_common_words, pattern.length
    ):
        return None
    has_answer = (
        answer.tobytes()
        in text[window_start : window_end + len(answer) + STRIDE].tobytes()
    )
    return (
        (overlap, has_answer) if has_answer or overlap >= settings.min_overlap else None
    )
