"""Cross-document substring deduplication using prefix-partitioned suffix trees.

The tree is built over words and truncated at the depth of one window, because any internal node
at that depth is a repeat. The full tree is never materialized:

1. Each window is assigned to the suffix starting at its minimizer (its 16-word n-gram with the
   smallest hash). Equal windows select equal suffixes, and adjacent windows usually select the
   same one, so they are shuffled as a single passage.
2. Suffixes whose first 16 words occur in only one document are leaves near the root and need no
   subtree.
3. The remaining suffixes are partitioned by prefix. A prefix grows from 1 to 16 words until its
   group fits in memory, falling back to the whole window.
4. Each task builds the subtrees for its groups as a suffix array with longest common prefix (LCP)
   lengths. Under each window-depth node, all leaves except the first document's are repeats.
5. Adjacent repeats within a document are merged into maximal spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.frames import ROW_KEY, select_keyed_texts, stored
from parcelpace.llm.words import (
    Words,
    binary_array,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    unpack,
    window_hashes,
)
from parcelpace.storage.scratch import ScratchSpace

_PREFIX_WORDS = (1, 2, 4, 8, 16)
_SUFFIX_SCHEMA = (
    "doc_id long, version long, start int, n_windows int, lead int, head long"
)
_PASSAGE_SCHEMA = "doc_id long, version long, start int, n_windows int, prefixes array<long>, words binary"
_REPEAT_SCHEMA = "doc_id long, version long, start int, end int"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start:long,end:long>>"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, max_suffixes: int = 100_000
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` per row.

    A word is removed if it is in a sequence of ``window`` words that also occurs in a document with
    a smaller id. ``removed`` lists the maximal removed spans as word positions, end exclusive. The
    remaining words are joined with single spaces. ``max_suffixes`` limits the size of each subtree
    and does not affect the result. Words are compared by 64-bit hash.

    Null or empty text yields an empty string. Rows with a null id are excluded from matching, and
    rows with the same id are not deduplicated against each other. Other columns are ignored and
    texts are not truncated. Empty input returns an empty result.
    """
    texts_df = select_keyed_texts(documents)
    prefix_lengths = [n for n in _PREFIX_WORDS if n <= window]
    with ScratchSpace(documents.sparkSession) as scratch:
        passages_df = _find_shared_passages(texts_df, window, prefix_lengths, scratch)
        prefixed_df = _with_prefix(
            passages_df, len(prefix_lengths), max_suffixes, scratch
        )
        subtree_repeats_df = (
            prefixed_df.filter(F.col("prefix").isNotNull())
            .repartition("prefix")
            .sortWithinPartitions("prefix")
            .mapInArrow(
                lambda batches: _find_subtree_repeats(batches, window, max_suffixes),
                _REPEAT_SCHEMA,
            )
        )
        oversized_repeats_df = _find_single_node_repeats(
            prefixed_df.filter(F.col("prefix").isNull()), window, scratch
        )
        repeats_df = stored(
            subtree_repeats_df.union(oversized_repeats_df)
            .groupBy(*ROW_KEY)
            .agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
        )
    return texts_df.join(repeats_df, ROW_KEY, "left").mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )


def _find_shared_passages(
    texts_df: DataFrame, window: int, prefix_lengths: list[int], scratch: ScratchSpace
) -> DataFrame:
    """Return the passages around suffixes whose longest prefix occurs in multiple documents."""
    texts_df = texts_df.filter(F.col("doc_id").isNotNull())
    suffixes_df = stored(
        texts_df.mapInArrow(
            lambda batches: _select_suffixes(batches, window, prefix_lengths[-1]),
            _SUFFIX_SCHEMA,
        ),
        scratch,
    )
    shared_prefixes_df = (
        suffixes_df.groupBy("head")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("branches"))
        .filter("branches")
        .select("head")
    )
    candidates_df = stored(
        suffixes_df.join(stored(shared_prefixes_df, scratch), "head", "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "n_windows", "lead")).alias("wanted")),
        scratch,
    )
    return stored(
        texts_df.join(candidates_df, ROW_KEY).mapInArrow(
            lambda batches: _extract_passages(batches, window, prefix_lengths),
            _PASSAGE_SCHEMA,
        ),
        scratch,
    )


def _select_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, prefix_length: int
) -> Iterator[pa.RecordBatch]:
    position_mask = np.uint64((1 << 32) - 1)
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        prefix_hashes = window_hashes(words.hashes(), prefix_length)
        minimizers = prefix_hashes & ~position_mask | np.arange(
            len(words), dtype=np.uint64
        )
        covered = 1
        n_candidates = window - prefix_length + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        minimizer_positions = (minimizers[window_starts] & position_mask).view(np.int64)
        run_starts = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
        starts = window_starts[run_starts]
        anchors = minimizer_positions[run_starts]
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "version": chunk["version"].take(rows),
                "start": (starts - words.offsets[rows]).astype(np.int32),
                "n_windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
                "lead": (anchors - starts).astype(np.int32),
                "head": prefix_hashes[anchors].view(np.int64),
            }
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, prefix_lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        hashes = words.hashes()
        rows = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["wanted"]).to_numpy()
        )
        start, n_windows, anchor_offset = (
            field.to_numpy() for field in chunk["wanted"].flatten().flatten()
        )
        first_word, n_words = words.offsets[rows] + start, n_windows + window - 1
        prefixes = np.column_stack(
            [
                window_hashes(hashes, n)[first_word + anchor_offset]
                for n in prefix_lengths
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "version": chunk["version"].take(rows),
                "start": start,
                "n_windows": n_windows,
                "prefixes": list_array(
                    prefixes.ravel().view(np.int64),
                    np.arange(len(rows) + 1) * len(prefix_lengths),
                ),
                "words": binary_array(
                    hashes[concat_ranges(first_word, n_words)],
                    lengths_to_offsets(n_words),
                ),
            }
        )


def _with_prefix(
    passages_df: DataFrame, n_levels: int, max_suffixes: int, scratch: ScratchSpace
) -> DataFrame:
    """Add the shortest ``prefix`` whose group fits in ``max_suffixes``, or null if none does."""
    oversized_df = stored(
        passages_df.select(F.explode("prefixes").alias("prefix"), "n_windows")
        .groupBy("prefix")
        .agg(F.sum("n_windows").alias("n"))
        .filter(F.col("n") > max_suffixes)
        .select("prefix"),
        scratch,
    )
    joined_df, eligible_prefixes = passages_df, []
    for level in range(n_levels):
        prefix = F.col("prefixes")[level]
        name = f"too_large_{level}"
        joined_df = joined_df.join(
            oversized_df.toDF(name), prefix == F.col(name), "left"
        )
        eligible_prefixes.append(F.when(F.col(name).isNull(), prefix))
    return joined_df.select(
        *ROW_KEY,
        "start",
        "n_windows",
        "words",
        F.coalesce(*eligible_prefixes).alias("prefix"),
    )


def _batch_by_prefix(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch prefix-sorted rows to about ``target_size`` suffixes without splitting a prefix."""
    buffer = None
    for chunk in iter_chunks(batches, "words"):
        buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
        if pc.sum(buffer["n_windows"]).as_py() >= target_size:
            prefixes = buffer["prefix"].to_numpy()
            last_group_start = int(np.searchsorted(prefixes, prefixes[-1]))
            if last_group_start:
                yield buffer.slice(0, last_group_start)
                buffer = buffer.slice(last_group_start)
    if buffer is not None:
        yield buffer


def build_subtree(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the suffix sort order and each suffix's LCP length with its predecessor."""
    suffixes = sliding_window_view(symbols, depth)[starts]
    order = (
        suffixes.view(f"V{suffixes.itemsize * depth}").ravel().argsort(kind="stable")
    )
    suffixes = suffixes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    return order, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def _find_subtree_repeats(
    batches: Iterator[pa.RecordBatch], window: int, target_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_prefix(batches, target_size):
        hashes, offsets = unpack(batch["words"], "<u8")
        symbols = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()
        n_windows = batch["n_windows"].to_numpy()
        starts = concat_ranges(offsets[:-1], n_windows)
        rows = np.repeat(np.arange(len(batch)), n_windows)
        order, lcp_lengths = build_subtree(symbols, starts, window)
        node_starts = np.flatnonzero(lcp_lengths < window)
        doc_ids = batch["doc_id"].to_numpy()[rows[order]]
        min_doc_ids = np.minimum.reduceat(doc_ids, node_starts)
        duplicates = np.sort(
            order[
                doc_ids
                > np.repeat(min_doc_ids, np.diff(node_starts, append=len(order)))
            ]
        )
        run_starts = np.flatnonzero(
            np.diff(starts[duplicates] + rows[duplicates], prepend=-2) > 1
        )
        span_rows = rows[duplicates[run_starts]]
        span_starts = (
            batch["start"].to_numpy()[span_rows]
            + starts[duplicates[run_starts]]
            - offsets[span_rows]
        )
        span_ends = (
            span_starts + np.diff(run_starts, append=len(duplicates)) + window - 1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(span_rows),
                "version": batch["version"].take(span_rows),
                "start": span_starts.astype(np.int32),
                "end": span_ends.astype(np.int32),
            }
        )


def _find_single_node_repeats(
    passages_df: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Find repeats by whole-window hash, so no group has to be collected in a single task."""
    shift = F.col("shift")
    windows_df = passages_df.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1))
    )
    windows_df = windows_df.select(
        *ROW_KEY,
        (F.col("start") + shift).alias("start"),
        F.unhex(F.md5(F.substring("words", 8 * shift + 1, 8 * window))).alias("node"),
    )
    min_doc_ids_df = stored(
        windows_df.groupBy("node").agg(F.min("doc_id").alias("first_owner")), scratch
    )
    return (
        windows_df.join(min_doc_ids_df, "node")
        .filter(F.col("doc_id") > F.col("first_owner"))
        .select(*ROW_KEY, "start", (F.col("start") + window).alias("end"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        n_repeats = pc.list_value_length(chunk["repeats"]).fill_null(0).to_numpy()
        base_offsets = np.repeat(words.offsets[:-1], n_repeats)
        start_counts, end_counts = (
            np.bincount(base_offsets + field.to_numpy(), minlength=len(words) + 1)
            for field in chunk["repeats"].flatten().flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        removed_before = lengths_to_offsets(is_removed)[words.offsets]
        retained_words = list_array(
            words.strings().filter(~is_removed), words.offsets - removed_before
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.binary_join(
                    retained_words, pa.scalar(" ", pa.large_string())
                ).cast(pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(removed_before),
                "removed": _positions_to_spans(
                    np.flatnonzero(is_removed), words.offsets
                ),
            }
        )


def _positions_to_spans(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Merge ascending word positions into maximal contiguous spans for each text."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    run_starts = np.flatnonzero(np.diff(positions + rows, prepend=-2) > 1)
    starts = positions[run_starts] - offsets[rows[run_starts]]
    ends = starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return list_array(spans, np.searchsorted(rows[run_starts], np.arange(len(offsets))))
