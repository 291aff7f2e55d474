"""Pack documents into training sequences using dominance reduction and best-fit decreasing.

Pieces of equal length are interchangeable, so bin packing is planned on a length histogram whose
size depends on the sequence length, not the corpus size. The Martello and Toth (1990) reduction
fixes sets of up to three pieces that provably belong to an optimal packing, and best-fit decreasing
places the rest. Spark then ranks the pieces within each length and joins them to the plan.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.llm.frames import select_keyed_texts, stored
from parcelpace.llm.subwords import ENCODING_CHUNK_BYTES, SubwordEncoder, read_tokenizer
from parcelpace.llm.words import binary_array, iter_chunks, concat_ranges

MAX_BROADCAST_PLACEMENTS = 500_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class Placement(NamedTuple):
    """Consecutive sequences that hold the same number of equal-length pieces at the same offset."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    Each document is tokenized to subword ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. Each piece has ``doc_id``,
    ``piece`` (zero-based), ``start``, ``length``, ``ids`` (little-endian uint32) and ``ids_crc32``.
    Pieces are contiguous within a sequence.

    A null or empty text produces one piece containing only ``end_id``. Every row is packed,
    including duplicates and rows with a null id; equal-length pieces are assigned to their slots in
    arbitrary order. Other columns are ignored, and empty input produces an empty result.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    pieces = stored(
        select_keyed_texts(documents)
        .drop("version")
        .mapInArrow(
            lambda batches: _encode_and_split(
                batches, tokenizer_broadcast.value, capacity, end_id
            ),
            _PIECE_SCHEMA,
        )
        .withColumns(
            {"ids_crc32": F.crc32("ids"), "row": F.monotonically_increasing_id()}
        )
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    placements = plan_packing(counts)
    plan = _build_placement_table(spark, placements)
    if len(placements) <= MAX_BROADCAST_PLACEMENTS:
        plan = F.broadcast(plan)
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_pieces(pieces)
        .join(plan, "length")
        .filter(
            (relative_rank >= 0)
            & (relative_rank < F.col("n_sequences") * F.col("per_sequence"))
        )
        .select(
            *("doc_id", "piece", "start", "length", "ids", "ids_crc32"),
            (F.col("first_sequence") + relative_rank % F.col("n_sequences")).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + F.call_function("div", relative_rank, F.col("n_sequences"))
                * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` concatenated in offset order, ``n_tokens`` and ``doc_ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


def plan_packing(counts: np.ndarray) -> list[Placement]:
    """Plan placements for ``counts[n]`` pieces of length ``n``; capacity is ``len(counts) - 1``."""
    dominating_sets, remaining = reduce_by_dominance(counts)
    placements, n_sequences = [], 0
    for lengths, n_copies in dominating_sets:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            placements.append(
                Placement(length, n_sequences, n_copies, per_sequence, offset)
            )
            offset += length * per_sequence
        n_sequences += n_copies
    return placements + _best_fit_decreasing(remaining, n_sequences)


def reduce_by_dominance(
    counts: np.ndarray,
) -> tuple[list[tuple[list[int], int]], np.ndarray]:
    """Return the dominating sets as ``(lengths, n_copies)`` pairs, and the remaining counts.

    Removing pieces only removes alternatives, so a set stays dominant while enough pieces remain.
    """
    counts, dominating_sets, prev_n_sets = counts.copy(), [], -1
    while prev_n_sets < len(dominating_sets):
        prev_n_sets = len(dominating_sets)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _find_dominating_set(length, counts)):
                n_copies = min(
                    int(counts[n]) // per_set for n, per_set in Counter(lengths).items()
                )
                np.subtract.at(counts, lengths, n_copies)
                dominating_sets.append((lengths, n_copies))
    return dominating_sets, counts


def _find_dominating_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Find a set of up to three pieces that dominates all feasible sets with this piece, if any."""
    free_space = len(counts) - 1 - length
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if largest == free_space or len(candidates) == 1:
        return [length, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    n_fitting = np.searchsorted(candidates, free_space - candidates, "right")
    pair_indices = np.minimum(n_fitting, np.arange(len(candidates))) - 1
    if (candidates + candidates[pair_indices])[pair_indices >= 0].max(
        initial=0
    ) <= largest:
        return [length, largest]
    if pair_indices[-1] >= 0:
        second = int(candidates[pair_indices[-1]])
        larger = candidates[candidates > second]
        if len(larger) < 2 or larger[:2].sum() > free_space:
            return [length, largest, second]
    return None


def _best_fit_decreasing(counts: np.ndarray, first_sequence: int) -> list[Placement]:
    """Apply best-fit decreasing to runs of consecutive sequences with equal remaining capacity."""
    capacity, placements = len(counts) - 1, []
    runs = [(capacity, first_sequence, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, run_start, run_size = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(run_size, n_remaining // per_sequence)
            placements.append(
                Placement(
                    length, run_start, n_used, per_sequence, capacity - free_space
                )
            )
            insort(runs, (free_space - per_sequence * length, run_start, n_used))
            if n_used < run_size:
                insort(runs, (free_space, run_start + n_used, run_size - n_used))
            n_remaining -= n_used * per_sequence
    return placements


def _build_placement_table(
    spark: SparkSession, placements: list[Placement]
) -> DataFrame:
    """Build a DataFrame of placements, each with the within-length rank of its first piece."""
    assigned_counts, rows = Counter(), []
    for placement in placements:
        rows.append((*placement, assigned_counts[placement.length]))
        assigned_counts[placement.length] += (
            placement.n_sequences * placement.per_sequence
        )
    column_names = [*Placement._fields, "first_rank"]
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))


def _rank_pieces(pieces: DataFrame) -> DataFrame:
    """Rank pieces from 0 within each length, salting the window to avoid skew on common lengths."""
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("lane", F.pmod(F.xxhash64("row"), F.lit(n_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    salt_offsets = (
        pieces.groupBy("length", "lane")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row")
    )
    return pieces.join(salt_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def _encode_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer_definition: str,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in iter_chunks(batches, size=ENCODING_CHUNK_BYTES):
        encoder = encoder or SubwordEncoder(tokenizer_definition)
        token_ids, doc_offsets = encoder.encode(chunk["text"], end_id)
        n_pieces = -(-np.diff(doc_offsets) // capacity)
        row_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(
            doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": binary_array(token_ids, piece_offsets),
            }
        )
