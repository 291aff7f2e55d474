"""Byte-level BPE encoding and decoding, vectorized over padded matrices of pre-tokens.

Each task splits its texts into pieces (pre-tokens) and deduplicates them. Pieces are bucketed by
length into matrices of token ids. In each iteration, every row merges its leftmost lowest-rank
pair and is compacted, and the two new pairs are looked up in a hash table. Fully merged rows are
removed from the matrix. No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.words import (
    binary_array,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    unpack,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the public byte-level vocabularies: contractions, letters,
# digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for row padding and for the rank of a pair that does not form a token.
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.uint64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_GROWTH = 1.5
_WIDE_ROW_THRESHOLD = 64
_CHUNK_SIZE = 2 << 20


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, returning ``_NO_RANK`` for unknown pairs."""
        keys, slots = self._home(left, right)
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
            slots[probing] = self._next(slots[probing])
        return self._ranks[slots]

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        return keys, (keys * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Vocabulary:
    """A byte-level BPE vocabulary in which a token's rank is both its id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not capture groups")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._joinable = np.zeros((256, 256), bool)
        merges = []
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                self._joinable[token[split - 1], token[split]] = True
                if token[:split] in ranks and token[split:] in ranks:
                    merges.append((ranks[token[:split]], ranks[token[split:]], rank))
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def read(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line.

        Defaults to ``byte_bpe_50k.tiktoken`` in the directory given by ``TOKENIZER_DIR``.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = filter(None, map(bytes.split, file.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Null texts produce empty lists."""
        pieces_per_text = [
            pa.array(self._pattern.findall(text or ""), pa.binary())
            for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(
            [pa.array([], pa.binary()), *pieces_per_text]
        ).dictionary_encode()
        ids, offsets = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        lengths = np.diff(offsets)[indices]
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces_per_text), np.int64)
        )
        return list_array(
            ids[concat_ranges(offsets[indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, offsets = _flatten_bytes(tokens.fill_null(b""))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        n_unknown = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(False))[list_offsets]
        )
        is_decodable = id_lists.is_valid().to_numpy(False) & (n_unknown == 0)
        return pc.if_else(is_decodable, binary_array(data, offsets[list_offsets]), None)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and piece offsets. In-vocabulary pieces are never split."""
        data, offsets = _flatten_bytes(pieces)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        ids = self._byte_ids[data]
        is_token = vocab_ids != _NO_RANK
        ids[np.repeat(is_token, np.diff(offsets))] = _NO_RANK
        # Split rows between bytes that are never adjacent in a token, since no merge spans them.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_mergeable = (np.diff(boundaries) > 1) & (ids[boundaries[:-1]] != _NO_RANK)
        starts = boundaries[:-1][is_mergeable]
        lengths = np.diff(boundaries)[is_mergeable]
        buckets = np.ceil(np.log(lengths) / np.log(_BUCKET_GROWTH))
        for bucket in np.unique(buckets):
            in_bucket = buckets == bucket
            positions = concat_ranges(starts[in_bucket], lengths[in_bucket])
            mask = _length_mask(lengths[in_bucket])
            ids[positions] = _apply_merges(
                _pad_to_matrix(ids[positions], mask), self._pairs
            )[mask]
        ids[offsets[:-1][is_token]] = vocab_ids[is_token]
        return ids[ids != _NO_RANK], lengths_to_offsets(ids != _NO_RANK)[offsets]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace an ``ids`` column with the token ids of each row's full ``text``.

    Each match of the split pattern is encoded independently, using the installed ``regex`` module's
    definition of letters and digits. Special tokens are not supported and encode as ordinary text.
    Null or empty texts produce empty lists, and rank ties go to the leftmost pair. Rows are
    independent, so duplicates and null ids need no special handling; empty input gives empty
    output. Texts and pieces can be any length: a task holds a few megabytes or one text at a time.
    """
    encode = _make_chunked_udf(vocabulary.encode, pc.binary_length, "array<int>")
    return documents.withColumn("ids", encode(F.col("text").cast("string")))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace a ``decoded`` column with the bytes decoded from each row's ``ids``.

    The column is binary because a truncated id list may end in the middle of a character. It is
    null if the list is null or contains a null or out-of-vocabulary id.
    """
    decode = _make_chunked_udf(vocabulary.decode, pc.list_value_length, "binary")
    return encoded.withColumn("decoded", decode("ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode each document, returning ``doc_id``, ``ids`` and ``decoded``.

    Values match ``encode_documents`` followed by ``decode_documents``, but both steps run in one
    Python worker, which streams results in chunks of a few megabytes.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=_CHUNK_SIZE):
            ids = vocabulary.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": ids,
                "decoded": vocabulary.decode(ids),
            }
            yield pa.record_batch(columns)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        encode_and_decode, "doc_id long, ids array<int>, decoded binary"
    )


def _make_chunked_udf(
    func: Callable, size_func: Callable, return_type: str
) -> Callable:
    """Build an Arrow UDF that applies ``func`` to size-bounded chunks of rows."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        sizes = size_func(values).fill_null(0).to_numpy().astype(np.int64)
        boundaries = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _CHUNK_SIZE)) + 1
        )
        chunk_ranges = zip([0, *boundaries], [*boundaries, len(values)])
        return pa.concat_arrays(
            [func(values[start:end]) for start, end in chunk_ranges]
        )

    # Mark as nondeterministic so the optimizer does not repeat the call for each downstream use.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the values into one byte array and return it with their offsets."""
    joined = pc.binary_join(list_array(values, np.array([0, len(values)])), b"")
    return unpack(joined, "u1")[0], lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def _length_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of each row's non-padding cells. The last column (-1) is always padding."""
    return np.arange(lengths.max(initial=0) + 1) < lengths[:, None]


def _pad_to_matrix(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    matrix = np.full(mask.shape, _NO_RANK, np.int32)
    matrix[mask] = values
    return matrix


def _apply_merges(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Apply BPE merges to each row until none remain, and return the padded result."""
    result = np.full_like(ids, _NO_RANK)
    original_rows = np.arange(len(ids))
    lengths = (ids != _NO_RANK).sum(axis=1)
    ranks = pairs.ranks(ids.ravel(), np.roll(ids, -1).ravel()).reshape(ids.shape)
    while len(ids):
        columns = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ids)), columns]
        active = min_ranks != _NO_RANK
        result[original_rows[~active], : ids.shape[1]] = ids[~active]
        rows = np.flatnonzero(active)
        columns = columns[active]
        if ids.shape[1] > _WIDE_ROW_THRESHOLD:
            rows, columns = _select_merge_positions(ids, ranks, min_ranks, pairs)
        ids[rows, columns] = min_ranks[rows]

        keep_mask = (ids != _NO_RANK) & active[:, None]
        keep_mask[rows, columns + 1] = False
        n_merges = np.bincount(rows, minlength=len(ids))
        original_rows = original_rows[active]
        lengths = (lengths - n_merges)[active]
        mask = _length_mask(lengths)
        ids = _pad_to_matrix(ids[keep_mask], mask)
        ranks = _pad_to_matrix(ranks[keep_mask], mask)
        columns = columns - (np.arange(len(rows)) - lengths_to_offsets(n_merges)[rows])
        rows = lengths_to_offsets(active)[rows]

        for left in (columns - 1, columns):
            ranks[rows, left] = pairs.ranks(ids[rows, left], ids[rows, left + 1])
    return result


def _select_merge_positions(
    ids: np.ndarray, ranks: np.ndarray, min_ranks: np.ndarray, pairs: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Locate each row's leftmost lowest-rank pair and the repeats of it that would merge next.

    Selection stops after the first merge that creates a lower-rank pair. Batching these merges
    lets a piece of a million identical bytes finish in a few iterations.
    """
    positions = np.flatnonzero((ranks == min_ranks[:, None]) & (ranks != _NO_RANK))
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    positions = positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]
    rows, columns = np.divmod(positions, ids.shape[1])
    merged_ids = min_ranks[rows]
    left_ids = np.where(
        (np.diff(positions, prepend=-3) == 2), merged_ids, ids[rows, columns - 1]
    )
    creates_lower_rank = (
        np.minimum(
            pairs.ranks(left_ids, merged_ids),
            pairs.ranks(merged_ids, ids[rows, columns + 2]),
        )
        < merged_ids
    )
    n_prior_lower_rank = np.cumsum(creates_lower_rank) - creates_lower_rank
    can_merge = n_prior_lower_rank == n_prior_lower_rank[np.searchsorted(rows, rows)]
    return rows[can_merge], columns[can_merge]
