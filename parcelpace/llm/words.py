"""Vectorized word splitting and hashing for the texts of an Arrow batch within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``size`` bytes in ``column`` to bound memory usage."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, zero-padding windows that run past the end."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes * _HASH_MULTIPLIER
        combined[:-step] += hashes[step:]
        hashes, covered = mix64(combined), covered + step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat numeric values into an Arrow binary array with one byte string per row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets packed by ``binary_array``."""
    offsets = (
        lengths_to_offsets(pc.binary_length(column).to_numpy())
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(column.to_pylist()), dtype), offsets


class Words:
    """The words of a batch of texts, stored as byte ranges in a single buffer.

    Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]``. A null text has no words.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = False
    ):
        """Split on the given ASCII ``separators``; ``fold`` lowercases ASCII letters."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if fold else data
        table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(self.data.translate(table), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        self.offsets = np.searchsorted(self.starts, self._text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def cut_before(self, positions: np.ndarray) -> None:
        """Split words before the given byte positions, which must fall inside words."""
        self.starts = np.sort(np.concatenate([self.starts, positions]), kind="stable")
        self.ends = np.sort(np.concatenate([self.ends, positions]), kind="stable")
        self.offsets = np.searchsorted(self.starts, self._text_starts)

    def between(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the words from ``start_index`` to ``end_index``, end exclusive."""
        spans = zip(
            self.starts[start_index:end_index].tolist(),
            self.ends[start_index:end_index].tolist(),
        )
        return [self.data[start:end] for start, end in spans]

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        with_separators = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return with_separators.take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each word, reading eight bytes at a time."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ lane)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return mix64(hashes)
