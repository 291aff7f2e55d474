"""Batch subword tokenization that caches the token ids of each distinct word."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from parcelpace.llm.words import CHUNK_BYTES, Words, lengths_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ENCODING_CHUNK_BYTES = 4 * CHUNK_BYTES

_WORDS_PER_CALL = 200
_MAX_REMEMBERED_WORDS = 1_000_000
# After an ASCII letter or digit, these punctuation marks always start a new token.
_IS_PUNCTUATION = bytes(code in b'!"#$%&()*,.:;?' for code in range(256))
_IS_ALPHANUMERIC = bytes(code < 128 and chr(code).isalnum() for code in range(256))


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON definition of a tokenizer that uses an end-of-word suffix and drops whitespace.

    Defaults to ``word_bpe_49k.json`` in the directory given by ``TOKENIZER_DIR``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    if not getattr(Tokenizer.from_str(definition).model, "end_of_word_suffix", None):
        raise ValueError(f"{file} does not encode word by word")
    return definition


def vocabulary_size(definition: str) -> int:
    """Return the tokenizer's vocabulary size."""
    return Tokenizer.from_str(definition).get_vocab_size()


class SubwordEncoder:
    """Caching encoder equivalent to tokenizing whole texts without adding special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(len(vocabulary), bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``end_id`` after each text, and the per-text offsets."""
        words = Words(texts)
        punct_positions = np.flatnonzero(
            np.frombuffer(words.data.translate(_IS_PUNCTUATION), bool)
        )
        is_alnum = np.frombuffer(_IS_ALPHANUMERIC, bool)
        words.cut_before(
            punct_positions[
                is_alnum[np.frombuffer(words.data, np.uint8)[punct_positions - 1]]
            ]
        )
        encoded = pc.dictionary_encode(words.strings())
        cache_indices = self._entries(encoded.dictionary)[encoded.indices.to_numpy()]
        lengths = np.diff(self._offsets)[cache_indices]
        offsets = lengths_to_offsets(lengths)[words.offsets]
        ids = self._ids[concat_ranges(self._offsets[cache_indices], lengths)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > _MAX_REMEMBERED_WORDS:
            self._forget()
        # The lookup table is rebuilt on every call, so build it from the smaller side.
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(distinct_words), -1, np.int64)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.match_substring_regex(
            distinct_words.take(misses), r"^\pL+$"
        ).to_numpy(False)
        strategies = (misses[is_alpha], self._encode_together), (
            misses[~is_alpha],
            self._encode_each,
        )
        for word_indices, encode in strategies:
            words = distinct_words.take(word_indices)
            ids, lengths = encode(words.to_pylist())
            cache_indices[word_indices] = len(self._words) + np.arange(
                len(word_indices)
            )
            self._words = pa.concat_arrays([self._words, words])
            self._offsets = np.append(
                self._offsets, len(self._ids) + np.cumsum(lengths)
            )
            self._ids = np.append(self._ids, ids)
        return cache_indices

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in bulk, relying on each having exactly one end-of-word token."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._encode_each(
            [" ".join(words[i : i + _WORDS_PER_CALL]) for i in batch_starts]
        )
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for i in range(0, len(texts), _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[i : i + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), lengths


@lru_cache(1)
def worker_encoder(definition: str) -> SubwordEncoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return SubwordEncoder(definition)
