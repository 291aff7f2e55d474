"""Longest common subsequence (LCS) of two word lists, using bit-parallel dynamic programming."""

from collections.abc import Hashable, Iterable, Sequence


class Pattern:
    """A word list with precomputed position bitmasks for repeated LCS comparisons."""

    def __init__(self, words: Sequence[Hashable]):
        self.length = len(words)
        self._places: dict[Hashable, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def common_length(self, words: Iterable[Hashable]) -> int:
        """Return the length of the longest common subsequence of the pattern and ``words``."""
        unmatched = full_mask = (1 << self.length) - 1
        for word_mask in filter(None, map(self._places.get, words)):
            matches = unmatched & word_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self.length - unmatched.bit_count()
