"""Bloom filter for pruning rows before a shuffle.

A set of keys is encoded as a Bloom filter of bounded size and broadcast. The filter only selects
candidates for exact matching, so an oversized key set affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.storage.scratch import ScratchSpace

KEY_HASH = "key_hash"

# This many 64-bit words give a false positive rate of about 1 in 16 at five million keys.
_WORDS = 1 << 19
_BITS_PER_KEY = 3


def key_hash(key: Sequence[str]) -> Column:
    """Return the 64-bit hash of the key columns used by the filter."""
    return F.xxhash64(*key).alias(KEY_HASH)


def _word(hash_col: Column) -> Column:
    return F.pmod(hash_col, F.lit(_WORDS))


def _bit_mask(hash_col: Column) -> Column:
    positions = (
        F.shiftright(hash_col, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return reduce(Column.bitwiseOR, bits)


class KeyFilter:
    """Bloom filter built from a ``key_hash`` column, materialized if ``scratch`` is given.

    ``suspects`` and ``cleared`` each scan their input, so it should be cheap to read twice.
    """

    def __init__(
        self, hashes: DataFrame, key: Sequence[str], scratch: ScratchSpace | None = None
    ):
        build_hash = F.col(KEY_HASH)
        probe_hash = F.xxhash64(*key)
        bits = F.bit_or(_bit_mask(build_hash)).alias("_bits")
        words = hashes.groupBy(_word(build_hash).alias("_word")).agg(bits)
        self._words = F.broadcast(scratch.materialize(words) if scratch else words)
        all_bits_set = _bit_mask(probe_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
        self._is_hit = (_word(probe_hash) == F.col("_word")) & all_bits_set

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> KeyFilter:
        """Build a filter from the keys in ``rows``."""
        return cls(rows.select(key_hash(key)), key)

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows plus any false positives.

        Rows that share a key are either all returned or all excluded.
        """
        return rows.join(self._words, self._is_hit, "left_semi")

    def cleared(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the complement of ``suspects``."""
        return rows.join(self._words, self._is_hit, "left_anti")
