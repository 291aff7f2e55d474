"""Compare two tables by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.key_filter import KEY_HASH, KeyFilter, key_hash
from parcelpace.operators.reshaping import union_by_name
from parcelpace.storage.scratch import ScratchSpace


def side_by_side(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's row count (``n_old``, ``n_new``) and maximum row in both tables.

    ``old`` and ``new`` are structs of the non-key columns, null if the key is missing from that
    table. This uses a single aggregation instead of a join, so duplicate keys cause no fan-out and
    hot keys are partially aggregated before the shuffle.
    """
    value_struct = F.struct(*(name for name in new.columns if name not in key))
    combined_df = old.select(*key, value_struct.alias("old")).unionByName(
        new.select(*key, value_struct.alias("new")), allowMissingColumns=True
    )
    return combined_df.groupBy(*key).agg(
        *(F.count(side).alias(f"n_{side}") for side in ("old", "new")),
        *(F.max(side).alias(side) for side in ("old", "new")),
    )


def find_mismatched_keys(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two tables, counting duplicates but ignoring order.

    New row hashes are added and old row hashes subtracted, so each task shuffles one number per
    key. The probability of missing a difference is about one in ``2 ** 64``.
    """
    value_columns = [name for name in new.columns if name not in key]
    # xxhash64 skips nulls, so null flags must be hashed separately.
    digest = F.xxhash64(*value_columns, *map(F.isnull, value_columns)).cast(
        "decimal(20,0)"
    )
    signed_hashes_df = new.select(*key, digest.alias("digest")).union(
        old.select(*key, -digest)
    )
    hash_sums_df = signed_hashes_df.groupBy(*key).agg(F.sum("digest").alias("digest"))
    return hash_sums_df.filter(F.col("digest") != 0).select(*key)


def prune_unchanged_keys(
    old: DataFrame, new: DataFrame, key: Sequence[str], scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Filter out most keys that have a single, identical row in both materialized tables.

    All rows of every other key are retained, so comparing the results finds the same differences.
    Only hashes are shuffled. The probability of missing a difference is about one in ``2 ** 64``.
    """
    columns = new.columns
    digest = F.xxhash64(*columns, *map(F.isnull, columns)).alias("digest")
    hashed_dfs = (
        df.select(key_hash(key), digest, F.lit(is_new).alias("is_new"))
        for df, is_new in ((old, False), (new, True))
    )
    is_unchanged = (
        (F.count("*") == 2) & (F.count_if("is_new") == 1) & (F.bit_xor("digest") == 0)
    )
    key_status_df = (
        union_by_name(hashed_dfs).groupBy(KEY_HASH).agg(is_unchanged.alias("agrees"))
    )
    candidate_filter = KeyFilter(key_status_df.filter(~F.col("agrees")), key, scratch)
    return candidate_filter.suspects(old), candidate_filter.suspects(new)


def rows_differ() -> Column:
    """Return whether ``old`` and ``new`` differ, using null-safe equality."""
    return ~F.col("old").eqNullSafe(F.col("new"))


def differing_columns(columns: Sequence[str]) -> Column:
    """Return the names of the columns that differ between ``old`` and ``new``, in input order."""
    old, new = F.col("old"), F.col("new")
    return F.array_compact(
        F.array(*(F.when(~old[c].eqNullSafe(new[c]), c) for c in columns))
    )
