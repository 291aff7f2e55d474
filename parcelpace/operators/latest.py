"""Deduplication that keeps one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.populations import all_not_null
from parcelpace.operators.key_filter import KeyFilter, key_hash
from parcelpace.storage.scratch import ScratchSpace


def _ordering_struct(
    order_by: Sequence[Column | str], columns: Sequence[str]
) -> Column:
    """Build a struct that sorts by ``order_by`` and then by the remaining ``columns``.

    Nulls sort first and strings sort by code point, so only identical rows tie.
    """
    order_names = [expr for expr in order_by if isinstance(expr, str)]
    order_fields = [
        expr if isinstance(expr, str) else expr.alias(f"_rank{i}")
        for i, expr in enumerate(order_by)
    ]
    return F.struct(
        *order_fields, *(name for name in columns if name not in order_names)
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep the greatest row per non-null key by ``order_by``, breaking ties in column order.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in key]
    deduplicated_df = (
        df.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(F.max(_ordering_struct(order_by, value_cols)).alias("_winner"))
    )
    return deduplicated_df.select(
        *(
            name if name in key else F.col("_winner")[name].alias(name)
            for name in df.columns
        )
    )


def deduplicate_mostly_unique(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Deduplicate like ``deduplicate_by_key``, for materialized tables with few duplicate keys.

    Only key hashes are shuffled to detect duplicate keys, whose deduplicated rows are materialized.
    All other rows are read from the source each time the result is evaluated.
    """
    df = df.filter(all_not_null(*key))
    duplicate_filter = KeyFilter(
        df.groupBy(key_hash(key)).count().filter("count > 1"), key, scratch
    )
    deduplicated_df = scratch.materialize(
        deduplicate_by_key(duplicate_filter.suspects(df), key, order_by)
    )
    return duplicate_filter.cleared(df).unionByName(deduplicated_df)
