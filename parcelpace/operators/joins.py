"""Joins that stay parallel when the join key is skewed.

Only key filters, whose size is bounded, are always broadcast. Spark broadcasts a table only if its
size, from file statistics or measured at run time, is below the session's threshold. Otherwise both
sides are shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.populations import all_not_null
from parcelpace.operators.key_filter import KeyFilter

# Maximum number of values that ``pushdown_semi_join`` collects to the driver for an IN filter.
MAX_PUSHDOWN_VALUES = 1000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on string keys in a way that lets AQE split skewed partitions.

    Spark skips skew optimization in two cases, both common here. First, a right side that was just
    grouped by the join key has no shuffle of its own to split; appending an empty string to the
    key forces one. Second, a downstream step may rely on the join's output partitioning;
    ``session.SESSION_SETTINGS`` forces the optimization in that case.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right = right.filter(all_not_null(*keys)).withColumn(
        keys[0], F.concat(keys[0], F.lit(""))
    )
    return left.join(right, keys, how)


def look_up(
    rows: DataFrame, table: DataFrame, key: str | list[str], *columns: str
) -> DataFrame:
    """Left join ``columns`` from the lookup ``table``, with nulls for unmatched keys.

    Duplicate keys in ``table`` resolve to each column's maximum, so the join never fans out.
    """
    lookup_df = table.groupBy(key).agg(
        *(F.max(column).alias(column) for column in columns)
    )
    return skew_join(rows, lookup_df, key, "left")


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return skew_join(rows, other.select(*key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return skew_join(rows, other.select(*key).distinct(), key, "left_anti")


def prefiltered_semi_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run ``semi_join`` with a Bloom filter so that most unmatched rows skip the shuffle.

    Intended for materialized tables.
    """
    return semi_join(KeyFilter.of(other, key).suspects(rows), other, key)


def prefiltered_anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run ``anti_join`` with a Bloom filter so that most unmatched rows skip the shuffle.

    Intended for materialized tables.
    """
    key_filter = KeyFilter.of(other, key)
    return key_filter.cleared(rows).unionByName(
        anti_join(key_filter.suspects(rows), other, key)
    )


def pushdown_semi_join(rows: DataFrame, other: DataFrame, key_col: str) -> DataFrame:
    """Return the same rows as ``semi_join``, using predicate pushdown when ``other`` is small.

    A small set of values becomes an IN filter, which lets Parquet skip row groups using statistics
    and Bloom filters. A large set would hit every row group anyway, so it falls back to a join.
    """
    values = [value for (value,) in other.select(key_col).take(MAX_PUSHDOWN_VALUES + 1)]
    if len(values) > MAX_PUSHDOWN_VALUES:
        return prefiltered_semi_join(rows, other, [key_col])
    return rows.filter(F.col(key_col).isin(sorted(set(values) - {None})))
