"""Helpers for creating and reshaping report DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RUN_LENGTH = 1_000_000


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def single_row_dataframe(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns."""
    return spark.range(1, numPartitions=1).select(
        *(c.alias(name) for name, c in columns.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts over the cluster in chunks."""
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_RUN_LENGTH))),
    )
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(_RUN_LENGTH))
    # Unexploded chunks are tiny, so AQE would coalesce them without an explicit partition count.
    return (
        chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )


def aggregate_to_labelled_rows(
    df: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute labelled sets of aggregates in one pass over ``df``, returning one row per label."""
    structs = (
        F.struct(
            F.lit(label).alias(label_col),
            *(expr.alias(column) for column, expr in aggs.items()),
        )
        for label, aggs in aggs_by_label.items()
    )
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))
