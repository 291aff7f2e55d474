"""Summary statistics for histograms, density curves and box plots.

Intended for integer measures with a small range, such as calendar days or review scores. The input
is first aggregated to one row per distinct value, and all statistics are computed from that table.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.amounts import sum_counts

WHISKER_IQR_MULTIPLIER = 1.5
NEGLIGIBLE_DENSITY = 1e-12


def value_counts(df: DataFrame, value: Column | str) -> DataFrame:
    """Count the occurrences of each non-null value, returning ``value`` and ``n``."""
    values_df = df.withColumn(
        "value", F.col(value) if isinstance(value, str) else value
    )
    return (
        values_df.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count("*").alias("n"))
    )


def median(counts_df: DataFrame) -> DataFrame:
    """Return one row with ``n`` and the exact, interpolated ``median``, given value counts."""
    median_value = F.percentile("value", 0.5, F.col("n"))
    return counts_df.agg(sum_counts("n").alias("n"), median_value.alias("median"))


def _with_summary(counts_df: DataFrame) -> DataFrame:
    value = F.col("value").cast("decimal(12,0)")
    n = F.col("n")
    size = F.sum(n)
    total = F.sum(value * n)
    sum_sq = F.sum(value * value * n)
    variance = F.try_divide(
        (size * sum_sq - total * total).cast("double"), size * (size - 1.0)
    )
    summary = F.struct(
        size.alias("size"),
        F.min("value").cast("long").alias("least"),
        F.max("value").cast("long").alias("most"),
        F.sqrt(variance).alias("deviation"),
    )
    return counts_df.withColumn("summary", counts_df.agg(summary).scalar()).select(
        "*", "summary.*"
    )


def histogram(counts_df: DataFrame, bins: int) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge. If all values are equal there is a single bin.
    """
    min_value = F.col("least")
    value_range = F.col("most") - F.col("least")
    last_bin = F.when(value_range > 0, bins - 1).otherwise(0)
    scaled_value = (
        (F.col("value") - min_value) * bins / F.greatest(value_range, F.lit(1))
    )
    bin_index = F.least(F.floor(scaled_value), last_bin)
    return (
        _with_summary(counts_df)
        .withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .groupBy(
            "bin",
            (min_value + F.col("bin") * value_range / bins).alias("lo"),
            (min_value + (F.col("bin") + 1) * value_range / bins).alias("hi"),
        )
        .agg(sum_counts(F.when(bin_index == F.col("bin"), F.col("n"))).alias("n"))
    )


def density(counts_df: DataFrame, points: int) -> DataFrame:
    """Estimate the Gaussian kernel density at ``points`` evenly spaced values from min to max.

    The bandwidth follows Scott's rule. Returns no rows if there are fewer than two distinct values.
    """
    min_value = F.col("least")
    value_range = F.col("most") - F.col("least")
    bandwidth = F.col("deviation") * F.pow("size", -0.2)
    distance = (F.col("x") - F.col("value")) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (
        F.col("size") * bandwidth * math.sqrt(2 * math.pi)
    )
    estimate = F.sum(F.col("n") * kernel)
    return (
        _with_summary(counts_df)
        .filter(value_range > 0)
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", min_value + F.col("i") * value_range / (points - 1))
        .groupBy("i", "x")
        .agg(
            F.when(estimate < NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(estimate)
            .alias("density")
        )
    )


def box_stats(counts_df: DataFrame, group: str) -> DataFrame:
    """Compute quartiles, Tukey whiskers and the outlier count per ``group`` from value counts."""
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("n")).over(
        Window.partitionBy(group)
    )
    q1, q2, q3 = (F.col("quartiles")[i] for i in range(3))
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = F.col("value").between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        counts_df.withColumn("quartiles", quartiles)
        .groupBy(group)
        .agg(
            F.sum("n").alias("n"),
            F.max(q1).alias("q1"),
            F.max(q2).alias("median"),
            F.max(q3).alias("q3"),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_lo"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_hi"),
            sum_counts(F.when(~is_inlier, F.col("n"))).alias("n_outliers"),
        )
    )
