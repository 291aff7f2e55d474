"""Exact quantiles for columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.ranking import with_running_totals
from parcelpace.storage.scratch import ScratchSpace


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float]:
    """Return each column's quantile, interpolated linearly at position ``probability * (n - 1)``.

    Nulls are ignored, and columns without values are omitted. Spark's ``percentile`` collects all
    distinct values in one task; this counts them in parallel and uses running totals to find the
    values on either side of the position.
    """
    value_counts = (
        df.select(*(F.col(name).cast("double") for name in columns))
        .unpivot([], list(columns), "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.count("*").alias("n"))
    )
    position = probability * (F.col("n_total") - 1)
    lower, upper = (
        F.max(F.when(F.col("n_before") <= rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    quantile = lower + (upper - lower) * F.max(position - F.floor(position))
    with ScratchSpace(df.sparkSession) as scratch:
        cumulative_counts = with_running_totals(
            value_counts, ["value"], ["n"], ["measure"], scratch
        )
        return dict(cumulative_counts.groupBy("measure").agg(quantile).collect())
