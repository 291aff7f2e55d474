"""Top-k reports and running totals over tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelpace.storage.scratch import ScratchSpace


def top_k(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest ``metric``, breaking ties by ascending ``key``.

    ``position`` is the 1-based rank. Each task keeps only its local top ``k``, and the window runs
    over only the final ``k`` rows.
    """
    order_by = [F.desc(metric), F.asc(key)]
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    value_cols = [name for name in df.columns if name != key]
    return df.orderBy(*order_by).limit(k).select(key, position, *value_cols)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add ``<col>_before`` (the sum over preceding rows) and ``<col>_total`` per value column.

    ``order_by`` must be unique within each group. A plain window would sort a whole group in one
    task. Instead, the rows are range partitioned; each partition is summed independently and offset
    by the totals of the preceding partitions. The partitions are materialized because their bounds
    are sampled and must be the same for both steps; they share the lifetime of ``scratch``, if given.
    """
    partitioned_df = (scratch or ScratchSpace(df.sparkSession)).materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_range")
    offsets = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(c).alias(c) for c in value_cols))
        .select(
            *group_cols,
            "_range",
            *(
                _exclusive_running_sum(c, offset_window).alias(f"_{c}_offset")
                for c in value_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in value_cols),
        )
    )
    partition_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    return (
        partitioned_df.join(offsets, [*group_cols, "_range"])
        .withColumns(
            {
                f"{c}_before": F.col(f"_{c}_offset")
                + _exclusive_running_sum(c, partition_window)
                for c in value_cols
            }
        )
        .drop("_range", *(f"_{c}_offset" for c in value_cols))
    )


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(cumulative_window) - F.col(value_col)
