"""A small aggregate table that applies each batch's delta exactly once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from parcelpace.operators.reshaping import empty_dataframe
from parcelpace.schemas import LONG, schema_of
from parcelpace.storage.table import Table

SEED_BATCH = -1


class RunningTotals:
    """Running sums and derived columns per group. A group is dropped when its first sum is 0.

    Rows record the last applied batch ID so that replays are skipped. A job must therefore add a
    batch's delta before updating the state that the delta was computed from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        group_cols: Mapping[str, DataType],
        sums: Sequence[str],
        derived_cols: Mapping[str, Column],
    ):
        self._group = list(group_cols)
        self._sums = list(sums)
        self._derived = dict(derived_cols)
        empty_df = empty_dataframe(
            spark, schema_of({**group_cols, **dict.fromkeys(sums, LONG)})
        )
        column_types = {
            field.name: field.dataType
            for field in self._stamped(empty_df, SEED_BATCH).schema
        }
        self._table = Table(spark, folder, name, schema_of(column_types))

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._table.create()

    def read(self) -> DataFrame:
        """Return the current totals and derived columns."""
        return self._table.read().drop("batch_id")

    def add(self, delta_df: DataFrame, batch_id: int) -> None:
        """Add ``delta_df`` to the per-group sums, unless this batch has already been applied."""
        self._table.recover()
        existing_df = self._table.read()
        if not existing_df.filter(F.col("batch_id") >= batch_id).isEmpty():
            return
        columns = [*self._group, *self._sums]
        totals = (
            existing_df.select(*columns)
            .unionByName(delta_df.select(*columns))
            .groupBy(*self._group)
            .agg(*(F.sum(name).alias(name) for name in self._sums))
            .filter(F.col(self._sums[0]) > 0)
        )
        self._table.rewrite(self._stamped(totals, batch_id))

    def _stamped(self, totals: DataFrame, batch_id: int) -> DataFrame:
        return totals.withColumns(
            {**self._derived, "batch_id": F.lit(batch_id).cast(LONG)}
        )
