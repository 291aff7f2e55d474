"""Deliveries partitioned by purchase month and sorted for data skipping on time and state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace.functions import timeline
from parcelpace.functions.amounts import total
from parcelpace.functions.populations import is_valid_order
from parcelpace.operators.joins import pushdown_semi_join, prefiltered_anti_join
from parcelpace.schemas import INT, MONTH, PURCHASED, extend_schema
from parcelpace.storage.table import Table
from parcelpace.warehouse.marks import ExportWatermark

SORT_ORDER = ("customer_state", "seller_state", PURCHASED, "order_id", "seller_id")


class MonthPartitionedTable:
    """A table of deliveries that is always written in whole month partitions.

    Input rows have the columns of ``schema``; reads also return the ``purchase_month`` partition
    column. Bloom filters on ``order_id`` let lookups of a few orders skip unrelated months.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: StructType):
        table_schema = extend_schema(schema, purchase_month=INT)
        self.table = Table(
            spark,
            folder,
            name,
            table_schema,
            MONTH,
            SORT_ORDER,
            looked_up_by="order_id",
        )
        self.exported = ExportWatermark(self.table)
        self._loaded = self.table.meta / "loaded"

    def is_loaded(self) -> bool:
        """Return True if the table has ever been loaded."""
        return self._loaded.exists()

    def mark_loaded(self) -> None:
        """Mark the table as loaded so that no job seeds it again."""
        if not self.is_loaded():
            self._loaded.write_once()

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self.table.read()

    def in_months(self, months: list[int]) -> DataFrame:
        """Read the given month partitions."""
        return self.table.read_partitions(months)

    def rows_of(self, orders: DataFrame) -> DataFrame:
        """Return the rows whose ``order_id`` is in ``orders``."""
        return pushdown_semi_join(self.read(), orders, "order_id")

    def purchased_between(
        self, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Return the rows purchased in ``[start, end)``, pruning partitions outside the range."""
        df = self.read()
        month = F.col(MONTH)
        purchased_at = F.col(PURCHASED)
        if start is not None:
            start_ts = timeline.at(start)
            df = df.filter(
                (month >= timeline.to_month_key(start_ts)) & (purchased_at >= start_ts)
            )
        if end is not None:
            end_ts = timeline.at(end)
            df = df.filter(
                (month <= timeline.to_month_key(end_ts)) & (purchased_at < end_ts)
            )
        return df

    def write_months(self, df: DataFrame) -> None:
        """Overwrite only the month partitions present in ``df``."""
        self.table.overwrite_partitions(_with_purchase_month(df))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions that are absent from ``df``."""
        self.table.overwrite(_with_purchase_month(df))
        self.mark_loaded()

    def rewrite_months(self, months: list[int], df: DataFrame) -> None:
        """Replace the given month partitions with ``df``, which may read from this table."""
        if months:
            self.table.rewrite(_with_purchase_month(df), months)

    def replace_orders(
        self,
        orders: DataFrame,
        replacements: DataFrame,
        months: list[int] | None = None,
    ) -> list[int]:
        """Replace the rows of ``orders`` with ``replacements``, and return the months rewritten.

        These are the old and new month partitions of each order, which are looked up unless
        ``months`` is given. Partitions that become empty are dropped.
        """
        self.table.recover()
        if months is None:
            target_months = _with_purchase_month(
                orders.filter(is_valid_order())
            ).select(MONTH)
            months = get_purchase_months(
                self.rows_of(orders).select(MONTH).union(target_months)
            )
        unchanged = prefiltered_anti_join(
            self.in_months(months), orders, ["order_id"]
        ).drop(MONTH)
        self.rewrite_months(months, unchanged.unionByName(replacements))
        return months


def get_purchase_months(df: DataFrame) -> list[int]:
    """Return the distinct purchase months in ``df`` in ascending order."""
    return sorted(month for (month,) in df.select(MONTH).distinct().collect())


def _with_purchase_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, timeline.purchase_month())


def summarize_by_month(deliveries: DataFrame) -> DataFrame:
    """Aggregate row, order and delay counts, total freight and purchase time range by month."""
    return deliveries.groupBy(MONTH).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_if(F.col("is_delayed") == 1).alias("n_delayed"),
        total("freight_value").alias("freight_total"),
        F.min(PURCHASED).alias("first_purchase"),
        F.max(PURCHASED).alias("last_purchase"),
    )
