"""Streaming jobs that upsert changes into the warehouse's fact and dimension tables."""

from pyspark.sql import DataFrame

from parcelpace.plans.star.dimensions import Dimension
from parcelpace.risk.model import DelayModel
from parcelpace.sources.exports import Exports
from parcelpace.streaming.job import StreamJob
from parcelpace.warehouse.refresh import OrderRefresh
from parcelpace.warehouse.tables import Warehouse


class FactRefresh(StreamJob):
    """Upserts new and corrected orders into the fact table, rewriting only the affected months."""

    name = "fact_refresh"

    def __init__(
        self, exports: Exports, warehouse: Warehouse, model: DelayModel | None = None
    ):
        super().__init__(warehouse.spark, warehouse.folder)
        self._fact = warehouse.fact
        self._refresh = OrderRefresh.of_fact(exports, warehouse, model)

    def seed(self) -> None:
        self._refresh.seed()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._refresh.merge(batch_df)

    def result(self) -> DataFrame:
        return self._fact.read()


class DimensionRefresh(StreamJob):
    """Upserts late-arriving changes into a dimension, rewriting only the affected buckets."""

    def __init__(self, exports: Exports, warehouse: Warehouse, dimension: Dimension):
        super().__init__(warehouse.spark, warehouse.folder)
        self.name = f"{dimension.name}_refresh"
        self.arriving_schema = dimension.export.change_schema
        self._exports = exports
        self._table = warehouse.dimensions[dimension.name]

    def seed(self) -> None:
        self._table.load(self._exports[self._table.dimension.export])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df)

    def result(self) -> DataFrame:
        return self._table.read()
