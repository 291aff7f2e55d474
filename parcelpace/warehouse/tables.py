"""Warehouse tables: three dimensions and the delivery fact table, stored in one folder."""

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace.functions.amounts import total
from parcelpace.operators.reshaping import union_by_name
from parcelpace.plans.star.dimensions import (
    ADDRESS_DIMENSIONS,
    DIMENSIONS,
    SELLER_DIMENSION,
    Dimension,
)
from parcelpace.risk.model import DelayModel
from parcelpace.risk.scoring import mask_undelivered_scores
from parcelpace.schemas import LOAD_SEQ, LONG, PROBABILITY, SCORED_FACT, extend_schema
from parcelpace.session import run_concurrently
from parcelpace.sources.exports import Exports
from parcelpace.storage.keyed import KeyedTable
from parcelpace.storage.table import Table
from parcelpace.warehouse.corrections import LineCorrections
from parcelpace.warehouse.history import ModelHistory
from parcelpace.warehouse.marks import ExportWatermark
from parcelpace.warehouse.monthly import MonthPartitionedTable

# Recursive lookup lets a catalog table pick up any bucket later created under its folder.
_RECURSIVE_LOOKUP_OPTIONS = "OPTIONS (recursiveFileLookup = true)"


class NotAQuery(ValueError):
    """Raised when a statement is not read-only or is not valid SQL."""


class NotLoaded(RuntimeError):
    """Raised when a job needs a dimension that has not been loaded from an export."""


class StarSchemaSnapshot(NamedTuple):
    """A snapshot of the four tables at the time they were opened."""

    dim_customers: DataFrame
    dim_sellers: DataFrame
    dim_reviews: DataFrame
    fact_deliveries: DataFrame


def with_load_seq(raw_df: DataFrame, load_seq: int = 0) -> DataFrame:
    """Tag a full export with the last ``load_seq`` it includes; changes are numbered from 1."""
    return raw_df.withColumn(LOAD_SEQ, F.lit(load_seq).cast(LONG))


def with_null_probability(fact_df: DataFrame) -> DataFrame:
    """Add a null delay probability so fact rows can be stored without a model."""
    return fact_df.withColumn(PROBABILITY, F.lit(None).cast("float"))


def with_delay_probability(model: DelayModel | None, fact_df: DataFrame) -> DataFrame:
    """Add the delay probability stored in the warehouse, or null if there is no model."""
    return (
        with_null_probability(fact_df)
        if model is None
        else mask_undelivered_scores(model.score(fact_df), model)
    )


class DimensionTable:
    """A dimension table that keeps the row with the highest ``load_seq`` for each key."""

    def __init__(self, spark: SparkSession, folder: str, dimension: Dimension):
        self.dimension = dimension
        schema = extend_schema(dimension.schema, load_seq=LONG)
        self.table = KeyedTable(
            spark,
            folder,
            dimension.name,
            schema,
            dimension.key,
            LOAD_SEQ,
            dimension.tie_break,
        )
        self.exported = ExportWatermark(self.table.files)

    def read(self) -> DataFrame:
        """Return the latest row for each key, including its ``load_seq``."""
        return self.table.read()

    def load(self, raw_df: DataFrame, load_seq: int = 0) -> None:
        """Upsert a full export, replacing versions up to ``load_seq`` and keeping later changes."""
        dimension_df = self.dimension.convert(with_load_seq(raw_df, load_seq))
        self.table.merge(dimension_df, replace_equal_versions=True)
        self.exported.advance(load_seq)

    def merge(self, changes: DataFrame) -> None:
        """Upsert sequenced changes in any order, skipping those already included in an export."""
        self.table.merge(self.dimension.convert(self.exported.unseen(changes)))


class Warehouse:
    """The warehouse tables in ``folder``. Constructing an instance reads and writes nothing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.dimensions = {d.name: DimensionTable(spark, folder, d) for d in DIMENSIONS}
        self.fact = MonthPartitionedTable(spark, folder, "fact_deliveries", SCORED_FACT)
        self.corrections = LineCorrections(spark, folder)
        self.models = ModelHistory(spark, folder)

    def create(self) -> None:
        """Create the four tables with their schemas if they do not exist. Idempotent."""
        for warehouse_table in (*self.dimensions.values(), self.fact):
            warehouse_table.table.create()

    def store(
        self,
        exports: Exports,
        load_fact: Callable[[Exports], None],
        dimensions: Collection[str] | None = None,
    ) -> None:
        """Load the named dimensions (all three by default) and the fact table via ``load_fact``.

        ``load_fact`` receives the exports with customers and sellers replaced by the stored
        dimensions, which may contain newer changes.
        """
        self.create()
        load_seq = self.fact.exported.load_seq()
        selected_tables = [
            self.dimensions[name] for name in dimensions or self.dimensions
        ]
        address_tables = [
            d
            for d in selected_tables
            if d.dimension in (a.dimension for a in ADDRESS_DIMENSIONS)
        ]

        def build_load_tasks(tables: list[DimensionTable]) -> list[Callable[[], None]]:
            return [
                partial(d.load, exports[d.dimension.export], load_seq) for d in tables
            ]

        def load_addresses_then_fact() -> None:
            run_concurrently(self.spark, build_load_tasks(address_tables))
            load_fact(
                exports.replacing(
                    {d.dimension.export: d.read() for d in address_tables}
                )
            )

        other_tables = [d for d in selected_tables if d not in address_tables]
        run_concurrently(
            self.spark, [load_addresses_then_fact, *build_load_tasks(other_tables)]
        )

    def require_loaded(self, *dimensions: Dimension) -> None:
        """Raise ``NotLoaded`` unless each dimension was loaded from an export."""
        for name in (dimension.name for dimension in dimensions):
            if not self.dimensions[name].exported.is_set():
                raise NotLoaded(f"{name} of {self.folder} has not been loaded")

    def with_corrected_lines(self, fact_df: DataFrame) -> DataFrame:
        """Apply the line corrections not yet included in an export to unscored fact rows."""
        if self.corrections.is_unused():
            return fact_df
        return self.corrections.applied_to(
            fact_df, self.dimensions[SELLER_DIMENSION.name].read()
        )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> StarSchemaSnapshot:
        """Read all four tables, filtering the fact table to purchases in ``[start, end)``.

        Files are listed eagerly, so later reads see the same snapshot.
        """
        dimensions = {
            name: d.read().drop(LOAD_SEQ) for name, d in self.dimensions.items()
        }
        return StarSchemaSnapshot(
            **dimensions, fact_deliveries=self.fact.purchased_between(start, end)
        )

    def declare(self) -> None:
        """Register each table as a temporary view of the same name."""
        self.create()
        for name, df in self.read()._asdict().items():
            df.createOrReplaceTempView(name)

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a query against the current tables, binding ``parameters`` to ``:name`` markers.

        The statement is wrapped in a subquery, so anything but a query is rejected before it runs.
        """
        self.declare()
        try:
            return self.spark.sql(
                f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)", parameters
            )
        except ParseException as error:
            raise NotAQuery(
                f"only queries may run on the warehouse: {error}"
            ) from error

    def register(self, database: str) -> None:
        """Register the tables in the catalog for BI tools. Rerun to add new month partitions."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for dimension in self.dimensions.values():
            self._register(
                database,
                dimension.table.files,
                dimension.table.schema,
                _RECURSIVE_LOOKUP_OPTIONS,
            )
        fact = self.fact.table
        name = self._register(
            database, fact, fact.schema, f"PARTITIONED BY ({fact.partition_by})"
        )
        self.spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})

    def _register(
        self, database: str, table: Table, schema: StructType, layout_clause: str
    ) -> str:
        table.recover()
        name = f"{database}.{table.name}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) "
            f"USING parquet {layout_clause} LOCATION :path",
            {"name": name, "path": table.path.absolute()},
        )
        self.spark.catalog.refreshTable(name)
        return name

    def summary(self) -> DataFrame:
        """Return each table's row count, plus the fact table's delayed count and total freight."""
        snapshot = self.read()
        fact_totals_df = snapshot.fact_deliveries.agg(
            F.lit("fact_deliveries").alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("is_delayed") == 1).alias("n_delayed"),
            F.coalesce(total("freight_value"), F.lit(0.0)).alias("freight_total"),
        )
        dimension_counts_df = union_by_name(
            getattr(snapshot, name).agg(
                F.lit(name).alias("table_name"), F.count("*").alias("n_rows")
            )
            for name in self.dimensions
        )
        return dimension_counts_df.unionByName(fact_totals_df, allowMissingColumns=True)
