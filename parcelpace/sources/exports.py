"""Access to the seven raw exports through one object that every job takes as input."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelpace import schemas
from parcelpace.schemas import EXPORTS, Export, require_columns
from parcelpace.session import run_concurrently
from parcelpace.sources.csv_files import read_csv
from parcelpace.storage.paths import SharedPath

# Tables in a source folder that hold the incremental loads of an export.
CHANGE_TABLES = {
    schemas.ORDERS: "order_updates",
    schemas.CUSTOMERS: "customer_updates",
    schemas.SELLERS: "seller_updates",
}


class MissingExport(FileNotFoundError):
    """Raised when an export is missing from the source folder."""


def _export(export: Export) -> property:
    return property(lambda self: self[export], doc=f"The rows of {export.table}.")


class Exports:
    """Typed raw tables, loaded lazily so that a job reads only the ones it needs."""

    orders = _export(schemas.ORDERS)
    items = _export(schemas.ITEMS)
    products = _export(schemas.PRODUCTS)
    translations = _export(schemas.TRANSLATIONS)
    customers = _export(schemas.CUSTOMERS)
    sellers = _export(schemas.SELLERS)
    reviews = _export(schemas.REVIEWS)

    def __init__(self, read: Callable[[Export], DataFrame]):
        self._read = read
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        check_columns: bool = False,
        single_line: bool = False,
    ) -> Exports:
        """Open the exports in a folder, preferring ``<table>.parquet`` and falling back to CSV.

        Either format may be a single file or a folder. CSV headers are always validated. A column
        missing from a Parquet table reads as null, unless ``check_columns`` makes it an error.
        Set ``single_line`` to skip the quote scan when no CSV field contains a line break.
        """

        def read_export(export: Export) -> DataFrame:
            parquet_path = table_path(spark, folder, export.table)
            if parquet_path.exists():
                if check_columns:
                    columns = [
                        *spark.read.parquet(str(parquet_path)).columns,
                        *export.optional,
                    ]
                    require_columns(str(parquet_path), columns, export.schema.names)
                return spark.read.schema(export.schema).parquet(str(parquet_path))
            csv_path = SharedPath(spark, folder) / export.file_name
            if csv_path.exists():
                path = str(csv_path)
                optional_columns = export.optional
                return read_csv(
                    spark,
                    path,
                    export.schema,
                    optional_columns,
                    multi_line=not single_line,
                )
            raise MissingExport(
                f"{folder} has neither {parquet_path.name} nor {csv_path.name}"
            )

        return cls(read_export)

    def __getitem__(self, export: Export) -> DataFrame:
        if export.table not in self._opened:
            self._opened[export.table] = self._read(export)
        return self._opened[export.table]

    def replacing(self, overrides: Mapping[Export, DataFrame]) -> Exports:
        """Return a new ``Exports`` with the given tables overridden."""
        return Exports(
            lambda export: overrides[export] if export in overrides else self[export]
        )

    def require_all(self) -> None:
        """Open all seven exports eagerly, so a missing one fails the job before any write."""
        loaders = (partial(self.__getitem__, export) for export in EXPORTS)
        run_concurrently(self.orders.sparkSession, loaders)


def table_path(spark: SparkSession, folder: str, table: str) -> SharedPath:
    """Return the path of a Parquet table in a source folder."""
    return SharedPath(spark, folder) / f"{table}.parquet"


def read_changes(spark: SparkSession, folder: str, export: Export) -> DataFrame:
    """Read an export's incremental loads as full rows, each with its ``load_seq``."""
    path = table_path(spark, folder, CHANGE_TABLES[export])
    return spark.read.schema(export.change_schema).parquet(str(path))


def read_all_changes(spark: SparkSession, folder: str) -> dict[Export, DataFrame]:
    """Read the incremental loads of every export that has a change table in the folder."""
    return {
        export: read_changes(spark, folder, export)
        for export, table in CHANGE_TABLES.items()
        if table_path(spark, folder, table).exists()
    }
