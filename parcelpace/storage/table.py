"""Typed Parquet tables that support append, overwrite and crash-safe in-place rewrite.

A table is a plain, optionally partitioned Parquet directory that any engine can read. Data is only
modified through Spark's append and overwrite modes. Assumes a single writer per table.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from parcelpace.operators.reshaping import empty_dataframe
from parcelpace.schemas import SchemaMismatch
from parcelpace.session import run_concurrently
from parcelpace.storage.paths import COMPRESSION, ManagedFolder, SharedPath
from parcelpace.storage.scratch import ScratchSpace

_PENDING_FILE = "_pending.json"
_APPLIED_FILE = "_applied.json"

# Parquet options for a single-column Bloom filter, sized adaptively for each row group.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": True,
    "parquet.bloom.filter.fpp#{}": 0.0001,
    "parquet.bloom.filter.candidates.number#{}": 12,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 8 << 20,
}


class Table:
    """A Parquet table stored at ``folder/name``. Partition values must be integers.

    ``looked_up_by`` names a column to write Bloom filters for, so point lookups can skip row
    groups regardless of sort order. Set ``arrives_grouped`` when the input is already clustered
    by the partition column, to avoid another shuffle on write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        looked_up_by: str | None = None,
        arrives_grouped: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = tuple(sort_by)
        self._looked_up_by = looked_up_by
        self._arrives_grouped = arrives_grouped
        root = SharedPath(spark, folder)
        self.path = root / name
        self.meta = root / "_meta" / name
        self._journal = self.meta / "journal"

    def create(self) -> None:
        """Create the table if it does not exist; otherwise validate its schema."""
        schema_file = self.meta / "schema.json"
        if schema_file.exists():
            self._require_columns(
                StructType.fromJson(json.loads(schema_file.read_text()))
            )
        else:
            self.path.make_folder()
            schema_file.write_once(self.schema.json())

    def read(self) -> DataFrame:
        """Read all rows, treating a pending rewrite as applied. A missing table reads as empty."""
        if not self.is_being_rewritten():
            return (
                self._scan(self.path)
                if self.path.exists()
                else empty_dataframe(self.spark, self.schema)
            )
        staged_df, partitions = self._open_journal()
        if partitions is None:
            return staged_df
        unchanged_df = self._scan(self.path).filter(
            ~F.col(self.partition_by).isin(partitions)
        )
        return unchanged_df.unionByName(staged_df)

    def read_partitions(self, values: Collection[int]) -> DataFrame:
        """Read the given partitions without listing the files in any others."""
        if self.is_being_rewritten():
            return self.read().filter(F.col(self.partition_by).isin(list(values)))
        existing = sorted(self.partitions().intersection(values))
        if not existing:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", str(self.path))
        return reader.parquet(
            *(f"{self.path}/{self.partition_by}={value}" for value in existing)
        )

    def partitions(self) -> set[int]:
        """Return the values of all existing partition directories."""
        folders = self.path.glob(f"{self.partition_by}=*")
        return {int(folder.name.partition("=")[2]) for folder in folders}

    def is_being_rewritten(self) -> bool:
        """Return whether a rewrite has been staged but not fully applied."""
        return (self._journal / _PENDING_FILE).exists()

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Existing files are not modified."""
        df = self._conform(df)
        self.recover()
        self._writer(df).mode("append").parquet(str(self.path))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from it; use ``rewrite`` for that."""
        df = self._conform(df)
        self.recover()
        self._replace(df, None)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        df = self._conform(df)
        self.recover()
        self._replace(df, ())

    def rewrite(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite the given partitions (default: all) with rows derived from the table itself.

        An interrupted overwrite would lose the only copy of the source rows, so the new rows are
        first staged in a write-ahead journal. Readers see them from that point on, and the next
        write completes the overwrite if this one fails. Each table has a single journal, so the
        next rewrite also replaces any files left there by an interrupted run.
        """
        df = self._conform(df)
        if self.is_being_rewritten():
            # Materialize first: the input may read from the journal that is about to be replaced.
            with ScratchSpace(self.spark) as scratch:
                df = scratch.materialize(df)
                self.recover()
                return self.rewrite(df, partitions)
        self.create()
        journal = ManagedFolder.written(self._journal, df)
        partition_values = None if partitions is None else sorted(partitions)
        (journal / _PENDING_FILE).write_once(json.dumps(partition_values))
        self._apply_journal()
        journal.remove()

    def recover(self) -> None:
        """Create the table if it does not exist, and complete any interrupted rewrite."""
        self.create()
        if self.is_being_rewritten():
            self._apply_journal()

    def _scan(self, path: SharedPath) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(str(path))

    def _open_journal(self) -> tuple[DataFrame, list[int] | None]:
        return self._scan(self._journal), json.loads(
            (self._journal / _PENDING_FILE).read_text()
        )

    def _apply_journal(self) -> None:
        self._replace(*self._open_journal())
        (self._journal / _PENDING_FILE).rename(_APPLIED_FILE)

    def _replace(self, df: DataFrame, partitions: Collection[int] | None) -> None:
        """Overwrite so that ``partitions`` (all if ``None``) contain only rows from ``df``."""
        if self.partition_by is None:
            self._writer(df).mode("overwrite").parquet(str(self.path))
            return
        targets = (
            self.partitions()
            if partitions is None
            else self.partitions() & set(partitions)
        )
        old_files = {value: self._last_file(value) for value in sorted(targets)}
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(str(self.path))
        # File names are unique per write, so an unchanged name means the partition got no new rows.
        for value, old_file in old_files.items():
            if self._last_file(value) == old_file:
                self._overwrite_with_nothing(value)

    def _last_file(self, value: int) -> str | None:
        file = self.path.last(f"{self.partition_by}={value}/*.parquet")
        return file and file.name

    def _overwrite_with_nothing(self, value: int) -> None:
        """Truncate a partition explicitly, since dynamic overwrite skips those with no new rows."""
        view = f"parcelpace_{uuid.uuid4().hex}"
        existing_df = self._scan(self.path)
        existing_df.createTempView(view)
        try:
            empty_df = empty_dataframe(
                self.spark, existing_df.drop(self.partition_by).schema
            )
            target = f"{view} PARTITION ({self.partition_by} = {value})"
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=empty_df
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.sort_by:
            # Range-partition on the full sort key to spread large table partitions across tasks.
            sort_cols = [*partition_cols, *self.sort_by]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif partition_cols and not self._arrives_grouped:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        writer = df.write.partitionBy(*partition_cols).option(
            "compression", COMPRESSION
        )
        if self._looked_up_by is None:
            return writer
        return writer.options(
            **{
                k.format(self._looked_up_by): v
                for k, v in _BLOOM_FILTER_OPTIONS.items()
            }
        )

    def _require_columns(self, actual: StructType) -> None:
        def format_fields(schema: StructType) -> list[str]:
            return sorted(field.simpleString() for field in schema)

        if format_fields(actual) != format_fields(self.schema):
            raise SchemaMismatch(
                f"{self.name} has columns {format_fields(self.schema)}, not {format_fields(actual)}"
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Validate and reorder columns, adding the NOT NULL checks that Parquet does not enforce."""
        self._require_columns(df.schema)

        def enforce_nullability(field: StructField) -> Column | str:
            if field.nullable:
                return field.name
            null_error = F.raise_error(
                F.lit(f"{self.name}.{field.name} must not be null")
            )
            return F.coalesce(field.name, null_error).alias(field.name)

        return df.select(*map(enforce_nullability, self.schema))


def write_results(
    spark: SparkSession, folder: str, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each result to ``folder/<name>``, overwriting previous output, and read it back."""

    def write(name: str) -> DataFrame:
        path = str(SharedPath(spark, folder) / name)
        results[name].write.mode("overwrite").parquet(path)
        return spark.read.schema(results[name].schema).parquet(path)

    return dict(
        zip(
            results, run_concurrently(spark, (partial(write, name) for name in results))
        )
    )
