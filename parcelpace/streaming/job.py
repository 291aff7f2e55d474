"""Shared streaming infrastructure: file sources, one-time seeding and checkpoint recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelpace.functions.parsing import parse_columns
from parcelpace.schemas import ORDERS, TEXT, BINARY_FILE_SCHEMA, schema_of
from parcelpace.sources.csv_files import DIALECT, read_csv_files
from parcelpace.storage.paths import SharedPath, run_once
from parcelpace.storage.scratch import ScratchSpace

# By default Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Stream Parquet rows, CSV rows or whole zip files from a folder or a single file.

    Each CSV file is read by one task unless ``single_line`` is set, which requires that no field
    contains a line break. The ``paths`` format returns only the ``path`` of each file.
    """
    location = SharedPath(spark, path)
    if location.exists() and location.is_file():
        path = str(location.parent / f"{{{location.name}}}")
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "parquet":
        return reader.schema(schema).parquet(path)
    if file_format == "zip":
        return (
            reader.format("binaryFile")
            .schema(schema)
            .load(path, pathGlobFilter="*.zip")
        )
    if file_format == "paths":
        return (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(path)
            .select("path")
        )
    if file_format == "csv":
        reader = reader.options(
            **DIALECT, multiLine=not single_line, enforceSchema=False
        )
        raw_df = reader.schema(schema_of(dict.fromkeys(schema.names, TEXT))).csv(path)
        return parse_columns(raw_df, schema)
    raise ValueError(f"unknown file format {file_format!r}")


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``.

    On restart, Spark replays the uncommitted batch with the same batch ID. ``apply`` must therefore
    be idempotent, regardless of where the previous attempt failed.

    For CSV input, the stream carries only file paths. Each batch then splits its files into byte
    ranges, so large files are parsed in parallel even if they contain multiline fields.
    """

    name: str
    arriving_schema: StructType = ORDERS.change_schema
    # A materialized batch is computed once, has size statistics, and is planned like any table.
    stores_batches = True
    # Set for jobs that transform rows in the streaming query and so cannot use a stream of paths.
    needs_rows_in_stream = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def seed(self) -> None:
        """Create the tables and load the initial data before the stream first starts."""

    def arrivals(self, path: str, **read_options: object) -> DataFrame:
        """Return the input stream for ``apply``; by default, the rows of the incoming files."""
        return read_file_stream(self.spark, path, self.arriving_schema, **read_options)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch from ``arrivals`` to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, path: str, every: str | None = None, **read_options: object
    ) -> StreamingQuery:
        """Start streaming from ``path`` with the trigger interval ``every``, e.g. ``"1 hour"``.

        Without an interval, process all available files and stop. ``read_options`` are passed to
        ``read_file_stream``.
        """
        state_dir = SharedPath(self.spark, self.folder) / "_streams" / self.name
        run_once(state_dir / "seeded", self.seed)
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        process_batch = self._apply_stored if self.stores_batches else self.apply
        is_unsplittable = read_options.get(
            "file_format"
        ) == "csv" and not read_options.get("single_line")
        if is_unsplittable and not self.needs_rows_in_stream:
            read_options = read_options | {"file_format": "paths"}
            process_batch = self._apply_csv_files
        return (
            self.arrivals(path, **read_options)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", str(state_dir / "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, path: str, **read_options: object) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start(path, **read_options).awaitTermination()
        return self.result()

    def _apply_csv_files(self, paths_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: Spark's file source already holds the batch's paths on the driver.
        files = [path for (path,) in paths_df.collect()]
        self._apply_stored(
            read_csv_files(self.spark, files, self.arriving_schema), batch_id
        )

    def _apply_stored(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(self.spark) as scratch:
            self.apply(scratch.materialize(batch_df), batch_id)
