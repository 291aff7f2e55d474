"""Export rows from the executors to an external store in bounded batches."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import chain, islice
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from parcelpace.functions.amounts import sum_counts

DEFAULT_BATCH_SIZE = 10_000

Record = dict[str, Any]


class BatchWriter(Protocol):
    """A connection to an external store."""

    def write(self, records: list[Record]) -> None:
        """Write one batch of records, each keyed by column name."""


def export_in_batches(
    df: DataFrame,
    open_writer: Callable[[int], AbstractContextManager[BatchWriter]],
    batch_size: int = DEFAULT_BATCH_SIZE,
    writers: int | None = None,
) -> int:
    """Write all rows in batches of 1 to ``batch_size`` and return the row count.

    Each non-empty partition calls ``open_writer(partition_id)`` on its executor and exits the
    context on completion or failure. A writer error fails the job. If ``writers`` is set, rows are
    repartitioned evenly into that many partitions, which also limits connections to the store.

    Spark retries a lost task with the same rows and partition ID. To be idempotent, a writer
    should commit on a clean exit and overwrite any earlier commit for the same partition ID.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")

    def export_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(map(_batch_to_records, arrow_batches))
        batch = list(islice(records, batch_size))
        if not batch:
            return
        n_rows = 0
        with open_writer(TaskContext.get().partitionId()) as writer:
            while batch:
                n_rows += len(batch)
                writer.write(batch)
                batch = list(islice(records, batch_size))
        yield pa.record_batch({"n_rows": [n_rows]})

    partitioned_df = df if writers is None else df.repartition(writers)
    return (
        partitioned_df.mapInArrow(export_partition, "n_rows long")
        .agg(sum_counts("n_rows"))
        .first()[0]
    )


def _batch_to_records(batch: pa.RecordBatch) -> Iterator[Record]:
    """Like ``to_pylist``, but twice as fast: string and timestamp columns are converted in bulk."""

    def column_to_list(column: pa.Array) -> list:
        use_numpy = column.type in (pa.string(), pa.timestamp("us"))
        return (
            column.to_numpy(zero_copy_only=False).tolist()
            if use_numpy
            else column.to_pylist()
        )

    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*map(column_to_list, batch.columns)))


class ParquetBatchWriter:
    """A writer that produces one Parquet file per partition, with one row group per batch.

    Data goes to a temporary file that is renamed on success, so a retried task leaves only one
    copy. Each export needs a new folder.
    """

    def __init__(self, folder_uri: str, schema: pa.Schema, partition_id: int):
        self._fs, folder = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
        self._schema = schema
        self._draft = f"{folder}/.draft-{uuid.uuid4().hex}"
        self._final = f"{folder}/part-{partition_id:06d}.parquet"
        self._file = pq.ParquetWriter(self._draft, schema, filesystem=self._fs)

    def __enter__(self) -> "ParquetBatchWriter":
        return self

    def write(self, records: list[Record]) -> None:
        """Append one batch to the file."""
        self._file.write_table(pa.Table.from_pylist(records, self._schema))

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self._file.close()
        if exc_type is None:
            self._fs.move(self._draft, self._final)
        else:
            self._fs.delete_file(self._draft)
