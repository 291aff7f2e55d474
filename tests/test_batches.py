"""Tests for exporting rows in batches through a caller-supplied writer."""

import json
import uuid
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelpace.storage.batches import ParquetBatchWriter, export_in_batches


def make_recording_writer(folder):
    """Return a writer factory that records each batch's IDs, in one file per opened writer."""

    @contextmanager
    def open_writer(partition):
        batches = []
        yield SimpleNamespace(
            write=lambda records: batches.append([r["id"] for r in records])
        )
        (folder / f"{partition}-{uuid.uuid4().hex}").write_text(json.dumps(batches))

    return open_writer


def test_batches_respect_size_limit_and_contain_each_row_once(spark, tmp_path):
    df = spark.range(100, numPartitions=4).filter("id >= 50")
    assert export_in_batches(df, make_recording_writer(tmp_path), batch_size=10) == 50
    batches_per_writer = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert [list(map(len, batches)) for batches in batches_per_writer] == [
        [10, 10, 5]
    ] * 2
    written_ids = [
        row_id
        for batches in batches_per_writer
        for batch in batches
        for row_id in batch
    ]
    assert sorted(written_ids) == list(range(50, 100))


def test_empty_input_does_not_open_writer(spark, tmp_path):
    assert (
        export_in_batches(spark.range(0), make_recording_writer(tmp_path), writers=3)
        == 0
    )
    assert list(tmp_path.iterdir()) == []


def test_writer_error_fails_job(spark):
    def open_writer(partition):
        raise ConnectionError("the store is down")

    with pytest.raises(Exception, match="the store is down"):
        export_in_batches(spark.range(5, numPartitions=1), open_writer)


def test_parquet_writer_is_idempotent_across_task_retries(tmp_path):
    open_writer = partial(
        ParquetBatchWriter, tmp_path.as_uri(), pa.schema({"id": pa.int64()})
    )
    with pytest.raises(KeyboardInterrupt), open_writer(0) as writer:
        writer.write([{"id": 1}])
        raise KeyboardInterrupt
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with open_writer(0) as writer:
            writer.write([{"id": 1}])
            writer.write([{"id": None}])
    assert pq.read_table(tmp_path).to_pylist() == [{"id": 1}, {"id": None}]
