"""Read multi-line CSV files in parallel, with one task per byte range.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field. A first
pass therefore computes each range's final quote state for both possible initial states, and a
prefix scan over these transitions resolves the actual initial state of every range (Ge et al.,
2019). Each range is then split into records independently. Only records that span ranges are
shuffled for reassembly.

The driver holds two flags per range, far less than it needs to schedule that range's task.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.operators.reshaping import empty_dataframe
from parcelpace.sources.records import RecordSplitter, ends_inside_quotes
from parcelpace.storage.scratch import materialize

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_RECORD_SCHEMA = "record binary, is_first boolean"
_FRAGMENT_SCHEMA = (
    "file long, start long, is_first boolean, opens boolean, piece binary"
)
_QUOTE_TRANSITION_SCHEMA = (
    "file long, start long, length long, from_outside boolean, from_inside boolean"
)


class ByteRange(NamedTuple):
    """A file split, which owns the lines that start in it. ``file`` is a hash of the file path."""

    file: int
    start: int
    length: int


class QuoteStates:
    """Start and end quote states of each range, derived from the ranges that contain quotes."""

    def __init__(self, transitions: list[tuple]):
        self._ranges = sorted(ByteRange(*transition[:3]) for transition in transitions)
        self._ends_inside, self.cut_files = [], set()
        in_quotes = defaultdict(bool)
        for file, _, _, *end_states in sorted(map(tuple, transitions)):
            in_quotes[file] = end_states[in_quotes[file]]
            self._ends_inside.append(in_quotes[file])
            if in_quotes[file]:
                self.cut_files.add(file)

    def of(self, byte_range: ByteRange) -> tuple[bool, bool]:
        """Return whether the range begins inside quotes and whether it ends inside quotes."""
        index = bisect_left(self._ranges, byte_range)
        for other in self._ranges[max(index - 1, 0) : index + 1]:
            overlaps = (
                -byte_range.length < byte_range.start - other.start < other.length
            )
            if other.file == byte_range.file and overlaps and other != byte_range:
                raise RuntimeError(
                    "a CSV file was split differently when it was scanned again"
                )
        has_previous = index > 0 and self._ranges[index - 1].file == byte_range.file
        begins_inside = has_previous and self._ends_inside[index - 1]
        has_quotes = byte_range in self._ranges[index : index + 1]
        return begins_inside, self._ends_inside[index] if has_quotes else begins_inside


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each raw ``record`` from files or a folder; ``is_first`` flags the first per file."""
    lines_df = _read_lines(spark, path)
    transitions_df = _as_bytes(lines_df.filter(F.col("line").contains('"'))).mapInArrow(
        _compute_quote_transitions, _QUOTE_TRANSITION_SCHEMA
    )
    states = QuoteStates(transitions_df.collect())

    def extract_complete_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for byte_range, chunks in _group_by_range(batches):
            splitter = RecordSplitter(states.of(byte_range)[0])
            n_to_skip = int(splitter.inside_quotes)
            is_first = byte_range.start == 0
            for records in filter(None, map(splitter.cut, chunks)):
                is_first_flags = [is_first, *[False] * (len(records) - 1)]
                batch = pa.record_batch(
                    [records, is_first_flags], names=["record", "is_first"]
                )
                yield batch.slice(n_to_skip)
                n_to_skip, is_first = 0, False

    records_df = _as_bytes(lines_df).mapInArrow(
        extract_complete_records, _RECORD_SCHEMA
    )
    if states.cut_files:
        records_df = records_df.union(
            materialize(_reassemble_spanning_records(lines_df, states))
        )
    records_df = records_df.withColumn(
        "record", F.make_valid_utf8(F.col("record").cast("string"))
    )
    return empty_dataframe(spark, records_df.schema).union(records_df)


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines in a separate session that keeps file splits stable as the cluster scales."""
    settings = {
        _MIN_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    read_session = spark.newSession()
    for name, value in settings.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    byte_range = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
    )
    text_df = read_session.read.text(path, lineSep="\n")
    return text_df.select(byte_range.alias("range"), F.col("value").alias("line"))


def _as_bytes(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line", F.col("line").cast("binary"))


def _group_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[ByteRange, Iterator[bytes]]]:
    """Group a task's input by byte range, as chunks of complete lines."""

    def iter_chunks() -> Iterator[tuple[ByteRange, bytes]]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(field).run_ends for field in batch["range"].flatten()
            )
            offsets = sorted(
                {0, *(offset for ends in run_ends for offset in ends.to_pylist())}
            )
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), b"\n"
            )
            for offset, chunk in zip(offsets, chunks.to_pylist()):
                yield ByteRange(**batch["range"][offset].as_py()), chunk + b"\n"

    return (
        (byte_range, map(itemgetter(1), group))
        for byte_range, group in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_quote_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each range's final quote state for both initial states.

    Lines without quotes do not affect the state, so the input may omit them.
    """
    for byte_range, chunks in _group_by_range(batches):
        end_states = {"from_outside": False, "from_inside": True}
        for chunk in chunks:
            next_states = {
                state: ends_inside_quotes(chunk, state)
                for state in set(end_states.values())
            }
            end_states = {
                initial: next_states[state] for initial, state in end_states.items()
            }
        yield pa.RecordBatch.from_pylist([byte_range._asdict() | end_states])


def _reassemble_spanning_records(lines_df: DataFrame, states: QuoteStates) -> DataFrame:
    """Reassemble the records that begin in one byte range and end in another."""

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for byte_range, chunks in _group_by_range(batches):
            if rows := list(
                _extract_boundary_fragments(byte_range, chunks, *states.of(byte_range))
            ):
                yield pa.RecordBatch.from_pylist(rows)

    affected_lines_df = lines_df.filter(
        F.col("range.file").isin(sorted(states.cut_files))
    )
    record_number = F.count_if("opens").over(
        Window.partitionBy("file").orderBy("start", "opens")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "piece")))
    record = F.array_join(sorted_fragments["piece"].cast("array<string>"), "").cast(
        "binary"
    )
    return (
        _as_bytes(affected_lines_df)
        .mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
        .withColumn("number", record_number)
        .groupBy("file", "number")
        .agg(record.alias("record"), F.bool_or("is_first").alias("is_first"))
        .select("record", "is_first")
    )


def _extract_boundary_fragments(
    byte_range: ByteRange,
    chunks: Iterator[bytes],
    begins_inside: bool,
    ends_inside: bool,
) -> Iterator[dict]:
    """Yield the fragments of records that cross the start or end of a byte range."""
    splitter, head = RecordSplitter(begins_inside), []
    for chunk in chunks:
        if ends_inside or (begins_inside and not head):
            head = [*head, *splitter.cut(chunk)][:1]
    row = {
        "file": byte_range.file,
        "start": byte_range.start,
        "is_first": byte_range.start == 0 and not head,
    }
    if begins_inside:
        yield row | {"opens": False, "piece": head[0] if head else splitter.rest()}
    if ends_inside and (head or not begins_inside):
        yield row | {"opens": True, "piece": splitter.rest()}
