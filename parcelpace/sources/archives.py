"""Read zipped CSV exports in parallel.

Spark cannot read zip files natively, and they are not splittable. One task per archive therefore
only decompresses the members and chunks them into blocks of complete records. The blocks are
rebalanced across the cluster, where built-in expressions split and cast their fields, so even a
single huge archive is parsed by many tasks. Bad archives are recorded in the manifest and never
fail the job.
"""

import codecs
import csv
import io
import logging
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import IO, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from parcelpace.functions.parsing import parse_columns
from parcelpace.schemas import EXPORTS, LONG, TEXT, Export, extend_schema, schema_of
from parcelpace.sources.exports import table_path
from parcelpace.sources.inference import profile_types
from parcelpace.sources.records import fields_of, iter_records
from parcelpace.storage.paths import SharedPath
from parcelpace.storage.scratch import materialize, create_work_folder
from parcelpace.storage.table import write_results

log = logging.getLogger(__name__)

PRESENT = "present"
MISSING = "missing"
UNREADABLE = "unreadable"
PROBLEMS_TABLE = "archive_problems"
FILE_NAMES = tuple(export.file_name for export in EXPORTS)

# An archive re-uploaded under the same name is treated as a new archive.
ARCHIVE_COLUMNS = {"archive_name": TEXT, "modified_at": LONG}
ARCHIVE_ID = list(ARCHIVE_COLUMNS)
MANIFEST = schema_of(
    {**ARCHIVE_COLUMNS, "file_name": TEXT, "status": TEXT, "n_records": LONG}
)

# The schema of a table that stores one archive per row.
ARCHIVE_TABLE = schema_of({"archive_name": TEXT, "content": BinaryType()})

# Which archives to extract records from: all, only those containing every file, or none.
RecordExtractionMode = Literal["all", "complete", "none"]

# Keep blocks small, because Spark reads thousands of stored blocks per batch.
RECORDS_PER_BLOCK = 100

_BATCH_BYTES = 1 << 22
_MAX_FIELD_SIZE = 2**31 - 1
_UNPACKED_SCHEMA = extend_schema(
    MANIFEST, header=ArrayType(TEXT), block=ArrayType(TEXT)
)


def archive_table_path(spark: SparkSession, folder: str) -> SharedPath:
    """Return the path of the folder's optional ``source_archives`` table."""
    return table_path(spark, folder, "source_archives")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``source_archives`` table if it exists, otherwise its zip files."""
    path = archive_table_path(spark, folder)
    if path.exists():
        return read_archive_table(spark, str(path))
    return read_archive_folder(spark, folder)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.zip`` files as ``archive_name``, ``modified_at`` and ``content``."""
    non_empty = _read_zip_files(spark, folder).select(
        archive_name_from_uri("_metadata.file_path"),
        F.unix_micros("modificationTime").alias("modified_at"),
        "content",
    )
    return non_empty.unionByName(
        find_empty_archives(spark, folder).withColumn("modified_at", F.lit(0))
    )


def find_empty_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Find zero-byte zip files, which Spark lists but does not scan."""
    files = _read_zip_files(spark, folder)
    file_uris = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    non_empty = files.select(archive_name_from_uri("_metadata.file_path"))
    empty = file_uris.select(archive_name_from_uri("uri")).join(
        non_empty, "archive_name", "left_anti"
    )
    return empty.withColumn("content", F.lit(b""))


def _read_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    )


def archive_name_from_uri(uri_column: str) -> Column:
    """Extract the URL-decoded file name from a URI column as ``archive_name``."""
    encoded_name = F.replace(
        F.substring_index(uri_column, "/", -1), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded_name).alias("archive_name")


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Read archives from a Parquet table, with the same columns as ``read_archive_folder``."""
    df = spark.read.schema(ARCHIVE_TABLE).parquet(path)
    modified_at = F.unix_micros("_metadata.file_modification_time").alias("modified_at")
    # Unpacking costs far more than shuffling zipped bytes, so rebalance even a few large files.
    return df.select("archive_name", modified_at, "content").hint("rebalance")


def unpack_archives(
    archives: DataFrame,
    file_names: Sequence[str] = FILE_NAMES,
    records_of: RecordExtractionMode = "all",
) -> DataFrame:
    """Emit a row per record ``block`` and a manifest row with ``status`` per archive and file."""
    arrow_schema = to_arrow_schema(_UNPACKED_SCHEMA)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_MAX_FIELD_SIZE)
        for batch in batches:
            buffer, buffer_size = [], 0
            for name, modified_at, content in zip(*batch.columns):
                archive_id = {
                    "archive_name": name.as_py(),
                    "modified_at": modified_at.as_py(),
                }
                for row in _unpack_archive(content.as_py(), file_names, records_of):
                    buffer.append(archive_id | row)
                    buffer_size += sum(map(len, row.get("block", ())))
                    if buffer_size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_size = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    unpacked = archives.select(*ARCHIVE_ID, "content").mapInArrow(
        unpack_batches, _UNPACKED_SCHEMA
    )
    return unpacked if records_of == "none" else unpacked.hint("rebalance")


def _unpack_archive(
    content: bytes, file_names: Sequence[str], records_of: RecordExtractionMode
) -> Iterator[dict]:
    archive = _open_verified(content)
    member_names = set(archive.namelist()) if archive else set()
    emit_records = records_of == "all" or (
        records_of == "complete" and member_names.issuperset(file_names)
    )
    for file_name in file_names:
        if file_name not in member_names:
            yield {"file_name": file_name, "status": MISSING if archive else UNREADABLE}
            continue
        with archive.open(file_name) as stream:
            records = (
                record.decode(errors="replace")
                for record in iter_records(_iter_line_chunks(stream))
            )
            file_metadata = {
                "file_name": file_name,
                "header": next(csv.reader(islice(records, 1)), []),
            }
            n_records = 0
            while block := list(islice(records, RECORDS_PER_BLOCK)):
                n_records += len(block)
                if emit_records:
                    yield file_metadata | {"block": block}
        yield file_metadata | {"status": PRESENT, "n_records": n_records}


def _open_verified(content: bytes) -> zipfile.ZipFile | None:
    """Open the archive, or return None if it is unreadable or any export fails its checksum.

    Checksums are verified up front because emitted records cannot be retracted.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for file_name in set(archive.namelist()).intersection(FILE_NAMES):
            with archive.open(file_name) as member:
                while member.read(_BATCH_BYTES):
                    pass
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives raise many exception types, depending on where the corruption is.
        return None
    return archive


def _iter_line_chunks(stream: IO[bytes]) -> Iterator[bytes]:
    """Yield an archive member in chunks of complete lines, stripping the byte order mark."""
    bom = codecs.BOM_UTF8
    while chunk := stream.read(_BATCH_BYTES):
        yield chunk.removeprefix(bom) + stream.readline()
        bom = b""


def manifest(unpacked: DataFrame) -> DataFrame:
    """Return one row per archive and file with its status and, if present, its record count."""
    return unpacked.where(F.col("status").isNotNull()).select(*MANIFEST.names)


def report_problems(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Record every unreadable or incomplete archive in the ``archive_problems`` table.

    Each row has ``archive_name``, ``status`` and ``file_names``. An existing table in ``folder`` is
    overwritten unless its rows are unchanged. If it has any rows, a warning logs its path and size.
    """
    problems = (
        manifest_df.where(F.col("status") != PRESENT)
        .groupBy("archive_name", "status")
        .agg(F.sort_array(F.collect_set("file_name")).alias("file_names"))
    )
    spark = problems.sparkSession
    stored_df = _read_if_unchanged(problems, SharedPath(spark, folder) / PROBLEMS_TABLE)
    if stored_df is None:
        stored_df = write_results(spark, folder, {PROBLEMS_TABLE: problems})[
            PROBLEMS_TABLE
        ]
    if n_problems := stored_df.count():
        log.warning(
            "%d archives are unreadable or incomplete: %s/%s",
            n_problems,
            folder,
            PROBLEMS_TABLE,
        )
    return stored_df


def _read_if_unchanged(df: DataFrame, path: SharedPath) -> DataFrame | None:
    """Return the stored table if it was fully written and has the same rows as ``df``."""
    if not (path / "_SUCCESS").exists():
        return None
    stored_df = df.sparkSession.read.schema(df.schema).parquet(str(path))
    return (
        stored_df
        if stored_df.exceptAll(df).union(df.exceptAll(stored_df)).isEmpty()
        else None
    )


def parse_records(
    unpacked: DataFrame, file_name: str, schema: StructType, *passthrough_columns: str
) -> DataFrame:
    """Parse a file's records into typed rows, matching ``schema`` columns by header name."""
    field_indexes = F.array(
        *(F.array_position("header", name) - 1 for name in schema.names)
    )
    blocks = unpacked.where(
        (F.col("file_name") == file_name) & F.isnull("status")
    ).select(
        *passthrough_columns, field_indexes.cast("array<int>").alias("places"), "block"
    )
    records = _with_fields(blocks.withColumn("record", F.explode("block")))
    fields = (
        _field_at(F.col("places")[index]).alias(name)
        for index, name in enumerate(schema.names)
    )
    return parse_columns(records.select(*passthrough_columns, *fields), schema)


def _with_fields(records: DataFrame) -> DataFrame:
    """Split each ``record`` in a separate plan step so filter pushdown cannot repeat the split."""
    split_df = records.drop("block").withColumn("record", fields_of(F.col("record")))
    return split_df.withColumn("record", F.explode_outer(F.array("record")))


def _field_at(index: Column) -> Column:
    """Return the record's field at a zero-based index, or null if it is empty or out of range."""
    return F.nullif(F.get("record", index), F.lit(""))


def scan_archives(
    archives: DataFrame,
    export: Export,
    schema: StructType | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Read one export's typed records from all archives, with an ``archive_name`` column.

    The archives are unpacked eagerly. Those that are unreadable or lack the file are reported in
    ``report_folder``, which defaults to a temporary folder scoped to the application.
    """
    unpacked = materialize(unpack_archives(archives, [export.file_name]))
    report_problems(
        manifest(unpacked), report_folder or create_work_folder(archives.sparkSession)
    )
    return parse_records(
        unpacked, export.file_name, schema or export.schema, "archive_name"
    )


def infer_column_types(unpacked: DataFrame) -> DataFrame:
    """Infer the type of every header column and return it with the supporting counts."""
    column_values = (
        _with_fields(unpacked.withColumn("record", F.explode_outer("block")))
        .select(
            "file_name", "record", F.posexplode("header").alias("place", "column_name")
        )
        .select("file_name", "column_name", _field_at(F.col("place")).alias("value"))
    )
    return profile_types(column_values, "file_name", "column_name")
