"""Read and write UTF-8 CSV files with a header, doubled quotes and no backslash escaping."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace.functions.parsing import quoted, parse_columns
from parcelpace.operators.reshaping import empty_dataframe
from parcelpace.schemas import TEXT, require_columns
from parcelpace.sources.byte_ranges import read_records
from parcelpace.sources.inference import infer_schema

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    optional_columns: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, into a typed DataFrame.

    Schema columns are matched by name and extra columns are ignored. Only ``optional_columns`` may
    be missing. The read fails if a file's header differs from the first file's. Without a schema,
    types are inferred from all values. Empty fields and unparseable values become null. In a file
    with CRLF line endings, Spark reads a quoted CRLF as LF.

    Quoted fields may contain line breaks, and large files are still read in parallel. This requires
    an eager scan for quotes. Pass ``multi_line=False`` to skip the scan when every record is known
    to be a single line.
    """
    raw_df = spark.read.options(
        **DIALECT, multiLine=multi_line, enforceSchema=False
    ).csv(path)
    require_columns(
        path, [*raw_df.columns, *optional_columns], schema.names if schema else ()
    )
    if multi_line:
        raw_df = _fields(read_records(spark, path), raw_df.columns, path)
    if schema is None:
        schema = infer_schema(raw_df)
    missing_columns = [name for name in schema.names if name not in raw_df.columns]
    raw_df = raw_df.withColumns(
        {name: F.lit(None).cast(TEXT) for name in missing_columns}
    )
    return parse_columns(raw_df.select(*map(quoted, schema.names)), schema)


def read_csv_files(
    spark: SparkSession, files: list[str], schema: StructType
) -> DataFrame:
    """Like ``read_csv``, for a list of files whose headers match the schema's columns in order."""
    if not files:
        return empty_dataframe(spark, schema)
    records_df = read_records(
        spark, [_GLOB_CHARACTER.sub(r"\\\g<0>", file) for file in files]
    )
    return parse_columns(
        _fields(records_df, schema.names, f"the files from {min(files)} on"), schema
    )


def _fields(records_df: DataFrame, header: list[str], path: str) -> DataFrame:
    """Parse records into string columns, validating and dropping each file's header row."""
    record = F.col("record")
    normalized = F.replace(
        F.left(record, F.length(record) - 1), F.lit("\r\n"), F.lit("\n")
    )
    line = F.when(record.endswith("\r"), normalized).otherwise(record)
    # Prepend a dummy field, or the parser would strip a leading byte order mark from any record.
    ddl_schema = ", ".join(f"f{index} string" for index in range(len(header) + 1))
    parsed = F.from_csv(F.concat(F.lit(","), line), ddl_schema, DIALECT)
    fields = [F.col("fields")[f"f{index + 1}"] for index in range(len(header))]
    matches_header = F.array(*map(F.lower, fields)) == F.array(
        *(F.lower(F.lit(n)) for n in header)
    )
    header_error = F.raise_error(
        F.concat(F.lit(f"CSV header does not conform in {path}: "), record)
    )
    is_data = (
        F.when(~F.col("is_first"), True)
        .when(matches_header, False)
        .otherwise(header_error)
    )
    data_df = records_df.withColumn("fields", parsed).filter(is_data)
    return data_df.select(*(field.alias(name) for field, name in zip(fields, header)))


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write a new CSV folder that round-trips through ``read_csv``, except ``''`` becomes null."""
    df.write.options(
        **DIALECT, timestampNTZFormat=_TIME_FORMAT, maxRecordsPerFile=rows_per_file
    ).csv(folder)
