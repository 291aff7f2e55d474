"""Tests for reading and writing folders of CSV files."""

import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from parcelpace.plans.star.queries import fact_deliveries_build
from parcelpace.schemas import EXPORTS, ITEMS, ORDERS, SELLERS, SchemaMismatch
from parcelpace.sources.csv_files import read_csv, write_csv
from parcelpace.sources.exports import Exports, MissingExport
from tests import sources
from tests.comparing import assert_rows_equal

# Synthetic strings that a naive CSV writer or reader would corrupt.
CSV_EDGE_CASES = [
    *sources.EDGE_CASE_TEXTS,
    "007",
    " padded ",
    "\ttab\t",
    "#hash",
    '"',
    '""',
    '"starts',
    'ends"',
    "ends\\",
    '\\"',
    "carriage\rreturn",
    "windows\r\nline",
    "\n",
    "\r",
    "blank\n\nline",
    "null",
    "order_id",
    "\ufeffmark",
    "nul\0char",
    "long" * 50_000,
]


@pytest.mark.parametrize("rows_per_file", [1, 1000])
def test_orders_round_trip_through_csv(spark, tmp_path, rows_per_file):
    timestamps = (
        datetime(2024, 3, 10, 2, 30),
        datetime(24, 1, 1),
        None,
        None,
        datetime(9999, 12, 31),
    )
    rows = [(text, text, text, *timestamps) for text in CSV_EDGE_CASES] + [
        (None,) * 8
    ] * 2
    folder = str(tmp_path / "orders")
    write_csv(spark.createDataFrame(rows, ORDERS.schema), folder, rows_per_file)
    expected = [tuple(value or None for value in row) for row in rows]
    assert_rows_equal(read_csv(spark, folder, ORDERS.schema), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("single_line", [False, True])
def test_large_file_is_read_by_multiple_tasks(
    spark, tmp_path, settings_for_test, single_line, line_end
):
    settings_for_test({"spark.sql.files.maxPartitionBytes": "64k"})
    texts = [
        text
        for text in CSV_EDGE_CASES
        if not single_line or not {"\r", "\n"} & set(text)
    ]
    rows = [(text, str(i), text, "") for i in range(3) for text in texts]
    with open(tmp_path / "sellers.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [SELLERS.schema.names, *rows]
        )
    sellers_df = Exports.open(spark, str(tmp_path), single_line=single_line).sellers
    assert_rows_equal(
        sellers_df,
        [[text.replace(line_end, "\n") or None for text in row] for row in rows],
    )
    assert sellers_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("copies", [1, 5000])
def test_parsing_is_independent_of_file_size(
    spark, tmp_path, settings_for_test, copies
):
    settings_for_test({"spark.sql.files.maxPartitionBytes": "16k"})
    records = 's1,5" a,"line one\nline two",7" b\n   \n' * copies
    (tmp_path / "sellers.csv").write_text(
        ",".join(SELLERS.schema.names) + "\n" + records
    )
    expected = [("s1", '5" a', "line one\nline two", '7" b'), ("   ", None, None, None)]
    assert_rows_equal(Exports.open(spark, str(tmp_path)).sellers, expected * copies)


def test_empty_dataframe_round_trips_through_csv(spark, tmp_path):
    write_csv(spark.createDataFrame([], ORDERS.schema), str(tmp_path / "orders"))
    assert read_csv(spark, str(tmp_path / "orders"), ORDERS.schema).collect() == []


@pytest.mark.parametrize("multi_line", [True, False])
def test_resolves_columns_by_name(spark, tmp_path, multi_line):
    path = tmp_path / "items.csv"
    header = b"price,freight_value,seller_id,product_id,order_id"
    path.write_bytes(b"\r\n".join([header, b"9,1.5,s,p,007", b"9,x,s", b""]))
    items_df = read_csv(spark, str(path), ITEMS.schema, ITEMS.optional, multi_line)
    assert items_df.dtypes == spark.createDataFrame([], ITEMS.schema).dtypes
    assert_rows_equal(
        items_df, [("007", None, "p", "s", 1.5), (None, None, None, "s", None)]
    )


def test_missing_column_raises_schema_mismatch(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city\ns1,east\n")
    with pytest.raises(SchemaMismatch, match="seller_state"):
        read_csv(spark, str(tmp_path), SELLERS.schema)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    for name, columns in {
        "a": SELLERS.schema.names,
        "b": SELLERS.schema.names[::-1],
    }.items():
        (tmp_path / f"{name}.csv").write_text(",".join(columns) + "\n1,2,3,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), SELLERS.schema).collect()


def test_infers_types_from_every_value(spark, tmp_path):
    typical_lines = ["1,2,2024-01-01,3,"] * 5000
    outlier_line = "07,2.5,2024-01-01 10:00:00,three,"
    lines = ["n,x,t,text.a,blank", *typical_lines, outlier_line]
    (tmp_path / "mixed.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path / "mixed.csv"))
    inferred_types = [dtype for _, dtype in df.dtypes]
    assert inferred_types == ["int", "double", "timestamp_ntz", "string", "string"]
    assert df.tail(1) == [(7, 2.5, datetime(2024, 1, 1, 10), "three", None)]


def test_source_folder_supports_csv_files(spark, tmp_path, worked):
    for export in EXPORTS:
        with open(tmp_path / export.file_name, "w", newline="") as file:
            csv.writer(file).writerows(
                [export.schema.names, *sources.WORKED_EXAMPLE_TABLES[export.table]]
            )
    from_parquet = fact_deliveries_build(spark, worked).collect()
    assert_rows_equal(fact_deliveries_build(spark, str(tmp_path)), from_parquet)


def test_missing_export_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingExport, match="orders.csv"):
        Exports.open(spark, str(tmp_path)).require_all()
