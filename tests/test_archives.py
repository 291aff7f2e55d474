"""Tests for zipped exports. All archives built here, including corrupt ones, are synthetic."""

import logging
import os
import re
import zipfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelpace.catalog import render_sql
from parcelpace.schemas import EXPORTS, ORDERS, REVIEWS, TYPED_REVIEWS
from parcelpace.sources import archives, queries
from parcelpace.storage.paths import SharedPath
from parcelpace.warehouse.extraction import Extraction
from parcelpace.warehouse.queries import archive_warehouse_load
from tests import plain, sources
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.faults import SimulatedCrash, get_parquet_mtimes
from tests.zips import to_zip_members, read_archives, cast_records, build_zip


@pytest.fixture(scope="module")
def damaged(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("archives")
    valid_members = to_zip_members(sources.WORKED_EXAMPLE_TABLES)
    comment = 'a "b",\r\n\r\nc\\' * 20_000
    long_reviews = [(f"r{n}", "o9", "4", comment, None, None) for n in range(9)]
    ragged_csv = (
        "\ufeff\norder_status,surplus,order_id,order_purchase_timestamp\n"
        'shipped,1,x1,2024-02-30\n\n"two\nlines",2,x2, 2024-03-10T02:30:00 ,more,fields\nshort\n,,,'
    )
    contents = {
        "whole.zip": build_zip(valid_members | {"notes.txt": "ignored"}),
        "a b+c%20.zip": build_zip(
            to_zip_members({"raw_order_reviews": long_reviews}, reverse=True)
        ),
        "ragged.zip": build_zip(
            to_zip_members({}) | {"orders.csv": ragged_csv, "products.csv": ""}
        ),
        "incomplete.zip": build_zip(
            {"orders.csv": valid_members["orders.csv"], "sub/sellers.csv": "a\n1"}
        ),
        "cut.zip": build_zip(valid_members)[:-40],
        "empty.zip": b"",
        "no_members.zip": build_zip({}),
        "flipped.zip": build_zip(valid_members, zipfile.ZIP_STORED).replace(
            b"fruit", b"fruiT"
        ),
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(params=["marketplace", "damaged"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_manifest_lists_every_required_file(spark, source):
    def get_status_and_count(files, file_name):
        if files is None:
            return "unreadable", None
        return (
            ("present", len(files[file_name][1:]))
            if file_name in files
            else ("missing", None)
        )

    expected = [
        (name, file_name, *get_status_and_count(files, file_name))
        for name, files in read_archives(source).items()
        for file_name in archives.FILE_NAMES
    ]
    assert_rows_equal(queries.archive_manifest_check(spark, source), expected)


@pytest.mark.parametrize(
    "query, export, schema",
    [
        (queries.zip_csv_order_scan, ORDERS, ORDERS.schema),
        (queries.zip_csv_review_scan, REVIEWS, TYPED_REVIEWS),
    ],
    ids=["orders", "reviews"],
)
def test_scans_return_every_record(spark, source, query, export, schema):
    expected = [
        (name, *row)
        for name, files in read_archives(source).items()
        for row in cast_records((files or {}).get(export.file_name, []), schema)
    ]
    assert_rows_equal(query(spark, source), expected)


def test_large_archive_is_parsed_by_multiple_tasks(
    spark, tmp_path, settings_for_test, capsys
):
    settings_for_test({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings_for_test({"spark.sql.files.minPartitionNum": "4"})
    comments = ['5" pipe', 'a "b",\r\n\r\nc', "\n", None]
    n_reviews = 4 * archives.RECORDS_PER_BLOCK + 1
    reviews = [
        (f"r{n}", "o1", None, comments[n % 4], None, None) for n in range(n_reviews)
    ]
    csv_text = to_zip_members({"raw_order_reviews": reviews})[REVIEWS.file_name]
    unquoted_csv = csv_text.replace('"5"" pipe"', '5" pipe')
    (tmp_path / "large.zip").write_bytes(build_zip({REVIEWS.file_name: unquoted_csv}))

    reviews_df = queries.zip_csv_review_scan(spark, str(tmp_path))
    assert_rows_equal(reviews_df.drop("archive_name"), reviews)
    assert reviews_df.select(F.spark_partition_id()).distinct().count() > 1
    reviews_df.explain()
    assert not re.search("Arrow|Python|Pandas", capsys.readouterr().out)
    manifest_df = queries.archive_manifest_check(spark, str(tmp_path)).where(
        "status = 'present'"
    )
    assert manifest_df.first().n_records == n_reviews


def read_archive_report(spark, caplog):
    """Read the problem report referenced by the latest archive warning."""
    message = [message for message in caplog.messages if "archive_problems" in message][
        -1
    ]
    return spark.read.parquet(message.partition(": ")[2])


def test_scans_report_invalid_archives(spark, damaged, caplog):
    with caplog.at_level(logging.WARNING, "parcelpace"):
        queries.zip_csv_review_scan(spark, damaged)
    problems = {
        name: details for name, *details in read_archive_report(spark, caplog).collect()
    }
    assert problems["flipped.zip"] == ["unreadable", ["order_reviews.csv"]]
    assert problems["incomplete.zip"] == ["missing", ["order_reviews.csv"]]
    assert len(problems) == 5


@pytest.mark.parametrize(
    "job",
    [queries.zip_csv_order_scan, queries.zip_csv_review_scan, archive_warehouse_load],
)
def test_every_invalid_archive_is_reported(spark, tmp_path, caplog, job):
    names = [f"{i}.zip" for i in range(30)]
    for name in names:
        (tmp_path / name).write_bytes(b"no archive")
    with caplog.at_level(logging.WARNING, "parcelpace"):
        job(spark, str(tmp_path))
    assert_rows_equal(
        read_archive_report(spark, caplog).select("archive_name"),
        [(name,) for name in names],
    )


def test_schema_inference_counts_every_value(spark, source):
    values_by_column = defaultdict(list)
    for files in filter(None, read_archives(source).values()):
        for file_name, records in files.items():
            for index, column in enumerate(records[0] if records else []):
                fields = (
                    record[index] for record in records[1:] if index < len(record)
                )
                values_by_column[file_name, column] += filter(None, fields)
    expected = []
    for key, values in values_by_column.items():
        counts = {
            "int": sum(
                "." not in value and plain.to_int(value) is not None for value in values
            ),
            "double": sum(plain.to_number(value) is not None for value in values),
            "timestamp": sum(plain.to_time(value) is not None for value in values),
        }
        inferred_type = next(
            (dtype for dtype, n in counts.items() if values and n == len(values)),
            "string",
        )
        expected.append((*key, inferred_type, len(values), *counts.values()))
    assert_rows_equal(queries.csv_schema_inference(spark, source), expected)


def test_load_matches_sql_over_union_of_complete_archives(spark, source, tmp_path):
    complete_archives = [
        files
        for files in read_archives(source).values()
        if files and len(files) == len(EXPORTS)
    ]
    combined_tables = defaultdict(list)
    for files in complete_archives:
        for export in EXPORTS:
            combined_tables[export.table] += cast_records(
                files[export.file_name], export.schema
            )
    loaded_df = archive_warehouse_load(spark, source)
    assert_matches_sql(
        loaded_df,
        sources.write(tmp_path, combined_tables),
        render_sql("warehouse_load"),
    )


class TestExtraction:
    @pytest.fixture
    def inbox(self, tmp_path) -> Path:
        (tmp_path / "inbox").mkdir()
        return tmp_path / "inbox"

    @staticmethod
    def send(inbox: Path, name: str, order_id: str, at: int) -> None:
        (inbox / name).write_bytes(
            build_zip(to_zip_members({"raw_orders": [(order_id, *[None] * 7)]}))
        )
        os.utime(inbox / name, (at, at))

    @staticmethod
    def run(spark, inbox: Path) -> tuple[int, list[str]]:
        extraction = Extraction(spark, str(inbox.parent / "target"))
        input_archives = archives.read_archive_folder(spark, str(inbox))
        n_extracted = extraction.extract(input_archives)
        orders = extraction.exports(input_archives).orders.collect()
        return n_extracted, sorted(row.order_id for row in orders)

    def test_extracts_only_new_and_replaced_archives(self, spark, inbox):
        self.send(inbox, "a.zip", "o1", at=2000)
        assert self.run(spark, inbox) == (1, ["o1"])
        mtimes = get_parquet_mtimes(inbox.parent)
        assert self.run(spark, inbox) == (0, ["o1"])
        assert get_parquet_mtimes(inbox.parent) == mtimes

        self.send(inbox, "b.zip", "o2", at=1000)
        assert self.run(spark, inbox) == (1, ["o1", "o2"])
        self.send(inbox, "a.zip", "o3", at=3000)
        assert self.run(spark, inbox) == (1, ["o2", "o3"])

    def test_problem_report_reflects_current_folder_contents(self, spark, inbox):
        report_path = str(
            inbox.parent / "target" / "extracted" / archives.PROBLEMS_TABLE
        )
        self.send(inbox, "a.zip", "o1", at=1000)
        self.run(spark, inbox)
        # Simulate a corrupt archive.
        (inbox / "b.zip").write_bytes(b"not a zip")
        self.run(spark, inbox)
        assert [
            row.archive_name[-5:] for row in spark.read.parquet(report_path).collect()
        ] == ["b.zip"]
        self.send(inbox, "b.zip", "o2", at=2000)
        assert self.run(spark, inbox) == (1, ["o1", "o2"])
        assert spark.read.parquet(report_path).isEmpty()

    def test_retry_after_crash_does_not_duplicate_rows(self, spark, inbox, stop_at):
        self.send(inbox, "a.zip", "o1", at=1000)
        stop_at(SharedPath, "write_once")
        with pytest.raises(SimulatedCrash):
            self.run(spark, inbox)
        assert self.run(spark, inbox) == (1, ["o1"])

    def test_empty_folder_returns_empty_exports(self, spark, inbox):
        assert self.run(spark, inbox) == (0, [])
