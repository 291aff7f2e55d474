"""Splitting synthetic CSV text into records and fields, checked against whole-file parsers."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from parcelpace.schemas import TEXT, schema_of
from parcelpace.sources.byte_ranges import QuoteStates, ByteRange
from parcelpace.sources.csv_files import DIALECT, read_csv
from parcelpace.sources.records import fields_of, iter_records
from tests.comparing import assert_rows_equal


def parse_csv(text: str) -> list[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def test_random_text_parsing_matches_python_csv_module(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('aé,,""\n\r \\', k=rng.randrange(25))) for _ in range(3000)
    ]
    texts.append('"' + 'long ""field""\n' * 20_000 + '",end')
    rows = [
        (t, [r.decode() for r in iter_records(io.BytesIO(t.encode()))]) for t in texts
    ]
    records_df = spark.createDataFrame(
        rows, "text string, records array<string>"
    ).coalesce(2)
    for text, fields in records_df.select(
        "text", F.transform("records", fields_of)
    ).collect():
        assert fields == parse_csv(text), repr(text)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_byte_range_reader_matches_spark_multiline_reader(
    spark, tmp_path, settings_for_test, line_end
):
    rng = random.Random(line_end)
    columns = ["id", "x" * 300 + "\n" + "y" * 300, "note"]
    fields = [
        "plain",
        "",
        '5" pipe',
        '"a,b"',
        '"\n"',
        '"x\n""y"",\n\n1,2,3\n"',
        '""',
        '"""\n"""',
    ]
    fields.append('"' + "no quote in this range\n" * 30 + '"')
    for name in "ab":
        rows = [",".join(rng.choices(fields, [9] * 8 + [1], k=3)) for _ in range(60)]
        header = ",".join(f'"{name}"' for name in columns)
        text = "﻿" + "\n".join([header, *rows, ""])
        (tmp_path / f"{name}.csv").write_bytes(text.replace("\n", line_end).encode())
    expected = (
        spark.read.options(**DIALECT, multiLine=True).csv(str(tmp_path)).collect()
    )
    settings_for_test({"spark.sql.files.maxPartitionBytes": "256"})
    actual_df = read_csv(spark, str(tmp_path), schema_of(dict.fromkeys(columns, TEXT)))
    settings_for_test({"spark.sql.files.maxPartitionBytes": "1000"})
    assert len(expected) == 120
    assert_rows_equal(actual_df, expected)


def test_ranges_without_quotes_inherit_quote_state_and_misaligned_ranges_raise():
    states = QuoteStates(
        [(1, 20, 10, True, False), (1, 0, 10, True, True), (2, 0, 5, False, True)]
    )
    ranges = [ByteRange(1, start, 10) for start in (0, 10, 20, 30)] + [
        ByteRange(2, 0, 5),
        ByteRange(3, 0, 9),
    ]
    assert list(map(states.of, ranges)) == [
        (0, 1),
        (1, 1),
        (1, 0),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
    with pytest.raises(RuntimeError, match="split differently"):
        states.of(ByteRange(1, 15, 10))
