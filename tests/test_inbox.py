"""Incremental ingestion of zipped exports. All archives, including corrupt ones, are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from parcelpace.catalog import render_sql
from parcelpace.plans.star.dimensions import DIMENSIONS
from parcelpace.risk.features import StateEncoding
from parcelpace.risk.model import DelayModel
from parcelpace.schemas import EXPORTS, FACT, PROBABILITY
from parcelpace.sources.archives import ARCHIVE_TABLE
from parcelpace.streaming.inbox import ArchiveInbox
from parcelpace.streaming.queries import archive_inbox_refresh
from parcelpace.warehouse.monthly import MonthPartitionedTable
from parcelpace.warehouse.tables import Warehouse
from tests import sources
from tests.comparing import assert_rows_equal, database
from tests.faults import get_parquet_mtimes
from tests.sources import WORKED_EXAMPLE_TABLES, make_order
from tests.zips import to_zip_members, read_archives, cast_records, build_zip


def merge_archives_sequentially(
    source: str, scratch: Path
) -> tuple[list[list[tuple]], list[tuple]]:
    """Build the four expected tables and the report by upserting per-archive SQL results in name order."""
    statuses, dimensions, facts = {}, [{} for _ in DIMENSIONS], {}
    for name, files in sorted(read_archives(source).items()):
        if files is None or len(files) < len(EXPORTS):
            statuses[name] = "unreadable" if files is None else "incomplete"
            continue
        tables = {e.table: cast_records(files[e.file_name], e.schema) for e in EXPORTS}
        order_ids = [row[0] for row in tables["raw_orders"]]
        statuses[name] = (
            "loaded" if len(order_ids) == len(set(order_ids)) else "failed_gate"
        )
        if statuses[name] == "loaded":
            with database(sources.write(scratch / name, tables)) as connection:
                for dimension, latest in zip(DIMENSIONS, dimensions):
                    rows = connection.sql(
                        render_sql(f"{dimension.name}_load")
                    ).fetchall()
                    latest |= {row[: len(dimension.key)]: (name, [row]) for row in rows}
                rows = connection.sql(render_sql("fact_deliveries_build")).fetchall()
            facts |= {
                order_id: (name, [row for row in rows if row[0] == order_id])
                for order_id in order_ids
            }
    merged_tables = [
        [(name, r) for name, rows in t.values() for r in rows]
        for t in (*dimensions, facts)
    ]
    totals = [Counter(name for name, _ in table) for table in merged_tables] + [
        Counter(),
        Counter(),
    ]
    for name, row in merged_tables[-1]:
        totals[4][name] += row[FACT.names.index("is_delayed")] or 0
        totals[5][name] += round(100 * (row[FACT.names.index("freight_value")] or 0))
    report = [
        (name, status, *(counts[name] for counts in totals[:5]), totals[5][name] / 100)
        for name, status in statuses.items()
    ]
    return [[row for _, row in table] for table in merged_tables], report


def test_report_matches_reference_with_duplicate_archives(spark, marketplace, tmp_path):
    rows = sources.read_rows(marketplace, "source_archives")
    for file_stem in "ab":
        path = tmp_path / "source_archives.parquet" / f"{file_stem}.parquet"
        sources.write_rows(path, ARCHIVE_TABLE, rows)
    _, expected_report = merge_archives_sequentially(marketplace, tmp_path)
    assert_rows_equal(archive_inbox_refresh(spark, str(tmp_path)), expected_report)


def test_late_invalid_and_retried_archives_match_sequential_merge(
    spark, tmp_path, stop_at
):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    inbox.mkdir()
    latest_export = {
        "raw_orders": [
            make_order("o1", "c2", "delivered", "03-01T00 - - 03-20T00 03-09T00"),
            make_order("o3", "c1", "canceled", "- - - - -"),
        ],
        "raw_order_items": [("o1", 1, "p1", "s2", 1.5), ("o2", 1, "p1", "s2", 50.0)],
        "raw_customers": [
            ("c1", "b1", "1", "lesser", "A"),
            ("c1", "b1", "1", "least", ""),
        ],
        "raw_sellers": WORKED_EXAMPLE_TABLES["raw_sellers"][1:],
    }
    with_duplicates = WORKED_EXAMPLE_TABLES | {
        "raw_orders": WORKED_EXAMPLE_TABLES["raw_orders"][:1] * 2
    }

    def process_inbox():
        untrained_model = DelayModel(StateEncoding({}), None)
        return ArchiveInbox(warehouse, untrained_model).catch_up(str(inbox))

    (inbox / "b +%20.zip").write_bytes(
        build_zip(to_zip_members(latest_export, reverse=True))
    )
    (inbox / "c.zip").write_bytes(build_zip(to_zip_members(with_duplicates)))
    (inbox / "d.zip").write_bytes(
        build_zip({"orders.csv": to_zip_members(WORKED_EXAMPLE_TABLES)["orders.csv"]})
    )
    (inbox / "e.zip").write_bytes(
        build_zip(to_zip_members(WORKED_EXAMPLE_TABLES))[:-40]
    )
    process_inbox()
    march_mtimes = get_parquet_mtimes(Path(str(warehouse.fact.table.path)))
    (inbox / "a.zip").write_bytes(build_zip(to_zip_members(WORKED_EXAMPLE_TABLES)))
    (inbox / "f.zip").write_bytes(b"")
    (inbox / "g.zip").write_bytes(build_zip(to_zip_members({})))
    expected_tables, expected_report = merge_archives_sequentially(str(inbox), tmp_path)
    (inbox / "b +%20.zip").write_bytes(b"finished, and so never opened again")
    stop_at(MonthPartitionedTable, "replace_orders")
    with pytest.raises(StreamingQueryException):
        process_inbox()

    assert_rows_equal(process_inbox(), expected_report)
    assert {row[1] for row in expected_report} == {
        "loaded",
        "failed_gate",
        "incomplete",
        "unreadable",
    }
    *dimension_dfs, fact_df = warehouse.read()
    for actual_df, expected in zip(
        [*dimension_dfs, fact_df.select(*FACT.names)], expected_tables
    ):
        assert_rows_equal(actual_df, expected)
    assert_rows_equal(fact_df.select(PROBABILITY).distinct(), [(0.0,)])
    assert (
        march_mtimes.items()
        < get_parquet_mtimes(Path(str(warehouse.fact.table.path))).items()
    )
