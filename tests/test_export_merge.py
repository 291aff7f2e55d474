"""An incremental export merge produces the same tables as a full load and rewrites fewer files."""

import shutil
from pathlib import Path

import pytest

from parcelpace.cli import main
from parcelpace.plans.quality.gate import QualityGateFailed
from parcelpace.schemas import CUSTOMERS, ITEMS, ORDERS, PROBABILITY
from parcelpace.sources.exports import Exports, read_changes
from parcelpace.warehouse import export_merge
from parcelpace.warehouse.export_diff import LoadConflict
from parcelpace.warehouse.export_merge import merge_export
from parcelpace.warehouse.load import load_exports, load_without_validation
from parcelpace.warehouse.refresh import OrderRefresh
from parcelpace.warehouse.restatement import restate_lines
from parcelpace.warehouse.tables import NotLoaded, Warehouse
from tests import sources
from tests.comparing import assert_rows_equal
from tests.faults import SimulatedCrash, get_parquet_mtimes
from tests.sources import make_order

LOAD_SEQ = 5


def in_month(month: int, status: str = "shipped", customer: str = "c1") -> tuple:
    return make_order(f"o{month}", customer, status, f"{month:02}-01T00 - - - -")


# One order per month, each covering a different changed or unchanged scenario.
EARLIER_EXPORT = {
    "raw_orders": [*map(in_month, range(1, 10)), in_month(10, customer="c2")],
    "raw_order_items": [
        (f"o{n}", 1, "p2" if n == 5 else "p1", "s1", 1.0) for n in range(1, 11)
    ],
    "raw_products": [("p1", "cat_a"), ("p2", "cat_b")],
    "category_translation": [("cat_a", "fruit")],
    "raw_customers": [
        ("c1", "b1", "1", "north", "AA"),
        ("c2", "b2", "2", "south", "BB"),
    ],
    "raw_sellers": [("s1", "200", "east", "AA"), ("s2", "300", "west", "CC")],
    "raw_order_reviews": [("r1", "o1", "5", None, None, None)],
    "order_updates": [
        (*in_month(6, "canceled"), LOAD_SEQ),
        (*in_month(7, "canceled"), LOAD_SEQ + 1),
    ],
    "customer_updates": [("c1", "b1", "1", "away", "ZZ", LOAD_SEQ)],
}
LATER_EXPORT = EARLIER_EXPORT | {
    "raw_orders": [
        *map(in_month, [1, *range(4, 10), 11]),
        in_month(2, "delivered"),
        in_month(10, customer="c2"),
    ],
    "raw_order_items": [*EARLIER_EXPORT["raw_order_items"], ("o4", 2, "p1", "s2", 2.5)],
    "category_translation": [("cat_a", "fruit"), ("cat_b", "tools")],
    "raw_customers": [
        ("c1", "b1", "1", "north", "AA"),
        ("c2", "b2", "2", "south", "AB"),
    ],
    "raw_sellers": [("s1", "0200.0", "east", "AA")],
    "raw_order_reviews": [("r1", "o1", "2", None, None, None)],
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    return [
        sources.write(tmp_path_factory.mktemp("export"), tables)
        for tables in (EARLIER_EXPORT, LATER_EXPORT)
    ]


@pytest.fixture(scope="module")
def exports(spark, folders) -> list[Exports]:
    return [Exports.open(spark, folder) for folder in folders]


@pytest.fixture(scope="module")
def original(spark, folders, exports, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("original")
    earlier = exports[0]
    warehouse = Warehouse(spark, str(warehouse_dir))
    load_without_validation(earlier, warehouse)
    OrderRefresh.of_fact(earlier, warehouse).merge(
        read_changes(spark, folders[0], ORDERS)
    )
    warehouse.dimensions["dim_customers"].merge(
        read_changes(spark, folders[0], CUSTOMERS)
    )
    items_df = spark.createDataFrame(
        [("o8", 1, "p1", "s2", 9.0)], ITEMS.schema
    ).coalesce(1)
    restate_lines(
        warehouse, items_df, items_df, earlier.products, earlier.translations, LOAD_SEQ
    )
    return warehouse_dir


@pytest.fixture(scope="module")
def fully_loaded(spark, exports, original, tmp_path_factory) -> list[list]:
    warehouse_dir = shutil.copytree(
        original, tmp_path_factory.mktemp("loaded") / "warehouse"
    )
    warehouse = Warehouse(spark, str(warehouse_dir))
    load_exports(exports[1], warehouse, load_seq=LOAD_SEQ)
    return [df.drop(PROBABILITY).collect() for df in warehouse.read()]


@pytest.fixture
def warehouse(spark, original, tmp_path) -> Warehouse:
    return Warehouse(spark, str(shutil.copytree(original, tmp_path / "warehouse")))


def assert_tables(warehouse: Warehouse, expected: list[list]) -> None:
    for df, expected_rows in zip(warehouse.read(), expected, strict=True):
        assert_rows_equal(df.drop(PROBABILITY), expected_rows)


def test_merge_matches_full_load_and_skips_unchanged_partitions(
    folders, original, warehouse, fully_loaded
):
    assert main(["merge-export", *folders, str(LOAD_SEQ), warehouse.folder]) == 0
    assert_tables(warehouse, fully_loaded)
    unchanged_files = (
        get_parquet_mtimes(original).items()
        & get_parquet_mtimes(Path(warehouse.folder)).items()
    )
    partitions = (
        f"fact_deliveries/purchase_month={month}" for month in (202401, 202407, 202409)
    )
    assert {str(Path(name).parent) for name, _ in unchanged_files} == {
        *partitions,
        "dim_sellers/bucket=0",
    }


def test_merge_diffs_only_changed_orders(exports, warehouse, monkeypatch, stop_at):
    compared_ids = []
    diff_orders = export_merge.diff_orders

    def spy_diff_orders(*dfs):
        compared_ids.extend(sorted(row.order_id for row in df.collect()) for df in dfs)
        return diff_orders(*dfs)

    monkeypatch.setattr(export_merge, "diff_orders", spy_diff_orders)
    stop_at(OrderRefresh, "rebuild")
    with pytest.raises(SimulatedCrash):
        merge_export(*exports, warehouse, LOAD_SEQ)
    assert compared_ids == [["o2", "o3"], ["o11", "o2"]]


def test_retry_rebuilds_orders_whose_change_records_were_already_pruned(
    exports, warehouse, fully_loaded, stop_at
):
    stop_at(OrderRefresh, "rebuild")
    with pytest.raises(SimulatedCrash):
        merge_export(*exports, warehouse, LOAD_SEQ)
    merge_export(*exports, warehouse, LOAD_SEQ)
    assert_tables(warehouse, fully_loaded)


def test_rejected_export_leaves_warehouse_unchanged(
    spark, exports, original, warehouse, tmp_path
):
    earlier, later = exports
    with_duplicates = later.replacing({ORDERS: later.orders.union(later.orders)})
    with pytest.raises(QualityGateFailed):
        merge_export(earlier, with_duplicates, warehouse, LOAD_SEQ)
    warehouse.fact.exported.advance(LOAD_SEQ + 1)
    with pytest.raises(LoadConflict):
        merge_export(earlier, later, warehouse, LOAD_SEQ)
    assert get_parquet_mtimes(Path(warehouse.folder)) == get_parquet_mtimes(original)
    with pytest.raises(NotLoaded):
        merge_export(earlier, later, Warehouse(spark, str(tmp_path / "new")), LOAD_SEQ)
