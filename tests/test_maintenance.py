"""Restating, reloading and auditing a loaded warehouse, checked against hand-computed results."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from parcelpace.cli import main
from parcelpace.reports.dashboard import refresh_dashboard
from parcelpace.schemas import CUSTOMERS, ITEMS, ORDERS, PROBABILITY, SELLERS, Export
from parcelpace.sources.exports import Exports
from parcelpace.storage.table import Table
from parcelpace.warehouse import audit
from parcelpace.warehouse.audit import (
    FINDINGS_TABLE,
    AuditFailed,
    audit_warehouse,
    require_no_findings,
)
from parcelpace.warehouse.load import load_exports
from parcelpace.warehouse.monthly import MonthPartitionedTable
from parcelpace.warehouse.refresh import OrderRefresh
from parcelpace.warehouse.restatement import restate_lines, restate_routes
from parcelpace.warehouse.tables import NotLoaded, Warehouse, with_delay_probability
from tests import sources
from tests.comparing import assert_rows_equal
from tests.faults import SimulatedCrash, get_parquet_mtimes
from tests.sources import WORKED_EXAMPLE_TABLES, make_order

TABLES = WORKED_EXAMPLE_TABLES | {
    "raw_orders": [
        *WORKED_EXAMPLE_TABLES["raw_orders"],
        make_order("o8", "c1", "delivered", "03-01T00 - - 03-05T00 03-09T00"),
        make_order("o9", "c1", "shipped", "04-01T00 - - - 04-09T00"),
    ],
    "raw_order_items": [
        *WORKED_EXAMPLE_TABLES["raw_order_items"],
        ("o8", 1, "p1", "s1", 1.0),
    ],
}
ROUTES = {
    ("o1", "s1"): "AA -> AA",
    ("o2", "s1"): "AA -> BB",
    ("o2", "s2"): "CC -> BB",
    ("o3", "s2"): "CC -> AA",
    ("o4", "s9"): "UNKNOWN -> UNKNOWN",
    ("o5", "UNKNOWN_SELLER"): "UNKNOWN -> UNKNOWN",
    ("o6", "s1"): "AA -> BB",
    ("o8", "s1"): "AA -> AA",
    ("o9", "UNKNOWN_SELLER"): "UNKNOWN -> AA",
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return sources.write(tmp_path_factory.mktemp("source"), TABLES)


@pytest.fixture(scope="module")
def original(spark, source, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("original")
    load_exports(Exports.open(spark, source), Warehouse(spark, str(warehouse_dir)))
    return warehouse_dir


@pytest.fixture
def warehouse(spark, original, tmp_path) -> Warehouse:
    return Warehouse(spark, str(shutil.copytree(original, tmp_path / "warehouse")))


@pytest.fixture
def exports(spark, source) -> Exports:
    return Exports.open(spark, source)


@pytest.fixture
def changes(spark, tmp_path_factory):
    def make_changes_df(export: Export, *rows: tuple):
        path = tmp_path_factory.mktemp("changes") / "rows.parquet"
        sources.write_rows(path, export.change_schema, rows)
        return spark.read.schema(export.change_schema).parquet(str(path))

    return make_changes_df


def assert_routes(warehouse: Warehouse, routes: dict[tuple, str]) -> None:
    columns = ["order_id", "seller_id", "route", "seller_state", "customer_state"]
    expected = [(*key, route, *route.split(" -> ")) for key, route in routes.items()]
    assert_rows_equal(warehouse.fact.read().select(*columns), expected)


def assert_scored(warehouse: Warehouse) -> None:
    fact_df = warehouse.fact.read()
    expected_df = with_delay_probability(
        warehouse.models.latest(), fact_df.drop(PROBABILITY)
    )
    assert_rows_equal(
        fact_df, expected_df.select(*fact_df.columns).collect(), tolerance=1e-6
    )


def get_unchanged_months(warehouse: Warehouse, original: Path) -> set[int]:
    roots = original, warehouse.folder
    before, after = (
        get_parquet_mtimes(Path(root, "fact_deliveries")) for root in roots
    )
    return {
        int(Path(name).parent.name[-6:]) for name, _ in before.items() & after.items()
    }


class TestRoutes:
    CUSTOMERS = [
        ("c2", "b2", None, "south", "bb", 1),
        ("c1", "b1", None, "away", "ZZ", 1),
        ("c1", "b1", None, "back", "AA", 2),
        ("UNKNOWN_CUSTOMER", None, None, None, "ZZ", 1),
    ]
    SELLERS = [
        ("s2", "1", "west", None, 1),
        ("s9", "9", "new", "DD", 3),
        ("s1", "1", "x", "AA", 1),
    ]
    RESTATED = {
        ("o2", "s1"): "AA -> bb",
        ("o2", "s2"): "UNKNOWN -> bb",
        ("o3", "s2"): "UNKNOWN -> AA",
        ("o4", "s9"): "DD -> UNKNOWN",
        ("o6", "s1"): "AA -> bb",
    }

    @pytest.fixture
    def moves(self, changes) -> tuple:
        return changes(CUSTOMERS, *self.CUSTOMERS), changes(SELLERS, *self.SELLERS)

    def test_only_changed_states_are_restated_and_rescored(
        self, warehouse, original, moves
    ):
        months = {"o2": 202401}
        expected = [
            (*key, months.get(key[0], 202402), ROUTES[key], route)
            for key, route in self.RESTATED.items()
        ]
        assert_rows_equal(restate_routes(warehouse, *moves), expected)
        assert_routes(warehouse, ROUTES | self.RESTATED)
        assert_scored(warehouse)
        assert get_unchanged_months(warehouse, original) == {202403, 202404}
        mtimes_before = get_parquet_mtimes(Path(str(warehouse.fact.table.path)))
        assert restate_routes(warehouse).collect() == []
        assert get_parquet_mtimes(Path(str(warehouse.fact.table.path))) == mtimes_before

    @pytest.mark.parametrize(
        "owner, method, call",
        [(MonthPartitionedTable, "rewrite_months", 1), (Table, "_replace", 3)],
    )
    def test_retry_recovers_from_crash_after_dimension_merge(
        self, warehouse, moves, stop_at, owner, method, call
    ):
        stop_at(owner, method, call)
        with pytest.raises(SimulatedCrash):
            restate_routes(warehouse, *moves)
        assert (
            main(
                [
                    "restate-routes",
                    warehouse.folder,
                    "--sellers",
                    *moves[1].inputFiles(),
                ]
            )
            == 0
        )
        assert_routes(warehouse, ROUTES | self.RESTATED)
        assert not warehouse.fact.table.is_being_rewritten()

    def test_rejects_warehouse_without_dimensions(self, spark, tmp_path):
        with pytest.raises(NotLoaded):
            restate_routes(Warehouse(spark, str(tmp_path)))


class TestLines:
    LINES = [
        ("o2", 2, "p2", "s2", 1.25),
        ("o2", 1, "p1", "s2", 2.0),
        ("o2", 1, "p1", "s2", 2.0),
        ("o5", None, "p9", "s1", None),
        ("o8", 1, "p1", "s2", 99.0),
    ]
    NAMED = ["o2", "o2", "o3", "o5", "O1", "unknown", None]
    RESTATED = [
        ("o2", "s2", 5.25, "fruit", "CC -> BB"),
        ("o3", "UNKNOWN_SELLER", None, None, "UNKNOWN -> AA"),
        ("o5", "s1", None, None, "AA -> UNKNOWN"),
    ]

    @pytest.fixture
    def correct(self, spark, warehouse, exports):
        def apply_correction(
            order_ids=self.NAMED, lines=self.LINES, load_seq=None
        ) -> list[int]:
            ids_df = spark.createDataFrame(
                [(order_id,) for order_id in order_ids], "order_id string"
            ).coalesce(1)
            items_df = spark.createDataFrame(lines, ITEMS.schema).coalesce(1)
            lookup_dfs = exports.products, exports.translations
            return restate_lines(warehouse, ids_df, items_df, *lookup_dfs, load_seq)

        return apply_correction

    def assert_restated(self, warehouse):
        restated_df = warehouse.fact.read().filter("order_id IN ('o2', 'o3', 'o5')")
        columns = [
            "order_id",
            "seller_id",
            "freight_value",
            "primary_category",
            "route",
        ]
        assert_rows_equal(restated_df.select(*columns), self.RESTATED)

    def test_retry_restates_only_requested_orders(
        self, spark, warehouse, original, correct, stop_at
    ):
        stop_at(Table, "_replace", 2)
        with pytest.raises(SimulatedCrash):
            correct()
        assert correct() == [202401, 202402]
        self.assert_restated(warehouse)
        assert_scored(warehouse)
        unaffected_filter = "order_id NOT IN ('o2', 'o3', 'o5')"
        before_df = (
            Warehouse(spark, str(original)).fact.read().filter(unaffected_filter)
        )
        assert_rows_equal(
            warehouse.fact.read().filter(unaffected_filter),
            before_df.collect(),
            tolerance=0,
        )
        assert get_unchanged_months(warehouse, original) == {202403, 202404}

    def test_correction_persists_until_superseded_by_export(
        self, warehouse, exports, correct, changes
    ):
        correct(load_seq=5)
        correct(["o2"], [], load_seq=4)
        canceled_order = (*make_order("o2", "c2", "canceled", "05-01T00 - - - -"), 6)
        OrderRefresh.of_fact(exports, warehouse).merge(changes(ORDERS, canceled_order))
        self.assert_restated(warehouse)

        correct(["o1"], [], load_seq=3)
        load_exports(exports, warehouse, load_seq=4)
        assert correct(["o1"], [], load_seq=3) == []
        self.assert_restated(warehouse)
        assert (
            warehouse.fact.read().filter("order_id = 'o1'").first().freight_value
            == 15.5
        )


def test_reload_keeps_only_newer_changes_after_crash_and_replay(
    spark, warehouse, exports, changes, tmp_path, stop_at
):
    """The warehouse has merged loads 1 and 3 and missed load 2, which the export includes."""
    orders_df = changes(
        ORDERS,
        (*make_order("o1", "c2", "shipped", "01-01T10 - - - -"), 1),
        (*make_order("merged", "c1", "shipped", "06-01T00 - - - -"), 1),
        (*make_order("o8", "c2", "canceled", "03-01T00 - - - -"), 3),
    )
    customers_df = changes(
        CUSTOMERS, ("c1", "b1", None, None, "ZZ", 2), ("c2", "b2", None, None, "NEW", 3)
    )

    def merge_changes(current_exports: Exports, load_filter: str) -> None:
        warehouse.dimensions["dim_customers"].merge(customers_df.filter(load_filter))
        OrderRefresh.of_fact(current_exports, warehouse).merge(
            orders_df.filter(load_filter)
        )

    merge_changes(exports, "load_seq != 2")
    tables = TABLES | {
        "raw_orders": [
            *WORKED_EXAMPLE_TABLES["raw_orders"][:2],
            make_order("missed", "c1", "", "05-01T00 - - - -"),
        ],
        "raw_customers": [
            ("c1", "b1", None, None, "MM"),
            ("c2", "b2", None, None, "BB"),
        ],
    }
    later_exports = Exports.open(spark, sources.write(tmp_path / "later", tables))
    stop_at(MonthPartitionedTable, "overwrite")
    with pytest.raises(SimulatedCrash):
        load_exports(later_exports, warehouse, load_seq=2)
    load_exports(later_exports, warehouse, load_seq=2)

    expected = {
        ("o1", "s1"): "AA -> MM",
        ("o2", "s1"): "AA -> NEW",
        ("o2", "s2"): "CC -> NEW",
        ("o8", "s1"): "AA -> NEW",
        ("missed", "UNKNOWN_SELLER"): "UNKNOWN -> MM",
    }
    assert_routes(warehouse, expected)
    assert warehouse.fact.table.partitions() == {202401, 202403, 202405}
    merge_changes(later_exports, "true")
    assert_routes(warehouse, expected)
    assert_scored(warehouse)
    retained_changes_df = spark.read.parquet(
        f"{warehouse.folder}/fact_deliveries_changes"
    )
    assert_rows_equal(retained_changes_df.select("order_id", "load_seq"), [("o8", 3)])
    updates = {ORDERS: orders_df, CUSTOMERS: customers_df}
    require_no_findings(
        audit_warehouse(warehouse, later_exports, updates, str(tmp_path))
    )


def test_audit_reports_each_discrepancy_and_rerun_overwrites_findings(
    spark, warehouse, original, source, exports, changes, tmp_path
):
    warehouse.fact.table.append(warehouse.fact.in_months([202403]))
    reviews_df = exports.reviews.replace("r1", "r9", "review_id")
    updates = {
        SELLERS: changes(SELLERS, ("s2", None, "west", "cc", 1)),
        ORDERS: changes(ORDERS, (*make_order("o9", "c1", "canceled", "- - - - -"), 1)),
    }
    mtimes_before = get_parquet_mtimes(Path(warehouse.folder))
    dimension = warehouse.dimensions["dim_reviews"].dimension
    current_exports = exports.replacing({dimension.export: reviews_df})
    findings_df = audit_warehouse(warehouse, current_exports, updates, str(tmp_path))
    assert_rows_equal(
        findings_df,
        [
            (
                "dim_sellers",
                "s2",
                None,
                "different",
                1,
                "seller_state,seller_zip_code_prefix",
            ),
            ("dim_reviews", "o1", "r1", "surplus", 1, None),
            ("dim_reviews", "o1", "r9", "missing", 0, None),
            ("fact_deliveries", "o2", "s2", "different", 1, "route,seller_state"),
            ("fact_deliveries", "o3", "s2", "different", 1, "route,seller_state"),
            ("fact_deliveries", "o8", "s1", "repeated", 2, None),
            ("fact_deliveries", "o9", "UNKNOWN_SELLER", "surplus", 1, None),
        ],
    )
    with pytest.raises(AuditFailed, match="fact_deliveries: 2 different"):
        require_no_findings(findings_df)
    assert get_parquet_mtimes(Path(warehouse.folder)) == mtimes_before

    assert (
        main(["audit", source, str(original), str(tmp_path), "--updates", source]) == 0
    )
    assert spark.read.parquet(str(tmp_path / FINDINGS_TABLE)).collect() == []
    assert main(["audit", source, str(tmp_path / "absent"), str(tmp_path)]) == 1
    assert not (tmp_path / "absent").exists()


def test_audit_does_not_shuffle_full_rows_that_match_source(
    warehouse, exports, tmp_path, monkeypatch
):
    compared_counts = []
    side_by_side = audit.side_by_side

    def spy_side_by_side(actual_df, expected_df, key):
        compared_counts.append((actual_df.count(), expected_df.count()))
        return side_by_side(actual_df, expected_df, key)

    monkeypatch.setattr(audit, "side_by_side", spy_side_by_side)
    warehouse.fact.table.append(warehouse.fact.in_months([202403]))
    findings_df = audit_warehouse(warehouse, exports, {}, str(tmp_path))
    assert_rows_equal(
        findings_df, [("fact_deliveries", "o8", "s1", "repeated", 2, None)]
    )
    assert sorted(compared_counts) == [(0, 0), (0, 0), (0, 0), (2, 1)]


def test_period_without_orders_returns_two_headline_metrics(warehouse, tmp_path):
    period = datetime(2024, 4, 1, 0, 0, 1), datetime(2024, 5, 1)
    metrics = refresh_dashboard(warehouse, str(tmp_path / "tiles"), *period)
    assert_rows_equal(
        metrics, [("overall_delay_rate", "all", None), ("freight_efficiency", "all", 0)]
    )
