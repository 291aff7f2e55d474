"""Tests for loading the warehouse, querying it and merging order updates."""

import logging
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelpace.catalog import render_sql
from parcelpace.operators.joins import MAX_PUSHDOWN_VALUES
from parcelpace.plans.quality import gate
from parcelpace.plans.star.dimensions import SELLER_DIMENSION
from parcelpace.plans.star.fact import build_fact
from parcelpace.reports.dashboard import refresh_dashboard
from parcelpace.risk.features import StateEncoding
from parcelpace.risk.model import DelayModel
from parcelpace.risk.scoring import train
from parcelpace.schemas import FACT, ORDERS, SELLERS, SchemaMismatch
from parcelpace.sources.exports import Exports, MissingExport
from parcelpace.storage.paths import SharedPath
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import Table
from parcelpace.streaming.warehouse import DimensionRefresh
from parcelpace.warehouse.history import ModelHistory, order_history
from parcelpace.warehouse.load import load_exports, load_without_validation
from parcelpace.warehouse.monthly import SORT_ORDER, MonthPartitionedTable
from parcelpace.warehouse.refresh import OrderRefresh
from parcelpace.warehouse.tables import NotAQuery, Warehouse, with_null_probability
from tests import sources
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.faults import SimulatedCrash, get_parquet_mtimes, count_scanned_rows
from tests.sources import WORKED_EXAMPLE_TABLES, make_order


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, worked) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    load_exports(Exports.open(spark, worked), warehouse)
    return warehouse


def make_exports(spark, base_dir: Path, **tables) -> Exports:
    return Exports.open(
        spark, sources.write(base_dir / "source", WORKED_EXAMPLE_TABLES | tables)
    )


def assert_tables_equal(actual: Warehouse, expected: Warehouse) -> None:
    for actual_df, expected_df in zip(actual.read(), expected.read()):
        assert_rows_equal(actual_df, expected_df.collect(), tolerance=0)


class TestGate:
    @pytest.mark.parametrize(
        "ids, passed",
        [
            ([], True),
            ([None], True),
            ([None, None], False),
            (["a", "a"], False),
            (["a", "A", "a "], True),
        ],
    )
    def test_ids_must_be_unique(self, spark, ids, passed):
        orders_df = spark.createDataFrame(
            [(i, *[None] * 7) for i in ids], ORDERS.schema
        )
        assert gate.assess_order_quality(orders_df).first().passed is passed

    def test_delivery_before_purchase_only_logs_warning(self, spark, worked, caplog):
        with caplog.at_level(logging.WARNING, "parcelpace"):
            assert gate.enforce_quality_gate(Exports.open(spark, worked).orders) == (
                7,
                7,
                1,
                True,
            )
        assert caplog.messages == ["orders delivered before their purchase: 1"]

    def test_failed_quality_gate_writes_nothing(self, spark, tmp_path, warehouse):
        exports = make_exports(
            spark, tmp_path, raw_orders=WORKED_EXAMPLE_TABLES["raw_orders"] * 2
        )
        with pytest.raises(gate.QualityGateFailed):
            load_exports(exports, warehouse)
        assert not Path(warehouse.folder).exists()

    def test_missing_export_writes_nothing(self, spark, tmp_path, warehouse):
        sources.write_rows(
            tmp_path / "raw_orders.parquet",
            ORDERS.schema,
            WORKED_EXAMPLE_TABLES["raw_orders"],
        )
        with pytest.raises(MissingExport):
            load_exports(Exports.open(spark, str(tmp_path)), warehouse)
        assert not Path(warehouse.folder).exists()

    def test_rejects_missing_column(self, spark, tmp_path):
        pq.write_table(
            pa.table({"seller_id": ["s1"]}), tmp_path / "raw_sellers.parquet"
        )
        with pytest.raises(SchemaMismatch, match="seller_state"):
            Exports.open(spark, str(tmp_path), check_columns=True)[SELLERS]

    def test_quarantine_overwrites_previous_run(self, spark, worked, tmp_path):
        orders_df = Exports.open(spark, worked).orders
        valid_df, rejected_df = gate.quarantine(orders_df, str(tmp_path))
        assert (valid_df.count(), [row.order_id for row in rejected_df.collect()]) == (
            6,
            ["o6"],
        )
        valid_df, rejected_df = gate.quarantine(
            orders_df.filter("order_id = 'o1'"), str(tmp_path)
        )
        assert (valid_df.count(), rejected_df.count()) == (1, 0)


class TestLoad:
    def test_only_delivered_orders_are_scored(self, loaded):
        unscored_df = loaded.fact.read().filter("predicted_delay_probability IS NULL")
        assert_rows_equal(unscored_df.select("order_id"), [("o4",), ("o5",)])

    def test_retry_after_crash_is_idempotent(
        self, spark, worked, warehouse, loaded, stop_at
    ):
        stop_at(MonthPartitionedTable, "overwrite")
        with pytest.raises(SimulatedCrash):
            load_exports(Exports.open(spark, worked), warehouse)
        for _ in range(2):
            load_exports(Exports.open(spark, worked), warehouse)
            assert_tables_equal(warehouse, loaded)

    def test_new_export_upserts_dimensions_and_overwrites_fact(
        self, spark, worked, tmp_path, warehouse
    ):
        load_without_validation(Exports.open(spark, worked), warehouse)
        february_orders = WORKED_EXAMPLE_TABLES["raw_orders"][2:]
        updated_sellers = [("s1", "200", "centre", "AA")]
        new_exports = make_exports(
            spark, tmp_path, raw_orders=february_orders, raw_sellers=updated_sellers
        )
        load_without_validation(new_exports, warehouse)
        expected_sellers = [("s1", 200, "centre", "AA"), ("s2", 300, "west", "CC")]
        assert_rows_equal(warehouse.read().dim_sellers, expected_sellers)
        assert warehouse.fact.table.partitions() == {202402}

    def test_reloading_export_preserves_merged_changes(self, spark, worked, warehouse):
        sellers = warehouse.dimensions["dim_sellers"]
        export_df = Exports.open(spark, worked).sellers
        sellers.merge(
            spark.createDataFrame([("s1", None, None, "ZZ", 2)], SELLERS.change_schema)
        )
        sellers.merge(
            spark.createDataFrame(
                [("s1", "1", "older", "ZZ", 1)], SELLERS.change_schema
            )
        )
        sellers.load(export_df)
        assert_rows_equal(
            sellers.read(), [("s1", None, None, "ZZ", 2), ("s2", 300, "west", "CC", 0)]
        )


class TestLayout:
    def test_files_are_partitioned_by_month_and_sorted(
        self, spark, awkward, warehouse, settings_for_test
    ):
        settings_for_test({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        warehouse.fact.write_months(
            with_null_probability(build_fact(Exports.open(spark, awkward)))
        )
        month_dirs = list(Path(str(warehouse.fact.table.path)).glob("purchase_month=*"))
        assert max(len(get_parquet_mtimes(month_dir)) for month_dir in month_dirs) > 1
        for month_dir in month_dirs:
            tables = [
                pq.ParquetFile(month_dir / name).read()
                for name in sorted(get_parquet_mtimes(month_dir))
            ]
            keys = [
                tuple(row[name] for name in SORT_ORDER)
                for t in tables
                for row in t.to_pylist()
            ]
            assert keys == sorted(keys)
            assert {f"purchase_month={key[2]:%Y%m}" for key in keys} == {month_dir.name}

    def test_small_order_lookup_scans_only_matching_partitions(
        self, spark, marketplace, warehouse
    ):
        fact = warehouse.fact
        fact.overwrite(
            with_null_probability(build_fact(Exports.open(spark, marketplace)))
        )
        stored_rows = fact.read().select("order_id", "purchase_month").collect()
        order_id, month = stored_rows[0]
        matched_df = fact.rows_of(
            spark.createDataFrame([(order_id,), ("8",)], "order_id string")
        )
        assert len(matched_df.collect()) == stored_rows.count((order_id, month))
        assert count_scanned_rows(matched_df) == sum(
            row.purchase_month == month for row in stored_rows
        )
        assert (
            fact.rows_of(fact.read()).count() == len(stored_rows) > MAX_PUSHDOWN_VALUES
        )

    def test_date_range_filter_prunes_partitions(self, loaded, capsys):
        period_df = loaded.fact.purchased_between(
            datetime(2024, 2, 1), datetime(2024, 2, 6, 23)
        )
        assert_rows_equal(period_df.select("order_id"), [("o3",), ("o4",)])
        period_df.explain("formatted")
        plan = capsys.readouterr().out
        assert re.search(r"PartitionFilters: .*purchase_month#\d+ >= 202402", plan)


class TestSql:
    def test_new_warehouse_has_empty_tables_with_expected_schemas(
        self, warehouse, loaded
    ):
        for name, loaded_df in loaded.read()._asdict().items():
            empty_df = warehouse.sql(f"SELECT * FROM {name}")
            assert (empty_df.dtypes, empty_df.count()) == (loaded_df.dtypes, 0)

    def test_queries_accept_parameters_and_are_read_only(self, loaded):
        mtimes = get_parquet_mtimes(Path(loaded.folder))
        query = """
            SELECT count(*) FROM fact_deliveries JOIN dim_sellers USING (seller_id)
            WHERE seller_city = :city
        """
        assert [
            loaded.sql(query, city=city).first()[0] for city in ("east", "west")
        ] == [3, 2]
        assert get_parquet_mtimes(Path(loaded.folder)) == mtimes

    @pytest.mark.parametrize(
        "statement",
        [
            "INSERT INTO fact_deliveries SELECT * FROM fact_deliveries",
            "INSERT OVERWRITE dim_sellers SELECT * FROM dim_sellers",
            "WITH f AS (SELECT * FROM fact_deliveries) INSERT INTO fact_deliveries SELECT * FROM f",
            "FROM fact_deliveries INSERT INTO fact_deliveries SELECT *",
            "CREATE TABLE copy AS SELECT * FROM fact_deliveries",
            "DROP VIEW dim_sellers",
        ],
    )
    def test_rejects_dml_and_ddl_statements(self, loaded, statement):
        mtimes = get_parquet_mtimes(Path(loaded.folder))
        with pytest.raises(NotAQuery):
            loaded.sql(statement)
        assert get_parquet_mtimes(Path(loaded.folder)) == mtimes

    def test_query_preserves_sort_order(self, loaded):
        query = "WITH s AS (SELECT seller_id FROM dim_sellers) SELECT * FROM s ORDER BY 1 DESC;"
        assert [row.seller_id for row in loaded.sql(query).collect()] == ["s2", "s1"]

    def test_streamed_changes_are_visible_in_files_and_catalog(
        self, spark, worked, warehouse
    ):
        job = DimensionRefresh(Exports.open(spark, worked), warehouse, SELLER_DIMENSION)
        job.seed()
        warehouse.register("streamed")
        changes = [("s1", "1", "moved", "ZZ", 1), ("s9", "9", "new", "ZZ", 1)]
        job.apply(spark.createDataFrame(changes, SELLERS.change_schema), 0)
        spark.catalog.refreshTable("streamed.dim_sellers")
        parquet_df = spark.read.parquet(f"{warehouse.folder}/dim_sellers")
        for df in (parquet_df, spark.table("streamed.dim_sellers")):
            expected = [("s1", "moved"), ("s2", "west"), ("s9", "new")]
            assert_rows_equal(df.select("seller_id", "seller_city"), expected)

    def test_catalog_tables_match_stored_tables(self, spark, worked, warehouse):
        warehouse.register("operations")
        assert spark.table("operations.fact_deliveries").count() == 0
        load_without_validation(Exports.open(spark, worked), warehouse)
        warehouse.register("operations")
        for name, df in warehouse.read()._asdict().items():
            assert_rows_equal(
                spark.table(f"operations.{name}").select(*df.columns), df.collect()
            )


def test_dashboard_filters_by_period_and_cleans_up_scratch_tables(
    spark, loaded, tmp_path
):
    checkpoint_dir = ScratchSpace(spark).folder.parent
    entries_before = {path.name for path in checkpoint_dir.glob("*")}
    refresh_dashboard(loaded, str(tmp_path), start=datetime(2024, 2, 1))
    assert {path.name for path in checkpoint_dir.glob("*")} == entries_before
    trend_df = spark.read.parquet(str(tmp_path / "monthly_delay_trend"))
    assert_rows_equal(trend_df, [(202402, 2, 0, 0.0)])


def test_dashboard_limits_replicated_order_rows_per_task(
    spark, loaded, tmp_path, monkeypatch
):
    df_cls, calls = type(spark.range(0)), []
    original_repartition = df_cls.repartition
    monkeypatch.setattr(
        "parcelpace.plans.delays.rates._COPIES_PER_TASK", 1, raising=False
    )
    monkeypatch.setattr(
        df_cls,
        "repartition",
        lambda *args: calls.append(args[1:]) or original_repartition(*args),
    )
    refresh_dashboard(loaded, str(tmp_path))
    (n_tasks,) = (call_args[0] for call_args in calls if "order_id" in call_args)
    assert n_tasks >= 4 * 6
    trend_df = spark.read.parquet(str(tmp_path / "monthly_delay_trend"))
    assert_rows_equal(trend_df, [(202401, 2, 1, 50.0), (202402, 2, 0, 0.0)])


def test_history_keeps_every_version(spark, tmp_path):
    versions = [(*WORKED_EXAMPLE_TABLES["raw_orders"][0], 1)] * 2 + [(None,) * 8 + (2,)]
    for _ in range(2):
        batch_df = spark.createDataFrame(versions, ORDERS.change_schema)
        order_history(spark, str(tmp_path)).append(
            batch_df.select(*batch_df.columns[::-1])
        )
    assert_rows_equal(order_history(spark, str(tmp_path)).read(), versions * 2)


def test_partially_saved_model_is_ignored_and_its_version_reused(
    spark, tmp_path, stop_at
):
    history = ModelHistory(spark, str(tmp_path))
    first, second = (
        DelayModel(StateEncoding({"seller_state": [s]}), None) for s in ("AA", "BB")
    )
    assert history.latest() is None
    history.add(first)
    stop_at(SharedPath, "rename")
    with pytest.raises(SimulatedCrash):
        history.add(second)
    assert history.latest() == first
    history.add(second)
    assert history.latest() == second
    assert len(list((tmp_path / "delay_models").iterdir())) == 2


class TestOrderRefresh:
    ORDERS = [
        *WORKED_EXAMPLE_TABLES["raw_orders"],
        make_order("o8", "c1", "shipped", "03-01T00 - - - 03-09T00"),
        make_order("o9", "c1", "shipped", "04-01T00 - - - 04-09T00"),
    ]
    CHANGES = [
        (*make_order("o8", "c2", "delivered", "05-01T00 - - 05-10T00 05-09T00"), 2),
        (*make_order("o8", "c1", "shipped", "06-01T00 - - - 06-09T00"), 1),
        (*make_order("o3", "c1", "canceled", "- - - - -"), 1),
        (*make_order(None, "c1", "shipped", "07-01T00 - - - -"), 1),
    ]

    @pytest.fixture
    def source(self, tmp_path) -> str:
        tables = WORKED_EXAMPLE_TABLES | {
            "raw_orders": self.ORDERS,
            "order_updates": self.CHANGES,
        }
        return sources.write(tmp_path / "source", tables)

    @pytest.fixture
    def changes(self, spark, source):
        return spark.read.parquet(f"{source}/order_updates.parquet")

    def refresh(self, spark, source, warehouse, model=None) -> OrderRefresh:
        refresh = OrderRefresh.of_fact(Exports.open(spark, source), warehouse, model)
        refresh.seed()
        return refresh

    def assert_current(self, warehouse, source):
        stored_df = warehouse.fact.read().select(*FACT.names)
        assert_matches_sql(stored_df, source, render_sql("incremental_refresh"))

    def test_provided_model_scores_delivered_orders(
        self, spark, source, changes, warehouse
    ):
        self.refresh(
            spark, source, warehouse, train(Exports.open(spark, source))
        ).merge(changes)
        scored_df = warehouse.fact.read().filter(
            "predicted_delay_probability BETWEEN 0 AND 1"
        )
        assert {row.order_id for row in scored_df.collect()} == {"o1", "o2", "o6", "o8"}

    def test_new_export_supersedes_changes_up_to_its_load_seq(
        self, spark, source, warehouse, tmp_path
    ):
        def merge(*changes: tuple) -> list[int]:
            changes_df = spark.createDataFrame(changes, ORDERS.change_schema)
            return self.refresh(spark, source, warehouse).merge(changes_df)

        stale_change = (
            *make_order("o2", "c1", "shipped", "06-01T00 - - - 06-09T00"),
            2,
        )
        newer_change = (*make_order("o1", "c1", "canceled", "01-05T00 - - - -"), 3)
        invalid_change = (
            *make_order("o4", "c1", "delivered", "02-05T00 - - 02-01T00 -"),
            3,
        )
        merge(stale_change, newer_change, invalid_change)
        seller_changes = [("s1", "1", "old", "ZZ", 2), ("s2", "2", "new", "ZZ", 3)]
        sellers = warehouse.dimensions["dim_sellers"]
        sellers.merge(spark.createDataFrame(seller_changes, SELLERS.change_schema))

        new_exports = make_exports(spark, tmp_path / "later")
        load_exports(new_exports, warehouse, quarantine=True, load_seq=2)
        assert merge(stale_change) == []
        statuses = dict(
            warehouse.fact.read().select("order_id", "order_status").collect()
        )
        assert (statuses["o1"], statuses["o2"]) == ("canceled", "delivered")
        assert "o4" not in statuses
        assert warehouse.fact.table.partitions() == {202401, 202402}
        cities_df = sellers.read().select("seller_id", "seller_city")
        assert_rows_equal(cities_df, [("s1", "east"), ("s2", "new")])
