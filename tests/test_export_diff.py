"""Tests for change data capture (CDC) by diffing two full exports into an incremental load."""

import pytest

from parcelpace.cli import main
from parcelpace.operators.latest import deduplicate_by_key
from parcelpace.plans.star.dimensions import SELLER_DIMENSION
from parcelpace.plans.star.fact import build_fact
from parcelpace.schemas import FACT, ORDERS
from parcelpace.sources.exports import Exports
from parcelpace.storage.paths import SharedPath
from parcelpace.streaming.warehouse import DimensionRefresh, FactRefresh
from parcelpace.warehouse.export_diff import (
    ChangeFeed,
    LoadConflict,
    capture_changes,
    diff_orders,
    find_orders_with_changed_lines,
)
from parcelpace.warehouse.tables import Warehouse
from tests import sources
from tests.comparing import assert_rows_equal
from tests.faults import SimulatedCrash, get_parquet_mtimes


def make_minimal_order(order_id: str | None, customer_id: str | None) -> tuple:
    return (order_id, customer_id, *[None] * 6)


@pytest.fixture
def orders(spark):
    return lambda rows: spark.createDataFrame(list(rows), ORDERS.schema).coalesce(2)


def test_diff_compares_exact_values_using_max_row_per_key(orders):
    cases = {
        "same": (["c"], ["c"], None),
        "nulls": ([None], [None], None),
        "repeated": (["a", "b", None], ["b", "b"], None),
        None: (["a"], ["b"], None),
        "emptied": ([None], [""], "updated"),
        "cleared": (["c"], [None], "updated"),
        "case": (["c"], ["C"], "updated"),
        "padded": (["c"], ["c "], "updated"),
        "form": (["é"], ["é"], "updated"),
        "outranked": (["～"], ["～", "😀"], "updated"),
        "": ([], [None], "inserted"),
        "gone": (["c"], [], "deleted"),
    }
    old_df, new_df = (
        orders(
            make_minimal_order(order_id, customer_id)
            for order_id, case in cases.items()
            for customer_id in case[snapshot_index]
        )
        for snapshot_index in (0, 1)
    )
    expected = [
        (*make_minimal_order(order_id, [None, *new_values][-1]), change_type)
        for order_id, (_, new_values, change_type) in cases.items()
        if change_type
    ]
    assert_rows_equal(diff_orders(old_df, new_df), expected)
    assert diff_orders(new_df, new_df).collect() == []


def test_streaming_changes_matches_full_fact_rebuild(spark, orders, awkward, tmp_path):
    exports = Exports.open(spark, awkward)
    feed_path = str(tmp_path / "feed")
    new_df = orders(sources.generate_skewed_tables(seed=8)["raw_orders"])
    changes_df = capture_changes(exports.orders, new_df, 5, feed_path)
    assert changes_df.select("change_type").distinct().count() == 3
    refreshed_df = FactRefresh(
        exports, Warehouse(spark, str(tmp_path / "warehouse"))
    ).catch_up(feed_path)
    expected_df = build_fact(
        exports.replacing({ORDERS: deduplicate_by_key(new_df, ORDERS.key)})
    )
    assert_rows_equal(refreshed_df.select(*FACT.names), expected_df.collect())


@pytest.mark.parametrize(
    "move", [1, 2, 3], ids=["unmarked", "unpublished", "half published"]
)
def test_load_is_published_exactly_once_after_crash(
    spark, orders, tmp_path, stop_at, settings_for_test, move
):
    settings_for_test({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    feed = ChangeFeed(spark, str(tmp_path))
    rows = [make_minimal_order(f"o{n}", "c") for n in range(40)]
    stop_at(SharedPath, "move_to", move)
    with pytest.raises(SimulatedCrash):
        feed.publish(orders(rows), 3)
    published_mtimes = {
        name: mtime
        for name, mtime in get_parquet_mtimes(tmp_path).items()
        if "/" not in name
    }
    for _ in range(2):
        feed.publish(orders(rows), 3)
        assert published_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
        published_mtimes = get_parquet_mtimes(tmp_path)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(*row, 3) for row in rows])


def test_publish_appends_loads_and_rejects_conflicting_load_seq(
    spark, orders, tmp_path
):
    feed = ChangeFeed(spark, str(tmp_path))
    for load_seq, rows in enumerate(
        [[make_minimal_order("a", "x")], [], [make_minimal_order("a", "y")]], 1
    ):
        feed.publish(orders(rows), load_seq)
    with pytest.raises(LoadConflict):
        feed.publish(orders([make_minimal_order("a", "z")]), 1)
    with pytest.raises(ValueError):
        feed.publish(orders([]), 0)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)),
        [(*make_minimal_order("a", "x"), 1), (*make_minimal_order("a", "y"), 3)],
    )


def test_line_item_diff_respects_duplicates_and_nulls_but_ignores_row_order(
    spark, tmp_path
):
    a = (1, "p", "s", 1.0)
    b = (2, "p", "s", 2.0)
    recategorized_item = (1, "moved", "s", 1.0)
    unchanged_cases = {
        "equal": ([a], [a]),
        "reordered": ([a, b, a], [a, a, b]),
        None: ([a], [b]),
    }
    changed_cases = {
        "repeated twice more": ([a], [a, a, a]),
        "freight swapped": ([a, b], [(1, "p", "s", 2.0), (2, "p", "s", 1.0)]),
        "null shifted": ([(1, None, "x", 1.0)], [(1, "x", None, 1.0)]),
        "only nulls": ([], [(None,) * 4]),
        "emptied": ([a], []),
        "recategorised": ([recategorized_item], [recategorized_item]),
    }

    def build_snapshot(snapshot_index: int, category: str) -> Exports:
        cases = (unchanged_cases | changed_cases).items()
        tables = {
            "raw_order_items": [
                (order_id, *item)
                for order_id, case in cases
                for item in case[snapshot_index]
            ],
            "raw_products": [("p", "cat_a"), ("moved", category)],
            "category_translation": [("cat_a", "fruit")],
        }
        return Exports.open(spark, sources.write(tmp_path / category, tables))

    changed_df = find_orders_with_changed_lines(
        build_snapshot(0, "cat_a"), build_snapshot(1, "cat_b")
    )
    assert_rows_equal(changed_df, [(order_id,) for order_id in changed_cases])


def test_streaming_address_changes_upserts_rows_and_retains_deleted_ids(
    spark, tmp_path
):
    old_rows = [("s1", "1", "x", "AA"), ("s2", "2", "y", "BB"), ("s3", "3", "z", "CC")]
    new_rows = [
        ("s1", "01.0", "x", "AA"),
        ("s2", "9", "y", None),
        ("s2", "2", "y", "AB"),
    ]
    new_rows += [("s4", "none", None, "DD"), (None, "5", "w", "EE")]
    old_path, new_path = (
        sources.write(tmp_path / name, {"raw_sellers": rows})
        for name, rows in (("earlier", old_rows), ("later", new_rows))
    )
    feed_path = str(tmp_path / "feed")
    for _ in range(2):
        assert (
            main(["diff-addresses", "sellers", old_path, new_path, "7", feed_path]) == 0
        )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    job = DimensionRefresh(Exports.open(spark, old_path), warehouse, SELLER_DIMENSION)
    unchanged_rows = [("s1", 1, "x", "AA", 0), ("s3", 3, "z", "CC", 0)]
    assert_rows_equal(
        job.catch_up(feed_path),
        [*unchanged_rows, ("s2", 2, "y", "AB", 7), ("s4", None, None, "DD", 7)],
    )
    assert spark.read.parquet(feed_path).count() == 2
