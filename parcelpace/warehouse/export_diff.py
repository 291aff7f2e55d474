"""Change data capture (CDC) for sources that only provide full exports.

The diff of two consecutive exports is published as one numbered load. It has the same layout as
any other incremental load, so the refresh jobs can merge it instead of running a full reload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.populations import all_not_null
from parcelpace.operators.comparison import (
    rows_differ,
    side_by_side,
    find_mismatched_keys,
)
from parcelpace.operators.joins import prefiltered_semi_join
from parcelpace.operators.reshaping import empty_dataframe, union_by_name
from parcelpace.plans.star.dimensions import AddressDimension, Dimension
from parcelpace.plans.star.fact import translate_product_categories
from parcelpace.schemas import ITEMS, ORDERS, PRODUCTS, Export
from parcelpace.sources.exports import Exports
from parcelpace.storage.paths import SharedPath
from parcelpace.storage.scratch import materialize
from parcelpace.warehouse.tables import with_load_seq

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


class LoadConflict(RuntimeError):
    """Raised when a ``load_seq`` is reused for different rows or is below the export watermark."""


def diff_orders(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the later version and ``change_type`` of each order that differs between two exports.

    A deleted order becomes a tombstone containing only its id. The fact table excludes orders with
    no purchase timestamp, so merging the tombstone removes the order's deliveries. Comparisons are
    exact and null-safe. Rows with a null id are ignored, and duplicate ids within an export are
    resolved by taking the greatest row.
    """
    has_id = all_not_null("order_id")
    snapshots = (
        orders.select(*ORDERS.schema.names).filter(has_id)
        for orders in (earlier, later)
    )
    changed = side_by_side(*snapshots, ORDERS.key).filter(rows_differ())
    return changed.select("order_id", "new.*", _change_type())


def diff_dimension(
    earlier: DataFrame, later: DataFrame, dimension: Dimension
) -> DataFrame:
    """Diff two snapshots like ``diff_orders``, after converting both to the dimension's schema.

    Either input may be an export or a stored dimension. Values are compared in the dimension's
    types, so a formatting difference in a zip code does not count as a change.
    """
    columns = [*dimension.key, *dimension.tie_break]
    has_key = all_not_null(*dimension.key)
    snapshots = (
        dimension.convert(df).select(*columns).filter(has_key)
        for df in (earlier, later)
    )
    changed = side_by_side(*snapshots, dimension.key).filter(rows_differ())
    changed = changed.select(*dimension.key, "new.*", _change_type())
    return changed.select(*dimension.schema.names, "change_type")


def find_orders_with_changed_lines(earlier: Exports, later: Exports) -> DataFrame:
    """Return each ``order_id`` with changed line items or a product whose category changed.

    Line items are reduced to one hash per order, which avoids joining the two sets of items or
    shuffling them in full.
    """
    snapshots = earlier, later
    items = [
        snapshot.items.select(*ITEMS.schema.names).dropna(subset="order_id")
        for snapshot in snapshots
    ]
    categories = (
        translate_product_categories(snapshot.products, snapshot.translations).dropna()
        for snapshot in snapshots
    )
    recategorised = side_by_side(*categories, PRODUCTS.key).filter(rows_differ())
    affected = find_mismatched_keys(*items, ORDERS.key), prefiltered_semi_join(
        items[1], recategorised, PRODUCTS.key
    )
    return union_by_name(df.select("order_id") for df in affected).distinct()


def _change_type() -> Column:
    change_type = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnull("new"), DELETED)
        .otherwise(UPDATED)
    )
    return change_type.alias("change_type")


class ChangeFeed:
    """An append-only Parquet folder of an export's changes, with each load published exactly once.

    A load is written to a staging folder and then moved into the feed one file at a time. Published
    files are never renamed or modified, so a streaming reader consumes each row once.
    """

    def __init__(self, spark: SparkSession, folder: str, export: Export = ORDERS):
        self._spark = spark
        self._export = export
        self._folder = SharedPath(spark, folder)

    def publish(self, changes: DataFrame, load_seq: int) -> None:
        """Publish full rows as one load, or resume an interrupted publish.

        Reusing ``load_seq`` for different rows raises ``LoadConflict``, because readers may have
        already consumed the original load.
        """
        if load_seq < 1:
            raise ValueError("loads are numbered from 1")
        columns = (
            F.col(field.name).cast(field.dataType) for field in self._export.schema
        )
        df = with_load_seq(changes.select(*columns), load_seq)
        prefix = f"load-{load_seq:019d}"
        staging = self._folder / "_loads" / prefix
        success_marker = staging / "_WRITTEN"
        part_pattern = "part-*.parquet"
        if not success_marker.exists():
            df.hint("rebalance").write.mode("overwrite").parquet(str(staging))
            success_marker.write_once()
        elif self._differ(
            df, [*staging.glob(part_pattern), *self._folder.glob(f"{prefix}-*")]
        ):
            raise LoadConflict(f"{self._folder} already has another load {load_seq}")
        for file in staging.glob(part_pattern):
            file.move_to(self._folder / f"{prefix}-{file.name}")

    def _differ(self, df: DataFrame, files: list[SharedPath]) -> bool:
        reader = self._spark.read.schema(self._export.change_schema)
        stored = (
            reader.parquet(*map(str, files))
            if files
            else empty_dataframe(self._spark, df.schema)
        )
        return (
            not side_by_side(stored, df, self._export.key)
            .filter(rows_differ())
            .isEmpty()
        )


def capture_changes(
    earlier: DataFrame, later: DataFrame, load_seq: int, target: str
) -> DataFrame:
    """Publish the diff of two order exports as one load in ``target``, and return it."""
    changes = materialize(diff_orders(earlier, later))
    ChangeFeed(changes.sparkSession, target).publish(changes, load_seq)
    return changes


def capture_address_changes(
    earlier: DataFrame,
    later: DataFrame,
    address: AddressDimension,
    load_seq: int,
    target: str,
) -> DataFrame:
    """Publish the diff of two customer or two seller exports as one load, and return it.

    Deletes are returned but not published. Historical orders still reference ids that were dropped
    from the export, so the dimension must retain them.
    """
    changes = materialize(diff_dimension(earlier, later, address.dimension))
    feed = ChangeFeed(changes.sparkSession, target, address.dimension.export)
    feed.publish(changes.filter(F.col("change_type") != DELETED), load_seq)
    return changes
