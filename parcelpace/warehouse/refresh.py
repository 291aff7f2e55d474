"""Incrementally merge new and corrected orders into stored deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.operators.joins import (
    anti_join,
    prefiltered_semi_join,
    prefiltered_anti_join,
)
from parcelpace.operators.latest import deduplicate_by_key
from parcelpace.plans.star.dimensions import ADDRESS_DIMENSIONS
from parcelpace.plans.star.fact import build_fact, filter_exports_by_orders
from parcelpace.risk.model import DelayModel
from parcelpace.schemas import LOAD_SEQ, ORDERS
from parcelpace.sources.exports import Exports
from parcelpace.storage.keyed import KeyedTable
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.warehouse.monthly import MonthPartitionedTable
from parcelpace.warehouse.tables import Warehouse, with_delay_probability


def open_order_versions_table(
    spark: SparkSession, folder: str, name: str
) -> KeyedTable:
    """Open a table of each order's latest version by ``load_seq``; the greatest row breaks ties."""
    return KeyedTable(spark, folder, name, ORDERS.change_schema, ORDERS.key, LOAD_SEQ)


def _open_order_changes_table(target: MonthPartitionedTable) -> KeyedTable:
    """Open the table of each order's latest change, stored alongside ``target``.

    A separate table is needed because delivery rows do not record their load, and an order without
    a purchase timestamp has no delivery rows. It holds only changes that the export does not yet
    include, and these take precedence over the export.
    """
    table = target.table
    return open_order_versions_table(
        table.spark, str(table.path.parent), f"{table.name}_changes"
    )


def get_changes_up_to(target: MonthPartitionedTable, load_seq: int) -> DataFrame:
    """Return the merged order changes that an export at ``load_seq`` would supersede."""
    return _open_order_changes_table(target).read().filter(F.col(LOAD_SEQ) <= load_seq)


def delete_superseded_changes(target: MonthPartitionedTable, load_seq: int) -> None:
    """Delete order changes at or below ``load_seq``, since the export already includes them."""
    _open_order_changes_table(target).discard(F.col(LOAD_SEQ) <= load_seq)


def with_merged_changes(exports: Exports, target: MonthPartitionedTable) -> Exports:
    """Return the exports with the merged changes from ``target`` upserted into their orders."""
    changes_table = _open_order_changes_table(target)
    if changes_table.is_unused():
        return exports
    changed = changes_table.read().drop(LOAD_SEQ)
    unchanged = prefiltered_anti_join(exports.orders, changed, ORDERS.key)
    return exports.replacing({ORDERS: unchanged.unionByName(changed)})


def _with_stored_addresses(exports: Exports, warehouse: Warehouse) -> Exports:
    """Override exported customer and seller states with the warehouse's values where present."""
    overrides = {}
    for (dimension, state_column, _), referencing_df in zip(
        ADDRESS_DIMENSIONS, (exports.orders, exports.items)
    ):
        table = warehouse.dimensions[dimension.name].table
        if not table.is_unused():
            stored = table.rows_for(referencing_df).select(*dimension.key, state_column)
            unmatched = anti_join(exports[dimension.export], stored, dimension.key)
            overrides[dimension.export] = stored.union(
                unmatched.select(*stored.columns)
            )
    return exports.replacing(overrides)


class OrderRefresh:
    """Keeps a monthly table in sync with ``build_fn`` applied to the latest version of each order.

    Changes to only addresses or line items trigger no rebuild here; ``restatement`` handles those.
    """

    def __init__(
        self,
        exports: Exports,
        target: MonthPartitionedTable,
        build_fn: Callable[[Exports], DataFrame],
    ):
        self._exports = exports
        self._target = target
        self._build = build_fn
        self._changes = _open_order_changes_table(target)

    @classmethod
    def of_fact(
        cls, exports: Exports, warehouse: Warehouse, model: DelayModel | None = None
    ) -> OrderRefresh:
        """Create a refresh for the fact table, scored by default with the last full load's model.

        The model is never refitted here, since each month would end up scored by a different model.
        If no model is available, the delay probability stays null. The warehouse's addresses and
        line item corrections take precedence over the exports.
        """
        model = model or warehouse.models.latest()

        def build_scored_fact(current_exports: Exports) -> DataFrame:
            fact = build_fact(_with_stored_addresses(current_exports, warehouse))
            return with_delay_probability(model, warehouse.with_corrected_lines(fact))

        return cls(exports, warehouse.fact, build_scored_fact)

    def seed(self) -> None:
        """Build the table from the exported orders, unless it has already been loaded."""
        if not self._target.is_loaded():
            orders = deduplicate_by_key(self._exports.orders, ORDERS.key)
            current_exports = with_merged_changes(
                self._exports.replacing({ORDERS: orders}), self._target
            )
            self._target.overwrite(self._build(current_exports))

    def merge(self, changes: DataFrame) -> list[int]:
        """Merge order changes, which may arrive out of sequence, and return the months rewritten.

        Only the changed orders are rebuilt. The merge is idempotent, even after a partial failure.
        """
        changes = self._target.exported.unseen(changes)
        self._changes.merge(changes)
        return self._replace(self._changes.rows_for(changes).drop(LOAD_SEQ))

    def rebuild(self, order_ids: DataFrame) -> list[int]:
        """Rebuild the given orders, and return the months rewritten.

        Orders absent from both the exports and the merged changes are deleted.
        """
        order_keys = order_ids.select(*ORDERS.key)
        current_orders = with_merged_changes(self._exports, self._target).orders
        matched = prefiltered_semi_join(current_orders, order_keys, ORDERS.key)
        # Id-only rows act as tombstones: deduplication prefers any real version of the order,
        # and a remaining tombstone produces no delivery rows.
        versions = matched.unionByName(order_keys, allowMissingColumns=True)
        return self._replace(deduplicate_by_key(versions, ORDERS.key))

    def _replace(self, orders: DataFrame) -> list[int]:
        with ScratchSpace(orders.sparkSession) as scratch:
            orders = scratch.materialize(orders)
            deliveries = self._build(
                filter_exports_by_orders(self._exports, orders, scratch)
            )
            return self._target.replace_orders(orders, deliveries)
