"""Incremental hourly load based on the diff between consecutive full exports.

A full load joins, scores, sorts and writes the entire history, even though little of it changes in
an hour. This job diffs the two exports and rebuilds only the affected orders.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.comparison import prune_unchanged_keys
from parcelpace.operators.reshaping import empty_dataframe, union_by_name
from parcelpace.plans.quality import gate
from parcelpace.plans.star.dimensions import DIMENSIONS
from parcelpace.risk.model import DelayModel
from parcelpace.schemas import LOAD_SEQ, ORDERS, TEXT, schema_of
from parcelpace.session import run_concurrently
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import Table
from parcelpace.warehouse.export_diff import (
    DELETED,
    LoadConflict,
    diff_dimension,
    diff_orders,
    find_orders_with_changed_lines,
)
from parcelpace.warehouse.refresh import (
    OrderRefresh,
    get_changes_up_to,
    delete_superseded_changes,
)
from parcelpace.warehouse.restatement import restate_routes
from parcelpace.warehouse.tables import DimensionTable, Warehouse

_ORDER_ID_SCHEMA = schema_of({"order_id": TEXT})


def merge_export(
    earlier: Exports,
    later: Exports,
    warehouse: Warehouse,
    load_seq: int,
    model: DelayModel | None = None,
) -> None:
    """Incrementally update a warehouse from its last export, ``earlier``, to ``later``.

    The four tables end up with the same rows as after ``load_exports`` without quarantine.
    ``later`` includes and supersedes order changes, address changes and line item corrections up to
    ``load_seq``; newer ones are retained. Unlike a full load, only affected buckets and month
    partitions are rewritten, unchanged dimension rows keep their load sequence number, and the
    model is not refitted. Rebuilt rows are scored with ``model`` or the last full load's model.

    A missing export, a failed quality gate or a ``load_seq`` below the export watermark raises
    before anything is written. Retrying an interrupted run produces the same tables as a clean run.
    """
    warehouse.require_loaded(*DIMENSIONS)
    if load_seq < (watermark := warehouse.fact.exported.load_seq()):
        raise LoadConflict(
            f"{warehouse.folder} already holds the export of load {watermark}"
        )
    earlier.require_all()
    later.require_all()
    gate.enforce_quality_gate(later.orders)

    # Persist the ids first: deleting superseded changes loses track of the orders they affected.
    stale_orders = Table(
        warehouse.spark, warehouse.folder, "orders_to_rebuild", _ORDER_ID_SCHEMA
    )

    def record_stale_orders() -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            stale_orders.append(
                _find_stale_orders(earlier, later, warehouse, load_seq, scratch)
            )

    tables = warehouse.dimensions.values()
    dimension_loads = (
        partial(_load_changed_rows, table, later, load_seq) for table in tables
    )
    run_concurrently(warehouse.spark, [record_stale_orders, *dimension_loads])

    warehouse.fact.exported.advance(load_seq)
    delete_superseded_changes(warehouse.fact, load_seq)
    warehouse.corrections.supersede(load_seq)
    OrderRefresh.of_fact(later, warehouse, model).rebuild(stale_orders.read())
    stale_orders.overwrite(empty_dataframe(warehouse.spark, _ORDER_ID_SCHEMA))
    restate_routes(warehouse, model=model)


def _find_stale_orders(
    earlier: Exports,
    later: Exports,
    warehouse: Warehouse,
    load_seq: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ids of orders that differ between the exports or have a superseded change."""
    orders = (
        snapshot.orders.select(*ORDERS.schema.names) for snapshot in (earlier, later)
    )
    affected = (
        diff_orders(*prune_unchanged_keys(*orders, ORDERS.key, scratch)),
        find_orders_with_changed_lines(earlier, later),
        get_changes_up_to(warehouse.fact, load_seq),
        warehouse.corrections.read().filter(F.col(LOAD_SEQ) <= load_seq),
    )
    return union_by_name(df.select("order_id") for df in affected).distinct()


def _load_changed_rows(table: DimensionTable, exports: Exports, load_seq: int) -> None:
    """Upsert the export's new and changed rows into the dimension table."""
    dimension = table.dimension
    incoming = dimension.convert(exports[dimension.export]).select(
        *dimension.schema.names
    )
    with ScratchSpace(incoming.sparkSession) as scratch:
        pruned_snapshots = prune_unchanged_keys(
            table.read(), incoming, dimension.key, scratch
        )
        changes = diff_dimension(*pruned_snapshots, dimension)
        table.load(
            scratch.materialize(changes.filter(F.col("change_type") != DELETED)),
            load_seq,
        )
