"""Restate the fact table for address changes and order line corrections, without the exports.

Each job persists its changes first and then reconciles the fact table with the stored state. A
retry therefore recovers from a failure between the two steps, and changes can be applied in any
order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.labels import fill_unknown, route
from parcelpace.operators.joins import skew_join
from parcelpace.operators.key_filter import KeyFilter
from parcelpace.operators.reshaping import union_by_name
from parcelpace.plans.star.dimensions import (
    ADDRESS_DIMENSIONS,
    SELLER_DIMENSION,
    AddressDimension,
)
from parcelpace.plans.star.fact import aggregate_shipments, with_category
from parcelpace.risk.model import DelayModel
from parcelpace.schemas import FACT, MONTH
from parcelpace.session import run_concurrently
from parcelpace.storage.scratch import ScratchSpace, materialize
from parcelpace.warehouse.monthly import get_purchase_months
from parcelpace.warehouse.tables import Warehouse, with_delay_probability


def restate_routes(
    warehouse: Warehouse,
    customer_changes: DataFrame | None = None,
    seller_changes: DataFrame | None = None,
    model: DelayModel | None = None,
) -> DataFrame:
    """Merge address changes into the dimensions, then update the fact table's states and routes.

    Also picks up changes that other jobs have merged into the dimensions. A customer or seller with
    a placeholder id keeps its state. Only month partitions with restated rows are rewritten. Those
    rows are rescored with ``model`` or the last load's model; without either, their probability is
    null.

    Returns ``order_id``, ``seller_id``, ``purchase_month``, ``old_route`` and ``new_route`` for each
    row whose customer or seller state was changed by this call.
    """
    warehouse.require_loaded(*(address.dimension for address in ADDRESS_DIMENSIONS))
    warehouse.fact.table.recover()
    with ScratchSpace(warehouse.spark) as scratch:

        def merge_and_find_stale_ids(
            address: AddressDimension, changes: DataFrame | None
        ) -> DataFrame:
            dimension = warehouse.dimensions[address.dimension.name]
            if changes is not None:
                dimension.merge(changes)
            return scratch.materialize(
                _find_stale_addresses(warehouse.fact.read(), dimension.read(), address)
            )

        address_changes = zip(ADDRESS_DIMENSIONS, (customer_changes, seller_changes))
        stale_dfs = run_concurrently(
            warehouse.spark,
            (partial(merge_and_find_stale_ids, *args) for args in address_changes),
        )
        months = get_purchase_months(
            union_by_name(
                stale_df.select(F.explode(MONTH).alias(MONTH)) for stale_df in stale_dfs
            )
        )

        # Rows without a stale id are written back without being joined or materialized.
        unaffected_df, candidate_dfs = warehouse.fact.in_months(months), []
        for address, stale_df in zip(ADDRESS_DIMENSIONS, stale_dfs):
            stale_filter = KeyFilter.of(stale_df, address.dimension.key)
            candidate_dfs.append(stale_filter.suspects(unaffected_df))
            unaffected_df = stale_filter.cleared(unaffected_df)
        df = union_by_name(candidate_dfs).withColumn("restated", F.lit(False))
        for address, stale_df in zip(ADDRESS_DIMENSIONS, stale_dfs):
            df = _with_new_state(df, stale_df, address)
        df = df.withColumns({"old_route": F.col("route"), "route": route()})
        df = scratch.materialize(df)
        restated_df = df.filter("restated")
        report_columns = [
            "order_id",
            "seller_id",
            MONTH,
            "old_route",
            F.col("route").alias("new_route"),
        ]
        report_df = materialize(restated_df.select(*report_columns))
        rescored_df = with_delay_probability(
            model or warehouse.models.latest(), restated_df.select(*FACT.names)
        )
        unchanged_df = df.filter(~F.col("restated")).select(*rescored_df.columns)
        unaffected_df = unaffected_df.withColumn("route", route()).select(
            *rescored_df.columns
        )
        warehouse.fact.rewrite_months(
            months, union_by_name([unaffected_df, unchanged_df, rescored_df])
        )
    return report_df


def _find_stale_addresses(
    fact_df: DataFrame, dimension_df: DataFrame, address: AddressDimension
) -> DataFrame:
    """Return the ids with a stale state in the fact table, with their ``new_state`` and months."""
    (key,) = address.dimension.key
    fact_states_df = (
        fact_df.filter(F.col(key) != address.placeholder)
        .groupBy(key, address.state)
        .agg(F.collect_set(MONTH).alias(MONTH))
    )
    current_states_df = dimension_df.select(
        key, F.col(address.state).alias("new_state")
    )
    return (
        skew_join(fact_states_df, current_states_df, key, "left")
        .withColumn("new_state", fill_unknown("new_state"))
        .filter(F.col("new_state") != F.col(address.state))
        .select(key, "new_state", MONTH)
    )


def _with_new_state(
    df: DataFrame, stale_df: DataFrame, address: AddressDimension
) -> DataFrame:
    updates_df = stale_df.drop(MONTH).distinct()
    state = F.coalesce("new_state", address.state)
    is_restated = F.col("restated") | (state != F.col(address.state))
    joined_df = skew_join(df, updates_df, address.dimension.key, "left")
    return joined_df.withColumns({"restated": is_restated, address.state: state}).drop(
        "new_state"
    )


def restate_lines(
    warehouse: Warehouse,
    order_ids: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    load_seq: int | None = None,
    model: DelayModel | None = None,
) -> list[int]:
    """Replace all lines of the orders in ``order_ids`` with ``lines``; return the months rewritten.

    Seller rows are added or removed to match the lines, and freight, category, origin and route are
    recomputed. A listed order without lines keeps one row for the unknown seller, and lines of other
    orders are ignored. Rows are scored as in ``restate_routes``.

    The correction persists across later changes to its orders until an export includes its
    ``load_seq``, which defaults to the export watermark plus one. If an order has two corrections,
    the higher ``load_seq`` takes precedence, with ties going to the one applied last.
    """
    warehouse.require_loaded(SELLER_DIMENSION)
    watermark = warehouse.fact.exported.load_seq()
    load_seq = watermark + 1 if load_seq is None else load_seq
    if load_seq <= watermark:
        return []
    shipments_df = with_category(aggregate_shipments(lines), products, translations)
    warehouse.corrections.record(order_ids, shipments_df, load_seq)
    warehouse.fact.table.recover()
    with ScratchSpace(warehouse.spark) as scratch:
        existing_df = scratch.materialize(warehouse.fact.rows_of(order_ids))
        corrected_df = warehouse.with_corrected_lines(existing_df.select(*FACT.names))
        corrected_df = with_delay_probability(
            model or warehouse.models.latest(), corrected_df
        )
        return warehouse.fact.replace_orders(
            existing_df, corrected_df, get_purchase_months(existing_df)
        )
