"""Refresh the eleven operations dashboard tiles from the warehouse in a single job."""

from collections import ChainMap
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from parcelpace.plans.customers import reviews
from parcelpace.plans.delays import phases, rates
from parcelpace.plans.freight import efficiency
from parcelpace.plans.sellers import metrics
from parcelpace.reports.headlines import extract_summary_metrics
from parcelpace.schemas import MONTH
from parcelpace.session import run_concurrently
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import write_results
from parcelpace.warehouse.tables import StarSchemaSnapshot, Warehouse

# SQL expressions for the label and value of each tile's summary metric.
SUMMARY_METRICS = {
    "overall_delay_rate": ("'all'", "delay_rate_pct"),
    "monthly_delay_trend": (MONTH, "delay_rate_pct"),
    "review_score_by_delay": ("delivery_status", "avg_review_score"),
    "monthly_phase_breakdown": (MONTH, "avg_seller_days + avg_carrier_days"),
    "customer_state_performance": ("customer_state", "delay_rate_pct"),
    "seller_state_performance": ("seller_state", "delay_rate_pct"),
    "worst_routes": ("route", "delay_rate_pct"),
    "hourly_delay_rate": ("purchase_hour", "delay_rate_pct"),
    "top_bottleneck_sellers": ("seller_id", "avg_processing_time"),
    "freight_efficiency": ("'all'", "count_if(expensive_and_slow)"),
    "delivery_failures": ("order_status", "n_orders"),
}

_RATE_DIMENSIONS = (MONTH, "purchase_hour", "customer_state", "seller_state", "route")

Tiles = dict[str, DataFrame]

REQUIRED_DIMENSIONS = ("dim_sellers", "dim_reviews")


def _build_rate_tiles(star: StarSchemaSnapshot, scratch: ScratchSpace) -> Tiles:
    """Build the six delay rate tiles from a single scan of the fact table."""
    groupings = {"overall": [], **{name: [name] for name in _RATE_DIMENSIONS}}
    aggregates = rates.compute_performance_by_groupings(
        star.fact_deliveries, groupings, scratch
    )
    aggregates = scratch.materialize(aggregates)

    def select_rates(
        grouping: str, columns: list[str] = rates.RATE_COLUMNS
    ) -> DataFrame:
        return aggregates.filter(aggregates.grouping == grouping).select(
            *groupings[grouping], *columns
        )

    return {
        "overall_delay_rate": rates.summarize_overall_rates(select_rates("overall")),
        "monthly_delay_trend": select_rates(MONTH),
        "customer_state_performance": select_rates(
            "customer_state", rates.PERFORMANCE_COLUMNS
        ),
        "seller_state_performance": select_rates(
            "seller_state", rates.PERFORMANCE_COLUMNS
        ),
        "worst_routes": rates.worst_routes(select_rates("route")),
        "hourly_delay_rate": select_rates("purchase_hour"),
    }


def _build_freight_tiles(star: StarSchemaSnapshot) -> Tiles:
    flagged = efficiency.flag_expensive_and_slow(star.fact_deliveries, is_stored=True)
    return {"freight_efficiency": flagged}


def _build_operations_tiles(star: StarSchemaSnapshot) -> Tiles:
    fact = star.fact_deliveries
    return {
        "review_score_by_delay": reviews.avg_score_by_delay(fact, star.dim_reviews),
        "monthly_phase_breakdown": phases.compute_monthly_phase_durations(fact),
        "top_bottleneck_sellers": metrics.rank_slowest_sellers(
            fact, star.dim_sellers, metrics.ACTIONABLE_SELLERS
        ),
        "delivery_failures": phases.summarize_failed_orders(fact),
    }


def refresh_dashboard(
    warehouse: Warehouse,
    folder: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Overwrite each tile's table in ``folder`` and return the summary metrics.

    The tiles cover orders purchased in ``[start, end)`` (all orders by default), and only the
    matching months are read. All tiles are built from the same warehouse snapshot.
    """
    star = warehouse.read(start, end)

    def write_tiles(builder: Callable[[StarSchemaSnapshot], Tiles]) -> Tiles:
        return write_results(warehouse.spark, folder, builder(star))

    with ScratchSpace(warehouse.spark) as scratch:
        builders = (
            partial(_build_rate_tiles, scratch=scratch),
            _build_freight_tiles,
            _build_operations_tiles,
        )
        tile_groups = run_concurrently(
            warehouse.spark, (partial(write_tiles, builder) for builder in builders)
        )
    return extract_summary_metrics(ChainMap(*tile_groups), "tile", SUMMARY_METRICS)
