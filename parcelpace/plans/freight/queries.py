"""Named queries for the freight data in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from parcelpace.plans.freight import efficiency, ledger
from parcelpace.plans.star.fact import build_deliveries, build_deliveries_with_route
from parcelpace.sources.exports import Exports


def freight_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Return each delivery's freight and lead time, flagged if both are in the top quartile."""
    return efficiency.flag_expensive_and_slow(
        build_deliveries(Exports.open(spark, source))
    )


def approx_freight_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Count deliveries that are both expensive and slow, using approximate percentiles."""
    return efficiency.count_expensive_and_slow(
        build_deliveries(Exports.open(spark, source))
    )


def freight_lead_time_grid(spark: SparkSession, source: str) -> DataFrame:
    """Count deliveries per freight and lead time bin, for plotting at any data volume."""
    return efficiency.build_scatter_grid(build_deliveries(Exports.open(spark, source)))


def route_freight_overpayment(spark: SparkSession, source: str) -> DataFrame:
    """Flag routes where both freight cost and delay rate are above average."""
    return efficiency.flag_overpaid_routes(
        build_deliveries_with_route(Exports.open(spark, source))
    )


def freight_lead_time_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation between freight cost and lead time for each route."""
    return efficiency.compute_route_correlation(
        build_deliveries_with_route(Exports.open(spark, source))
    )


def freight_tier_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarize lead time and delay rate across ten price tiers for carrier negotiations."""
    return efficiency.summarize_price_tiers(
        build_deliveries(Exports.open(spark, source))
    )


def freight_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile fact table freight against the order lines, with a breakdown of exclusions."""
    exports = Exports.open(spark, source)
    return ledger.reconcile_freight(
        exports.orders, exports.items, build_deliveries(exports)
    )


def freight_spend_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up freight spend by month and route, breaking out late and failed orders."""
    return ledger.build_spend_rollup(
        build_deliveries_with_route(Exports.open(spark, source))
    )
