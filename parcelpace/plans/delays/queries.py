"""Named queries on delivery delays for the orders in a source folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelpace.plans.delays import phases, rates
from parcelpace.plans.star.fact import (
    build_deliveries,
    build_deliveries_with_route,
    with_destination,
)
from parcelpace.schemas import MONTH
from parcelpace.sources.exports import Exports

BACKLOG_AS_OF = datetime(2025, 1, 1)


def overall_delay_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of delivered orders that arrived after their estimate."""
    return rates.summarize_overall_rates(
        rates.compute_delay_rates(Exports.open(spark, source).orders)
    )


def monthly_delay_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return the delay rate per purchase month, to tell seasonal spikes from sustained decline."""
    return rates.compute_delay_rates(Exports.open(spark, source).orders, MONTH)


def delay_trend_year_on_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare each month's delay rate with the trailing year and the same month a year earlier."""
    return rates.compare_year_on_year(monthly_delay_trend(spark, source))


def hourly_delay_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the delay rate per purchase hour, to identify missed cut-off times."""
    return rates.compute_delay_rates(
        Exports.open(spark, source).orders, "purchase_hour"
    )


def customer_state_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return order volume, delay rate and lead time per destination state."""
    exports = Exports.open(spark, source)
    return rates.compute_performance(
        with_destination(exports.orders, exports.customers), "customer_state"
    )


def seller_state_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return order volume, delay rate and lead time per origin state."""
    return rates.compute_performance(
        build_deliveries(Exports.open(spark, source), origin=True), "seller_state"
    )


def worst_routes(spark: SparkSession, source: str) -> DataFrame:
    """Return the 15 routes with the highest delay rate, regardless of order volume."""
    route_rates = rates.compute_delay_rates(
        build_deliveries_with_route(Exports.open(spark, source)), "route"
    )
    return rates.worst_routes(route_rates)


def worst_busy_routes(spark: SparkSession, source: str) -> DataFrame:
    """Return the 15 routes with the highest delay rate among those with at least 20 orders."""
    route_rates = rates.compute_delay_rates(
        build_deliveries_with_route(Exports.open(spark, source)), "route"
    )
    return rates.worst_routes(route_rates, min_orders=rates.MIN_ROUTE_ORDERS)


def delay_rate_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return a cube of delay rates over month, origin and destination."""
    return rates.build_delay_cube(
        build_deliveries_with_route(Exports.open(spark, source))
    )


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return delay rate, lead time and total freight per product category."""
    return rates.compute_category_performance(
        build_deliveries(Exports.open(spark, source), category=True)
    )


def approx_route_lead_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return median and tail lead times per route, approximated for very large volumes."""
    return rates.approx_lead_time_quantiles(
        build_deliveries_with_route(Exports.open(spark, source)), "route"
    )


def route_estimate_padding(spark: SparkSession, source: str) -> DataFrame:
    """Return the days to add to each route's estimates so that 95% of its orders arrive on time."""
    return rates.compute_estimate_padding(
        build_deliveries_with_route(Exports.open(spark, source)), "route"
    )


def monthly_phase_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return mean seller processing and carrier transit days per purchase month."""
    return phases.compute_monthly_phase_durations(Exports.open(spark, source).orders)


def hourly_handover_wait(spark: SparkSession, source: str) -> DataFrame:
    """Return the time to carrier handover per purchase hour, to help set the daily cut-off."""
    return phases.compute_hourly_handover_stats(Exports.open(spark, source).orders)


def delay_accountability(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each late order to the seller or the carrier, based on which phase overran more."""
    return phases.attribute_delays(Exports.open(spark, source).orders)


def monthly_delay_accountability(spark: SparkSession, source: str) -> DataFrame:
    """Count the late orders attributed to sellers and to carriers, per purchase month."""
    return phases.attribute_delays_by_month(Exports.open(spark, source).orders)


def delivery_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of orders that were canceled or unavailable."""
    return phases.summarize_failed_orders(Exports.open(spark, source).orders)


def open_order_backlog(
    spark: SparkSession, source: str, as_of: datetime = BACKLOG_AS_OF
) -> DataFrame:
    """Count open and overdue orders per destination and fulfillment stage."""
    exports = Exports.open(spark, source)
    return phases.summarize_backlog(
        with_destination(exports.orders, exports.customers), as_of
    )
