"""Freight cost versus lead time. ``deliveries`` has the fact table's order-seller grain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import cents, percent
from parcelpace.functions.labels import UNKNOWN_SELLER, fill_unknown
from parcelpace.functions.populations import all_not_null, has_delivery_outcome
from parcelpace.operators.quantiles import exact_quantiles
from parcelpace.operators.ranking import with_running_totals
from parcelpace.storage.scratch import materialize

HIGH_QUANTILE = 0.75
PRICE_TIERS = 10
GRID_FREIGHT_STEP = 10
GRID_DAYS_STEP = 2

_MEASURES = ("freight_value", "lead_time_days")


def _select_deliveries_with_freight(deliveries: DataFrame) -> DataFrame:
    """Select deliveries with a known outcome and non-null freight.

    The fact table stores measures as 32-bit floats, so lead times are recomputed from the
    timestamps and freight is rounded back to cents, which is exact for amounts below 131,072.
    """
    return deliveries.filter(
        has_delivery_outcome() & all_not_null("freight_value")
    ).withColumns(
        {
            "freight_value": cents("freight_value") / 100,
            "lead_time_days": timeline.seconds_to_days(timeline.lead_seconds()),
        }
    )


def _exceeds_both_thresholds(thresholds: dict[str, float]) -> Column:
    is_expensive, is_slow = (
        F.col(name) > F.lit(thresholds.get(name)) for name in _MEASURES
    )
    return is_expensive & is_slow


def flag_expensive_and_slow(
    deliveries: DataFrame, quantile: float = HIGH_QUANTILE, is_stored: bool = False
) -> DataFrame:
    """Flag deliveries whose freight and lead time both exceed their exact quantile thresholds.

    The input is read twice, so it is materialized first unless it is already a stored table.
    """
    seller_id = fill_unknown("seller_id", UNKNOWN_SELLER).alias("seller_id")
    measures = _select_deliveries_with_freight(deliveries).select(
        "order_id", seller_id, *_MEASURES
    )
    measures = measures if is_stored else materialize(measures)
    thresholds = exact_quantiles(measures, _MEASURES, quantile)
    return measures.withColumn(
        "expensive_and_slow", _exceeds_both_thresholds(thresholds)
    )


def count_expensive_and_slow(
    deliveries: DataFrame, relative_error: float = 0.0001
) -> DataFrame:
    """Return one row with approximate 75th percentiles and the exact delivery count above both."""
    measures = materialize(
        _select_deliveries_with_freight(deliveries).select(*_MEASURES)
    )
    accuracy = round(1 / relative_error)
    percentiles = (
        F.percentile_approx(name, HIGH_QUANTILE, accuracy) for name in _MEASURES
    )
    thresholds = dict(zip(_MEASURES, measures.agg(*percentiles).first()))
    return measures.agg(
        F.count("*").alias("n_deliveries"),
        F.lit(thresholds["freight_value"]).cast("double").alias("freight_p75"),
        F.lit(thresholds["lead_time_days"]).cast("double").alias("lead_time_p75"),
        F.count_if(_exceeds_both_thresholds(thresholds)).alias("n_expensive_and_slow"),
    )


def build_scatter_grid(
    deliveries: DataFrame,
    freight_step: int = GRID_FREIGHT_STEP,
    days_step: int = GRID_DAYS_STEP,
) -> DataFrame:
    """Count total and late deliveries per freight and lead time bin, labelled by its lower bounds.

    This lets a scatter plot cover all deliveries using a table that does not grow with volume.
    """
    freight_from = F.floor(F.col("freight_value") / freight_step) * freight_step
    days_from = F.floor(F.col("lead_time_days") / days_step) * days_step
    return (
        _select_deliveries_with_freight(deliveries)
        .groupBy(freight_from.alias("freight_from"), days_from.alias("lead_days_from"))
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_if(timeline.is_late()).alias("n_delayed"),
        )
    )


def flag_overpaid_routes(deliveries: DataFrame) -> DataFrame:
    """Flag routes as ``overpaid`` if mean freight and delay rate both exceed the overall values."""
    route_totals = (
        _select_deliveries_with_freight(deliveries)
        .groupBy("route")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.sum(cents("freight_value")).alias("cents"),
            F.count_if(timeline.is_late()).alias("n_late"),
        )
    )
    n = F.col("n_deliveries")

    def is_above_average(column: str) -> Column:
        # The unpartitioned window is safe because there is only one row per pair of states.
        all_routes = Window.partitionBy()
        return F.col(column) / n > F.sum(column).over(all_routes) / F.sum(n).over(
            all_routes
        )

    return route_totals.select(
        "route",
        n,
        (F.col("cents") / n / 100).alias("avg_freight"),
        percent(F.col("n_late"), n).alias("delay_rate_pct"),
        (is_above_average("cents") & is_above_average("n_late")).alias("overpaid"),
    )


def compute_route_correlation(deliveries: DataFrame) -> DataFrame:
    """Compute Pearson's r and slope of lead time on freight per route; null unless both vary."""
    freight, lead_time = _MEASURES
    both_vary = (F.min(freight) < F.max(freight)) & (
        F.min(lead_time) < F.max(lead_time)
    )
    covariance = F.when(both_vary, F.covar_pop(freight, lead_time))
    stddev_product = F.sqrt(F.var_pop(freight) * F.var_pop(lead_time))
    return (
        _select_deliveries_with_freight(deliveries)
        .groupBy("route")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
            F.try_divide(covariance, F.var_pop(freight)).alias("days_per_freight_unit"),
        )
    )


def summarize_price_tiers(
    deliveries: DataFrame, n_tiers: int = PRICE_TIERS
) -> DataFrame:
    """Summarize lead time and delay rate per freight quantile tier; equal prices share a tier."""
    per_price = (
        _select_deliveries_with_freight(deliveries)
        .groupBy("freight_value")
        .agg(
            F.count("*").alias("n"),
            F.sum(timeline.lead_seconds()).alias("seconds"),
            F.count_if(timeline.is_late()).alias("n_late"),
        )
    )
    tier = 1 + F.floor(n_tiers * F.col("n_before") / F.col("n_total"))
    return (
        with_running_totals(per_price, ["freight_value"], ["n"])
        .groupBy(tier.cast("int").alias("tier"))
        .agg(
            F.sum("n").alias("n_deliveries"),
            F.min("freight_value").alias("min_freight"),
            F.max("freight_value").alias("max_freight"),
            timeline.seconds_to_days(F.sum("seconds") / F.sum("n")).alias(
                "avg_lead_time_days"
            ),
            percent(F.sum("n_late"), F.sum("n")).alias("delay_rate_pct"),
        )
    )
