"""Seller and carrier phase durations, delay attribution, and open and failed order summaries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import percent
from parcelpace.functions.populations import (
    FAILED_STATUSES,
    all_not_null,
    has_both_phases,
    is_open,
    is_valid_order,
)
from parcelpace.operators.reshaping import aggregate_to_labelled_rows
from parcelpace.schemas import APPROVED, ESTIMATED, HANDED_OVER, MONTH, PURCHASED


def _aggregate_order_phases(df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        df.filter(has_both_phases())
        .withColumn(MONTH, timeline.purchase_month())
        .groupBy("order_id", *group_cols)
        .agg(
            F.min(MONTH).alias("first_month"),
            F.max(timeline.breach_seconds()).alias("breach"),
            F.max(timeline.processing_seconds()).alias("seller"),
            F.max(timeline.transit_seconds()).alias("carrier"),
        )
    )


def compute_monthly_phase_durations(df: DataFrame) -> DataFrame:
    """Compute mean seller and carrier days per purchase month.

    Both means cover the same orders, so they are additive.
    """
    return (
        _aggregate_order_phases(df, MONTH)
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("n_orders"),
            timeline.seconds_to_days(F.avg("seller")).alias("avg_seller_days"),
            timeline.seconds_to_days(F.avg("carrier")).alias("avg_carrier_days"),
        )
    )


def compute_hourly_handover_stats(df: DataFrame) -> DataFrame:
    """Compute the mean carrier wait and the share handed over by the next day, per purchase hour."""
    return (
        df.filter(is_valid_order() & all_not_null(HANDED_OVER))
        .groupBy("order_id", timeline.purchase_hour().alias("purchase_hour"))
        .agg(
            F.max(timeline.seconds_between(PURCHASED, HANDED_OVER)).alias("seconds"),
            F.max(timeline.calendar_days_between(PURCHASED, HANDED_OVER)).alias("days"),
        )
        .groupBy("purchase_hour")
        .agg(
            F.count("*").alias("n_orders"),
            timeline.seconds_to_days(F.avg("seconds")).alias("avg_wait_days"),
            percent(F.count_if(F.col("days") <= 1), F.count("*")).alias(
                "by_next_day_pct"
            ),
        )
    )


def _flag_seller_caused_delays(df: DataFrame) -> DataFrame:
    orders = _aggregate_order_phases(df)
    # Comparing the phase difference with its on-time mean is equivalent to comparing how far each
    # phase exceeds its own mean, and keeps the per-order values in whole seconds.
    phase_diff = F.col("seller") - F.col("carrier")
    avg_on_time_diff = (
        orders.filter(F.col("breach") <= 0).agg(F.avg(phase_diff)).scalar()
    )
    return orders.filter(F.col("breach") > 0).withColumn(
        "seller_to_blame", phase_diff > avg_on_time_diff
    )


def attribute_delays(df: DataFrame) -> DataFrame:
    """Attribute each late order to the party whose phase most exceeded its on-time mean.

    Ties are attributed to the carrier. ``blamed_party`` is null if no order was on time.
    """
    is_seller_delay = F.col("seller_to_blame")
    return _flag_seller_caused_delays(df).select(
        "order_id",
        timeline.seconds_to_days(F.col("breach")).alias("days_late"),
        timeline.seconds_to_days(F.col("seller")).alias("seller_days"),
        timeline.seconds_to_days(F.col("carrier")).alias("carrier_days"),
        F.when(is_seller_delay, "seller")
        .when(~is_seller_delay, "carrier")
        .alias("blamed_party"),
    )


def attribute_delays_by_month(df: DataFrame) -> DataFrame:
    """Count the late orders that ``attribute_delays`` assigns to each party, per purchase month."""
    n_seller = F.count_if("seller_to_blame")
    return (
        _flag_seller_caused_delays(df)
        .groupBy(F.col("first_month").alias(MONTH))
        .agg(
            F.count("*").alias("n_late"),
            n_seller.alias("n_seller"),
            F.count_if(~F.col("seller_to_blame")).alias("n_carrier"),
            percent(n_seller, F.count("seller_to_blame")).alias("seller_share_pct"),
        )
    )


def summarize_failed_orders(df: DataFrame) -> DataFrame:
    """Count canceled and unavailable orders and compute their share of all orders."""
    orders = (
        df.filter(is_valid_order())
        .groupBy("order_id")
        .agg(
            *(
                F.max(F.col("order_status") == status).alias(status)
                for status in FAILED_STATUSES
            )
        )
    )
    aggs_by_status = {
        status: {
            "n_orders": F.count_if(status),
            "pct_of_orders": percent(F.count_if(status), F.count("*")),
        }
        for status in FAILED_STATUSES
    }
    return aggregate_to_labelled_rows(orders, "order_status", aggs_by_status).filter(
        F.col("n_orders") > 0
    )


def summarize_backlog(df: DataFrame, as_of: datetime) -> DataFrame:
    """Count open orders, and those past their estimate at ``as_of``, per destination and stage."""
    as_of_ts = timeline.at(as_of)
    stage = (
        F.when(F.col(HANDED_OVER).isNotNull(), "with_carrier")
        .when(F.col(APPROVED).isNotNull(), "with_seller")
        .otherwise("awaiting_approval")
    )
    return (
        df.filter(is_open() & (F.col(PURCHASED) <= as_of_ts))
        .groupBy("order_id", "customer_state", stage.alias("stage"))
        .agg(
            F.max(F.col(ESTIMATED) < as_of_ts).alias("overdue"),
            F.min(PURCHASED).alias(PURCHASED),
        )
        .groupBy("customer_state", "stage")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if("overdue").alias("n_overdue"),
            F.min(PURCHASED).alias("oldest_purchase"),
        )
    )
