"""Buyer-level metrics. A buyer gets a new customer id at every checkout but has one unique id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import percent
from parcelpace.functions.labels import delivery_status, fill_unknown
from parcelpace.functions.populations import (
    all_not_null,
    has_delivery_outcome,
    is_valid_order,
)
from parcelpace.operators.joins import look_up, skew_join
from parcelpace.schemas import DELIVERED, ESTIMATED, MONTH, PURCHASED
from parcelpace.storage.scratch import materialize

BUYER_KEY = "customer_unique_id"

# Sketches of 2^14 registers have a standard error of 0.8% and are nearly exact for small counts.
HLL_PRECISION = 14


def compute_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count buyers who ordered again after their first delivery, by whether it was late."""
    buyer_orders = look_up(
        orders.filter(is_valid_order()), customers, "customer_id", BUYER_KEY
    )
    delivery = F.when(
        has_delivery_outcome(), F.struct(DELIVERED, "order_id", ESTIMATED)
    ).alias("delivery")
    purchases = materialize(
        buyer_orders.filter(all_not_null(BUYER_KEY)).select(
            BUYER_KEY, "order_id", PURCHASED, delivery
        )
    )
    delivered_orders = purchases.filter(all_not_null("delivery"))
    first_deliveries = delivered_orders.groupBy(BUYER_KEY).agg(
        F.min("delivery").alias("first")
    )
    first_delivery = F.col("first")
    is_repeat_purchase = (F.col("order_id") != first_delivery["order_id"]) & (
        F.col(PURCHASED) > first_delivery[DELIVERED]
    )
    status = delivery_status(
        first_delivery[DELIVERED] > first_delivery[ESTIMATED]
    ).alias("delivery_status")
    n_buyers = F.count("*")
    n_returned = F.count_if("returned")
    return (
        skew_join(purchases, first_deliveries, BUYER_KEY)
        .groupBy(BUYER_KEY, status)
        .agg(F.max(is_repeat_purchase).alias("returned"))
        .groupBy("delivery_status")
        .agg(
            n_buyers.alias("n_buyers"),
            n_returned.alias("n_returned"),
            percent(n_returned, n_buyers).alias("return_rate_pct"),
        )
    )


def estimate_distinct_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct buyers and those with a late delivery, per state and month and per state.

    Only fixed-size HyperLogLog sketches are shuffled after the lookup. A state's total has a null
    month and merges its monthly sketches, so a buyer active in several months is counted once.
    """
    buyer_orders = look_up(
        orders.filter(has_delivery_outcome()),
        customers,
        "customer_id",
        BUYER_KEY,
        "customer_state",
    )
    # Hash the key because HLL sketches ignore empty strings.
    buyer_hash = F.xxhash64(BUYER_KEY)
    sketch_inputs = {
        "n_buyers": buyer_hash,
        "n_delayed_buyers": F.when(timeline.is_late(), buyer_hash),
    }
    state = fill_unknown("customer_state")
    month = timeline.purchase_month()
    monthly_sketches = (
        buyer_orders.filter(all_not_null(BUYER_KEY))
        .groupBy(state.alias("customer_state"), month.alias(MONTH))
        .agg(
            *(
                F.hll_sketch_agg(ids, HLL_PRECISION).alias(name)
                for name, ids in sketch_inputs.items()
            )
        )
    )
    grouping_sets = ["customer_state", MONTH], ["customer_state"]
    return monthly_sketches.groupingSets(grouping_sets, "customer_state", MONTH).agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        )
    )
