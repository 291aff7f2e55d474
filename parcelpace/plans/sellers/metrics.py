"""Seller rankings and scorecards. ``deliveries`` has the fact table's order-seller grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import percent
from parcelpace.functions.populations import (
    all_not_null,
    has_failed,
    has_delivery_outcome,
    is_valid_order,
)
from parcelpace.operators.effects import fit_two_way_effects
from parcelpace.operators.ranking import top_k, with_running_totals
from parcelpace.plans.delays.rates import compute_delay_rates

MIN_VOLUME = 50
RANKED_SELLERS = 100
ACTIONABLE_SELLERS = 10
EFFECT_REGULARIZATION = 10.0


def _positive_processing() -> Column:
    """Return processing seconds, or null for a handover at or before approval (a data error)."""
    seconds = timeline.processing_seconds()
    return F.when(seconds > 0, seconds)


def _distinct_seller_ids(sellers: DataFrame) -> DataFrame:
    return sellers.filter(all_not_null("seller_id")).select("seller_id").distinct()


def compute_processing_times(
    deliveries: DataFrame, sellers: DataFrame, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Compute volume and mean processing days for known sellers with over ``min_volume`` orders."""
    seconds = _positive_processing()
    return (
        deliveries.filter(is_valid_order() & seconds.isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_volume"),
            timeline.seconds_to_days(F.avg(seconds)).alias("avg_processing_time"),
        )
        .filter(F.col("order_volume") > min_volume)
        .join(_distinct_seller_ids(sellers), "seller_id")
    )


def rank_slowest_sellers(
    deliveries: DataFrame,
    sellers: DataFrame,
    k: int = RANKED_SELLERS,
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Return the ``k`` slowest high-volume sellers; ``position`` 1 is the slowest."""
    return top_k(
        compute_processing_times(deliveries, sellers, min_volume),
        "avg_processing_time",
        "seller_id",
        k,
    )


def build_scorecard(
    deliveries: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize volume, failures, delays, processing time and review score per known seller."""
    seconds = _positive_processing()
    per_order = (
        deliveries.filter(is_valid_order() & all_not_null("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(
            F.max(has_failed()).alias("failed"),
            F.max(has_delivery_outcome()).alias("delivered"),
            F.max(has_delivery_outcome() & timeline.is_late()).alias("late"),
            F.sum(seconds).alias("seconds"),
            F.count(seconds).alias("n_timed"),
        )
    )
    review_totals = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("points"), F.count("review_score").alias("n_scores")
    )
    counts = {
        "n_orders": F.count("*"),
        "n_failed": F.count_if("failed"),
        "n_delivered": F.count_if("delivered"),
        "n_delayed": F.count_if("late"),
    }
    mean_seconds = F.try_divide(F.sum("seconds"), F.sum("n_timed"))
    per_seller = (
        per_order.join(review_totals, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            percent(counts["n_delayed"], counts["n_delivered"]).alias("delay_rate_pct"),
            timeline.seconds_to_days(mean_seconds).alias("avg_processing_days"),
            F.try_divide(F.sum("points"), F.sum("n_scores")).alias("avg_review_score"),
        )
    )
    return (
        _distinct_seller_ids(sellers)
        .join(per_seller, "seller_id", "left")
        .fillna(0, list(counts))
    )


def compute_delay_concentration(deliveries: DataFrame) -> DataFrame:
    """Rank sellers with late orders by descending count, with their cumulative share of delays."""
    late_sellers = (
        compute_delay_rates(deliveries.filter(all_not_null("seller_id")), "seller_id")
        .filter(F.col("n_delayed") > 0)
        .select("seller_id", "n_orders", "n_delayed", F.lit(1).alias("sellers"))
    )
    ranked = with_running_totals(
        late_sellers, [F.desc("n_delayed"), "seller_id"], ["sellers", "n_delayed"]
    )
    cumulative_delayed = F.col("n_delayed_before") + F.col("n_delayed")
    return ranked.select(
        "seller_id",
        (F.col("sellers_before") + 1).alias("position"),
        "n_orders",
        "n_delayed",
        percent(cumulative_delayed, F.col("n_delayed_total")).alias("cumulative_pct"),
    )


def fit_seller_region_effects(
    deliveries: DataFrame, penalty: float = EFFECT_REGULARIZATION
) -> DataFrame:
    """Estimate lead time per seller and per destination, each adjusted for the other.

    A seller who ships to remote states looks slow in an unadjusted mean; fitting both effects
    jointly separates them. ``penalty`` shrinks estimates for sellers and states with few
    deliveries toward the overall mean.
    """
    observations = deliveries.filter(
        has_delivery_outcome() & all_not_null("seller_id")
    ).select(
        F.col("seller_id").alias("seller"),
        "customer_state",
        timeline.lead_seconds().alias("y"),
    )
    return fit_two_way_effects(
        observations, "seller", "customer_state", "y", penalty
    ).select(
        F.col("factor").alias("kind"),
        "member",
        F.col("n").alias("n_deliveries"),
        timeline.seconds_to_days(F.col("adjusted")).alias("adjusted_lead_time_days"),
    )
