"""Review scores by delivery delay. ``reviews`` has one row per review, like the review dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.labels import delivery_status
from parcelpace.functions.populations import (
    all_not_null,
    has_delivery_outcome,
    is_valid_order,
)
from parcelpace.operators.distributions import box_stats
from parcelpace.operators.joins import skew_join
from parcelpace.operators.reshaping import repeated
from parcelpace.schemas import MONTH


def _select_scored_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(all_not_null("review_score")).select(
        "order_id", "review_score"
    )


def aggregate_order_outcomes(df: DataFrame) -> DataFrame:
    """Return the earliest purchase month and maximum delay per order with a delivery outcome."""
    days_late = F.greatest(
        timeline.ceil_days(F.max(timeline.breach_seconds())), F.lit(0)
    )
    return (
        df.filter(has_delivery_outcome())
        .groupBy("order_id")
        .agg(
            F.min(timeline.purchase_month()).alias(MONTH),
            delivery_status(F.max(timeline.is_late())).alias("delivery_status"),
            days_late.alias("days_late"),
        )
    )


def avg_score_by_delay(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean score for late and on-time orders, counting each review once."""
    return _aggregate_review_scores(
        aggregate_order_outcomes(df), reviews, "delivery_status"
    )


def avg_score_by_days_late(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean score by days late. Partial days round up, and 0 means on time."""
    return _aggregate_review_scores(aggregate_order_outcomes(df), reviews, "days_late")


def _aggregate_review_scores(
    outcomes: DataFrame, reviews: DataFrame, group_col: str
) -> DataFrame:
    reviews_by_order = _select_scored_reviews(reviews).groupBy("order_id")
    score_totals = reviews_by_order.agg(
        F.count("*").alias("n"), F.sum("review_score").alias("points")
    )
    return (
        outcomes.join(score_totals, "order_id")
        .groupBy(group_col)
        .agg(
            F.sum("n").alias("n_reviews"),
            (F.sum("points") / F.sum("n")).alias("avg_review_score"),
        )
    )


def count_scores_by_delay(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the row-review pairs that share an order, by score (``value``) and delay status.

    Both sides are pre-aggregated per order and their counts multiplied to avoid join fan-out.
    """
    valid_df = df.filter(is_valid_order() & timeline.is_late().isNotNull())
    outcome_counts = valid_df.groupBy(
        "order_id", timeline.is_late().alias("late")
    ).count()
    score_counts = (
        _select_scored_reviews(reviews)
        .groupBy("order_id", F.col("review_score").alias("value"))
        .count()
    )
    return (
        skew_join(
            outcome_counts,
            score_counts.withColumnRenamed("count", "n_reviews"),
            "order_id",
        )
        .groupBy("late", "value")
        .agg(F.sum(F.col("count") * F.col("n_reviews")).alias("n"))
        .withColumn("delivery_status", delivery_status(F.col("late")))
    )


def join_scores_with_delay_status(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pair each score with the delay status of each row of its order, regardless of order status."""
    return repeated(count_scores_by_delay(df, reviews), "n").select(
        F.col("late").cast("int").alias("is_delayed"),
        F.col("value").alias("review_score"),
        "delivery_status",
    )


def compute_score_boxplot_stats(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute box-plot statistics for the scores that ``join_scores_with_delay_status`` returns."""
    return box_stats(count_scores_by_delay(df, reviews), "delivery_status")
