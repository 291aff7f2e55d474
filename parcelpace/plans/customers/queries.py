"""Named queries on the reviews and buyers of a source folder."""

from pyspark.sql import DataFrame, SparkSession

from parcelpace.plans.customers import buyers, reviews
from parcelpace.plans.star.dimensions import extract_review_scores
from parcelpace.plans.star.fact import build_deliveries
from parcelpace.sources.exports import Exports


def review_score_by_delay(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean review score for late and on-time deliveries."""
    exports = Exports.open(spark, source)
    return reviews.avg_score_by_delay(
        exports.orders, extract_review_scores(exports.reviews)
    )


def review_score_by_days_late(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean review score by number of days late."""
    exports = Exports.open(spark, source)
    return reviews.avg_score_by_days_late(
        exports.orders, extract_review_scores(exports.reviews)
    )


def review_scores_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each review score with its delivery's delay status, per order and seller."""
    exports = Exports.open(spark, source)
    return reviews.join_scores_with_delay_status(
        build_deliveries(exports), extract_review_scores(exports.reviews)
    )


def review_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return box-plot statistics of review scores for late and on-time deliveries."""
    exports = Exports.open(spark, source)
    return reviews.compute_score_boxplot_stats(
        build_deliveries(exports), extract_review_scores(exports.reviews)
    )


def retention_after_delay(spark: SparkSession, source: str) -> DataFrame:
    """Return the repeat purchase rate by whether the buyer's first delivery was late."""
    exports = Exports.open(spark, source)
    return buyers.compute_retention(exports.orders, exports.customers)


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct buyers served and those with a late delivery, per state and month."""
    exports = Exports.open(spark, source)
    return buyers.estimate_distinct_buyers(exports.orders, exports.customers)
