"""Named queries for the seller data in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from parcelpace.plans.sellers import metrics
from parcelpace.plans.star.dimensions import extract_review_scores
from parcelpace.plans.star.fact import build_deliveries
from parcelpace.sources.exports import Exports


def seller_processing_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute order volume and mean processing days for all high-volume sellers."""
    exports = Exports.open(spark, source)
    return metrics.compute_processing_times(build_deliveries(exports), exports.sellers)


def seller_bottlenecks(spark: SparkSession, source: str) -> DataFrame:
    """Rank the 100 slowest high-volume sellers by descending mean processing time."""
    exports = Exports.open(spark, source)
    return metrics.rank_slowest_sellers(build_deliveries(exports), exports.sellers)


def top_bottleneck_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten slowest high-volume sellers for vendor managers to act on."""
    exports = Exports.open(spark, source)
    return metrics.rank_slowest_sellers(
        build_deliveries(exports), exports.sellers, metrics.ACTIONABLE_SELLERS
    )


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Summarize volume, failures, delays, processing time and review score per seller."""
    exports = Exports.open(spark, source)
    return metrics.build_scorecard(
        build_deliveries(exports),
        exports.sellers,
        extract_review_scores(exports.reviews),
    )


def seller_delay_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cumulative share of late deliveries by seller (Pareto analysis)."""
    return metrics.compute_delay_concentration(
        build_deliveries(Exports.open(spark, source))
    )


def seller_region_effects(spark: SparkSession, source: str) -> DataFrame:
    """Separate seller and destination effects on lead time by fitting them jointly."""
    return metrics.fit_seller_region_effects(
        build_deliveries(Exports.open(spark, source), destination=True)
    )
