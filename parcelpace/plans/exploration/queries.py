"""Named queries for exploring the order timelines in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from parcelpace.plans.exploration import studies
from parcelpace.sources.exports import Exports


def seeded_order_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a deterministic 10% sample of orders, reproducible across engines."""
    return studies.sample_orders(Exports.open(spark, source).orders)


def milestone_events(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot each order's four milestones into a long-format event log."""
    return studies.unpivot_milestones(Exports.open(spark, source).orders)


def order_lifecycle_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return the timelines of a sample of up to 200 complete delivered orders."""
    return studies.sample_order_lifecycles(Exports.open(spark, source).orders)


def order_calendar_durations(spark: SparkSession, source: str) -> DataFrame:
    """Compute total and per-phase calendar days for each complete delivered order."""
    return studies.compute_calendar_durations(Exports.open(spark, source).orders)


def delivery_duration_median(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact median number of calendar days from approval to delivery."""
    return studies.compute_median_duration(
        studies.count_orders_by_duration(Exports.open(spark, source).orders)
    )


def delivery_duration_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a histogram of delivery durations with 50 equal-width bins."""
    return studies.compute_duration_histogram(
        studies.count_orders_by_duration(Exports.open(spark, source).orders)
    )


def delivery_duration_density(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate a kernel density estimate of all delivery durations at 200 points."""
    return studies.estimate_duration_density(
        studies.count_orders_by_duration(Exports.open(spark, source).orders)
    )


def phase_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean seller processing and carrier transit times in calendar days."""
    return studies.phase_means(Exports.open(spark, source).orders)
