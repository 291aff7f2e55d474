"""Named queries that build the star schema from a source folder."""

from pyspark.sql import DataFrame, SparkSession

from parcelpace.plans.star import fact
from parcelpace.sources.exports import Exports


def order_seller_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order lines to one row per order and seller to avoid double-counting freight."""
    exports = Exports.open(spark, source)
    return fact.with_category(
        fact.aggregate_shipments(exports.items), exports.products, exports.translations
    )


def fact_deliveries_build(spark: SparkSession, source: str) -> DataFrame:
    """Build the fact table of phase durations, delays, freight and route per order and seller."""
    return fact.build_fact(Exports.open(spark, source))
