"""Run the exploratory analyses over the full dataset in a single job."""

from pyspark.sql import DataFrame

from parcelpace.plans.customers import reviews
from parcelpace.plans.exploration import studies
from parcelpace.plans.sellers import metrics
from parcelpace.plans.star.dimensions import extract_review_scores
from parcelpace.plans.star.fact import build_deliveries
from parcelpace.reports.headlines import extract_summary_metrics
from parcelpace.schemas import ORDER_TIMES
from parcelpace.session import run_concurrently
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import write_results

# Label and value expressions for each section's summary. The sample and density curve have none.
SUMMARY_METRICS = {
    "delivery_duration_median": ("'all'", "median_days"),
    "delivery_duration_histogram": ("bin", "n"),
    "phase_means": ("phase", "avg_days"),
    "seller_bottlenecks": ("seller_id", "avg_processing_time"),
    "review_box_stats": ("delivery_status", "median"),
}


def run_studies(exports: Exports, folder: str) -> DataFrame:
    """Write each chart's source table to ``folder`` and return the summary metrics."""
    orders = exports.orders
    spark = orders.sparkSession
    deliveries = build_deliveries(exports).select("order_id", "seller_id", *ORDER_TIMES)
    with ScratchSpace(spark) as scratch:
        duration_counts, deliveries = run_concurrently(
            spark,
            [
                lambda: scratch.materialize(studies.count_orders_by_duration(orders)),
                lambda: scratch.materialize(deliveries),
            ],
        )
        results = {
            "order_lifecycle_sample": studies.sample_order_lifecycles(orders),
            "delivery_duration_median": studies.compute_median_duration(
                duration_counts
            ),
            "delivery_duration_histogram": studies.compute_duration_histogram(
                duration_counts
            ),
            "delivery_duration_density": studies.estimate_duration_density(
                duration_counts
            ),
            "phase_means": studies.phase_means(orders),
            "seller_bottlenecks": metrics.rank_slowest_sellers(
                deliveries, exports.sellers
            ),
            "review_box_stats": reviews.compute_score_boxplot_stats(
                deliveries, extract_review_scores(exports.reviews)
            ),
        }
        return extract_summary_metrics(
            write_results(spark, folder, results), "section", SUMMARY_METRICS
        )
