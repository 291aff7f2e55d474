"""Exploratory analysis of order timelines and durations.

Durations here are whole calendar days, start at approval, and cover only complete delivered orders.
In the fact table, durations are fractional and lead time starts at purchase.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.populations import all_not_null, is_complete_delivery
from parcelpace.functions.timeline import calendar_days_between
from parcelpace.operators import distributions
from parcelpace.operators.latest import deduplicate_by_key
from parcelpace.operators.reshaping import aggregate_to_labelled_rows
from parcelpace.operators.sampling import draw, sample_by_key
from parcelpace.schemas import APPROVED, DELIVERED, HANDED_OVER, PURCHASED

# Maps each milestone label to its timestamp column, in lifecycle order.
MILESTONES = {
    "Purchased": PURCHASED,
    "Approved": APPROVED,
    "Carrier": HANDED_OVER,
    "Delivered": DELIVERED,
}
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
TIMELINE_SAMPLE_SIZE = 200
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200


def sample_orders(
    orders: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return all rows for a sample of order ids. Sampled ids stay selected as the data grows."""
    return sample_by_key(orders, "order_id", fraction, seed)


def unpivot_milestones(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each order row into four ``milestone``/``ts`` rows, keeping null timestamps."""
    timestamp_cols = [
        F.col(column).alias(label) for label, column in MILESTONES.items()
    ]
    orders_with_id = orders.filter(all_not_null("order_id"))
    return orders_with_id.unpivot(
        ["order_id", *extra_cols], timestamp_cols, "milestone", "ts"
    )


def sample_order_lifecycles(
    orders: DataFrame, n: int = TIMELINE_SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return milestone events for up to ``n`` sampled orders, indexed from 0 by purchase time."""
    sampled = sample_orders(orders.filter(is_complete_delivery()), seed=seed)
    selected = draw(deduplicate_by_key(sampled, ["order_id"]), "order_id", n, seed)
    # The unpartitioned window is safe because it covers at most n orders.
    index = F.row_number().over(Window.orderBy(PURCHASED, "order_id")) - 1
    events = unpivot_milestones(
        selected.withColumn("order_index", index), "order_index"
    )
    return events.select("order_id", "milestone", "order_index", "ts")


def compute_calendar_durations(orders: DataFrame) -> DataFrame:
    """Compute each complete delivered order's duration and its processing and transit phases."""
    return orders.filter(is_complete_delivery()).select(
        "order_id",
        calendar_days_between(APPROVED, DELIVERED).alias("delivery_duration_days"),
        calendar_days_between(APPROVED, HANDED_OVER).alias(
            "seller_processing_calendar_days"
        ),
        calendar_days_between(HANDED_OVER, DELIVERED).alias(
            "carrier_transit_calendar_days"
        ),
    )


def count_orders_by_duration(orders: DataFrame) -> DataFrame:
    """Count orders by duration in days, as input to the median, histogram and density estimate."""
    return distributions.value_counts(
        compute_calendar_durations(orders), "delivery_duration_days"
    )


def compute_median_duration(counts: DataFrame) -> DataFrame:
    """Return the order count and the exact median duration."""
    return distributions.median(counts).toDF("n_orders", "median_days")


def compute_duration_histogram(
    counts: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of durations with equal-width bins."""
    return distributions.histogram(counts, bins)


def estimate_duration_density(
    counts: DataFrame, points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a kernel density estimate of the durations."""
    return distributions.density(counts, points)


def phase_means(orders: DataFrame) -> DataFrame:
    """Compute mean seller processing and carrier transit times in calendar days."""
    phase_aggs = {
        "Seller Processing Time": {
            "avg_days": F.avg("seller_processing_calendar_days")
        },
        "Carrier Transit Time": {"avg_days": F.avg("carrier_transit_calendar_days")},
    }
    return aggregate_to_labelled_rows(
        compute_calendar_durations(orders), "phase", phase_aggs
    )
