"""Delay rates by month, hour, state, route and category.

The input is either order rows or fact rows. The fact table has one row per order and seller, so
counting rows would overweight multi-seller orders. Every metric counts an order once per group.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import sum_counts, percent, total
from parcelpace.functions.labels import fill_unknown
from parcelpace.functions.populations import has_delivery_outcome
from parcelpace.operators.ranking import top_k
from parcelpace.schemas import MONTH
from parcelpace.storage.scratch import ScratchSpace

RATE_COLUMNS = ["n_orders", "n_delayed", "delay_rate_pct"]
PERFORMANCE_COLUMNS = [*RATE_COLUMNS, "avg_lead_time_days", "avg_sla_breach_days"]
CUBE_DIMENSIONS = (MONTH, "seller_state", "customer_state")
TOP_DELAYED_ROUTES = 15
MIN_ROUTE_ORDERS = 20
ON_TIME_TARGET_PCT = 95

_COPIES_PER_TASK = 500_000


def select_measurable_deliveries(rows: DataFrame) -> DataFrame:
    """Filter to delivered orders with a known delay status and add the columns the rates need."""
    return rows.filter(has_delivery_outcome()).withColumns(
        {
            MONTH: timeline.purchase_month(),
            "purchase_hour": timeline.purchase_hour(),
            "late": timeline.is_late(),
            "lead_seconds": timeline.lead_seconds(),
            "breach_seconds": timeline.breach_seconds(),
        }
    )


def aggregate_per_order(
    deliveries: DataFrame, *group_cols: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate to one row per order and group, taking the maximum of each measure."""
    measures = (
        F.max(name).alias(name) for name in ("late", "lead_seconds", "breach_seconds")
    )
    return deliveries.groupBy("order_id", *group_cols).agg(*measures, *also)


def _aggregate_performance(
    orders: DataFrame, *group_cols: str, also: Sequence[Column] = ()
) -> DataFrame:
    n_orders = F.count("*")
    n_delayed = F.count_if("late")
    return orders.groupBy(*group_cols).agg(
        n_orders.alias("n_orders"),
        n_delayed.alias("n_delayed"),
        percent(n_delayed, n_orders).alias("delay_rate_pct"),
        timeline.seconds_to_days(F.avg("lead_seconds")).alias("avg_lead_time_days"),
        timeline.seconds_to_days(F.avg("breach_seconds")).alias("avg_sla_breach_days"),
        *also,
    )


def compute_performance(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Compute order volume, delay rate, mean lead time and mean SLA breach days per group."""
    return _aggregate_performance(
        aggregate_per_order(select_measurable_deliveries(rows), *group_cols),
        *group_cols,
    )


def compute_delay_rates(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Compute order volume and delay rate by any input columns, purchase month or purchase hour."""
    return compute_performance(rows, *group_cols).select(*group_cols, *RATE_COLUMNS)


def compute_performance_by_groupings(
    rows: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return the ``compute_performance`` metrics for each grouping set, labelled in ``grouping``.

    Columns outside a row's grouping set are null. Spark's native grouping sets would shuffle one
    copy of every order per set. Here the orders are exploded after the shuffle, which is safe from
    skew because each order's rows are pre-aggregated. AQE would size the partitions without
    accounting for the explode, so the partition count is derived from the order count. The orders
    are materialized for the lifetime of ``scratch``, or of the application if none is given.
    """
    columns = list(
        dict.fromkeys(
            name for group_cols in grouping_sets.values() for name in group_cols
        )
    )
    spark = rows.sparkSession
    orders = (scratch or ScratchSpace(spark)).materialize(
        aggregate_per_order(select_measurable_deliveries(rows), *columns)
    )
    n_exploded_rows = orders.count() * len(grouping_sets)
    n_partitions = max(
        n_exploded_rows // _COPIES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    exploded_df = orders.repartition(n_partitions, "order_id").withColumn(
        "grouping", F.explode(F.array(*map(F.lit, grouping_sets)))
    )
    for column in columns:
        sets_with_column = [
            name for name, group_cols in grouping_sets.items() if column in group_cols
        ]
        exploded_df = exploded_df.withColumn(
            column, F.when(F.col("grouping").isin(sets_with_column), F.col(column))
        )
    return _aggregate_performance(
        aggregate_per_order(exploded_df, "grouping", *columns), "grouping", *columns
    )


def summarize_overall_rates(overall: DataFrame) -> DataFrame:
    """Return the ungrouped delay rate as exactly one row, with its complement ``on_time_pct``."""
    rate = F.max("delay_rate_pct")
    return overall.agg(
        sum_counts("n_orders").alias("n_orders"),
        sum_counts("n_delayed").alias("n_delayed"),
        rate.alias("delay_rate_pct"),
        (100 - rate).alias("on_time_pct"),
    )


def worst_routes(
    route_rates: DataFrame, k: int = TOP_DELAYED_ROUTES, min_orders: int = 1
) -> DataFrame:
    """Return the top ``k`` routes by delay rate among those with at least ``min_orders`` orders."""
    eligible_routes = route_rates.filter(F.col("n_orders") >= min_orders).select(
        "route", *RATE_COLUMNS
    )
    return top_k(eligible_routes, "delay_rate_pct", "route", k)


def build_delay_cube(
    rows: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute delay rates for every subset of ``dimensions``; null marks a rolled-up dimension."""
    sizes = range(len(dimensions) + 1)
    subsets = [subset for size in sizes for subset in combinations(dimensions, size)]
    grouping_sets = {str(i): subset for i, subset in enumerate(subsets)}
    return compute_performance_by_groupings(rows, grouping_sets).select(
        *dimensions, *RATE_COLUMNS
    )


def compute_category_performance(rows: DataFrame) -> DataFrame:
    """Compute delay rate, lead time and total freight per ``primary_category``."""
    category_col = "primary_category"
    deliveries = select_measurable_deliveries(rows).withColumn(
        category_col, fill_unknown(category_col)
    )
    orders = aggregate_per_order(
        deliveries, category_col, also=[total("freight_value").alias("freight_value")]
    )
    summary = _aggregate_performance(
        orders, category_col, also=[total("freight_value").alias("freight_total")]
    )
    return summary.drop("avg_sla_breach_days")


def approx_lead_time_quantiles(
    rows: DataFrame, group_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of lead time using mergeable sketches."""
    probabilities = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    quantiles = F.percentile_approx(
        "lead_seconds", list(probabilities.values()), round(1 / rank_error)
    )
    quantile_cols = (
        timeline.seconds_to_days(quantiles[i]).alias(name)
        for i, name in enumerate(probabilities)
    )
    return (
        aggregate_per_order(select_measurable_deliveries(rows), group_col)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_orders"), *quantile_cols)
    )


def compute_estimate_padding(
    rows: DataFrame, group_col: str, target_pct: int = ON_TIME_TARGET_PCT
) -> DataFrame:
    """Compute the minimum whole days to add to each group's estimates to meet the on-time target.

    A negative ``padding_days`` means that customers could be promised an earlier date.
    """
    breach_days = F.col("days")
    n_orders = F.col("count")
    # Window partitions stay small: one row per distinct number of days.
    group_window = Window.partitionBy(group_col)
    meets_target = 100 * F.sum(n_orders).over(
        group_window.orderBy(breach_days)
    ) >= target_pct * F.sum(n_orders).over(group_window)
    return (
        aggregate_per_order(select_measurable_deliveries(rows), group_col)
        .groupBy(group_col, timeline.ceil_days(F.col("breach_seconds")).alias("days"))
        .count()
        .withColumn("enough", F.when(meets_target, breach_days))
        .groupBy(group_col)
        .agg(
            F.sum(n_orders).alias("n_orders"),
            percent(
                sum_counts(F.when(breach_days <= 0, n_orders)), F.sum(n_orders)
            ).alias("on_time_pct"),
            F.min("enough").alias("padding_days"),
        )
    )


def compare_year_on_year(monthly_rates: DataFrame) -> DataFrame:
    """Compare each month's delay rate with the trailing year and the same month a year earlier.

    A seasonal spike recurs a year later and leaves the trailing rate flat; a sustained decline in
    performance raises both.
    """
    # The unpartitioned window stays small: one row per month.
    month_window = Window.orderBy(F.floor(F.col(MONTH) / 100) * 12 + F.col(MONTH) % 100)

    def compute_window_rate(start_offset: int, end_offset: int) -> Column:
        window = month_window.rangeBetween(start_offset, end_offset)
        return percent(F.sum("n_delayed").over(window), F.sum("n_orders").over(window))

    return monthly_rates.select(
        MONTH,
        *RATE_COLUMNS,
        compute_window_rate(-11, 0).alias("trailing_year_rate_pct"),
        compute_window_rate(-12, -12).alias("year_earlier_rate_pct"),
    )
