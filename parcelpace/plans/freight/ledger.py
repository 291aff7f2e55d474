"""Freight totals for financial reporting, as decimals that are exact to the cent."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import sum_counts, sum_money, total
from parcelpace.functions.populations import all_not_null, has_failed, is_valid_order
from parcelpace.operators.reshaping import (
    single_row_dataframe,
    aggregate_to_labelled_rows,
)
from parcelpace.schemas import MONTH, PURCHASED


def reconcile_freight(
    orders: DataFrame, items: DataFrame, fact_rows: DataFrame
) -> DataFrame:
    """Aggregate all order lines into four reconciliation buckets and append the fact table total.

    Freight in the ``fact`` and ``loaded`` buckets matches unless there are duplicate order ids.
    """
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("n_rows"), total("freight_value").alias("freight_value")
    )
    order_flags = orders.groupBy("order_id").agg(
        F.max(all_not_null(PURCHASED)).alias("dated")
    )
    bucket_conditions = {
        "no_order_id": F.isnull("order_id"),
        "unknown_order": all_not_null("order_id") & F.isnull("dated"),
        "no_purchase_time": ~F.col("dated"),
        "loaded": F.col("dated"),
    }
    bucket_aggs = {
        name: {
            "n_rows": sum_counts(F.when(condition, F.col("n_rows"))),
            "freight_total": sum_money(F.when(condition, F.col("freight_value"))),
        }
        for name, condition in bucket_conditions.items()
    }
    fact_aggs = {
        "n_rows": F.count("*"),
        "freight_total": sum_money(F.col("freight_value")),
    }
    return aggregate_to_labelled_rows(
        item_totals.join(order_flags, "order_id", "left"), "bucket", bucket_aggs
    ).unionByName(
        aggregate_to_labelled_rows(
            fact_rows.filter(is_valid_order()), "bucket", {"fact": fact_aggs}
        )
    )


def build_spend_rollup(deliveries: DataFrame) -> DataFrame:
    """Roll up freight by month and route; null keys mark monthly subtotals and the grand total."""
    freight = F.col("freight_value")
    amounts = {
        "freight_total": freight,
        "late_freight": F.when(timeline.is_late(), freight),
        "failed_freight": F.when(has_failed(), freight),
    }
    route_totals = (
        deliveries.filter(is_valid_order())
        .groupBy(timeline.purchase_month().alias(MONTH), "route")
        .agg(
            F.count("*").alias("n_deliveries"),
            *(sum_money(amount).alias(name) for name, amount in amounts.items()),
        )
    )

    def sum_measures(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            sum_counts("n_deliveries").alias("n_deliveries"),
            *(sum_money(F.col(name)).alias(name) for name in amounts),
        )

    # A rollup of empty input has no grand total row, so add an all-null row to guarantee one.
    null_row = single_row_dataframe(deliveries.sparkSession)
    rollup = sum_measures(route_totals.rollup(MONTH, "route")).unionByName(
        null_row, allowMissingColumns=True
    )
    return sum_measures(rollup.groupBy(MONTH, "route"))
