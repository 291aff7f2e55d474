"""Quality gate for order exports, and quarantine for invalid orders (delivered before purchase)."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.amounts import sum_counts
from parcelpace.functions.timeline import is_delivered_before_purchase
from parcelpace.storage.table import write_results

log = logging.getLogger(__name__)


class QualityGateResult(NamedTuple):
    """Quality gate outcome. Invalid orders (``n_invalid``) cause a warning but never a failure."""

    n_rows: int
    n_distinct: int
    n_invalid: int
    passed: bool


class QualityGateFailed(RuntimeError):
    """Raised when an order export has duplicate order ids and must not be loaded."""

    def __init__(self, result: QualityGateResult):
        super().__init__(
            f"{result.n_rows} orders have only {result.n_distinct} distinct ids"
        )
        self.verdict = result


def count_rows_per_order(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Count total and invalid rows per order id. Unlike a distinct count, null counts as an id."""
    return orders.groupBy(*group_cols, "order_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_delivered_before_purchase()).alias("n_invalid"),
    )


def assess_order_quality(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the gate metrics in a single pass: one row overall, or one per ``group_cols`` key."""
    return (
        count_rows_per_order(orders, *group_cols)
        .groupBy(*group_cols)
        .agg(
            sum_counts("n_rows").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            sum_counts("n_invalid").alias("n_invalid"),
        )
        .withColumn("passed", F.col("n_rows") == F.col("n_distinct"))
    )


def collect_gate_result(assessment: DataFrame) -> QualityGateResult:
    """Collect the result of ``assess_order_quality`` and warn if any orders are invalid."""
    result = QualityGateResult(*assessment.first())
    if result.n_invalid:
        log.warning("orders delivered before their purchase: %d", result.n_invalid)
    return result


def enforce_quality_gate(orders: DataFrame) -> QualityGateResult:
    """Validate the orders and raise ``QualityGateFailed`` unless their ids are unique."""
    result = collect_gate_result(assess_order_quality(orders))
    if not result.passed:
        raise QualityGateFailed(result)
    return result


def with_reject_reason(orders: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for valid orders, including open ones."""
    return orders.withColumn(
        "reject_reason",
        F.when(is_delivered_before_purchase(), "delivered_before_purchase"),
    )


def quarantine(orders: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write and return ``clean_orders`` and ``quarantined_orders``, overwriting previous output."""
    flagged = with_reject_reason(orders)
    is_valid = F.col("reject_reason").isNull()
    outputs = {
        "clean_orders": flagged.filter(is_valid).drop("reject_reason"),
        "quarantined_orders": flagged.filter(~is_valid),
    }
    clean, rejected = write_results(orders.sparkSession, output_dir, outputs).values()
    return clean, rejected
