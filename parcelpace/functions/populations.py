"""Order filters for metrics. Statuses match exactly: ``Delivered`` is not ``delivered``."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpace.schemas import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    HANDED_OVER,
    ORDERS,
    PURCHASED,
)

# Order statuses as the marketplace exports them.
DELIVERED_STATUS = "delivered"
FAILED_STATUSES = ("canceled", "unavailable")


def all_not_null(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_valid_order() -> Column:
    """Match orders with an id and a purchase timestamp, as required by the fact table."""
    return all_not_null("order_id", PURCHASED)


def has_delivered_status() -> Column:
    """Match orders with a delivered status, even if the delivery timestamp is null."""
    return F.col("order_status") == DELIVERED_STATUS


def has_failed() -> Column:
    """Match canceled or unavailable orders."""
    return F.col("order_status").isin(*FAILED_STATUSES)


def is_open() -> Column:
    """Match valid orders with no delivery timestamp and no delivered or failed status."""
    is_closed = F.coalesce(has_delivered_status() | has_failed(), F.lit(False))
    return is_valid_order() & F.isnull(DELIVERED) & ~is_closed


def has_delivery_outcome() -> Column:
    """Match valid, delivered orders with known lateness: the denominator of every delay rate."""
    return (
        is_valid_order() & has_delivered_status() & all_not_null(DELIVERED, ESTIMATED)
    )


def has_both_phases() -> Column:
    """Match orders with a delivery outcome and measurable seller and carrier phases."""
    return has_delivery_outcome() & all_not_null(APPROVED, HANDED_OVER)


def is_complete_delivery() -> Column:
    """Match delivered orders with no nulls in any column of the orders schema."""
    return has_delivered_status() & all_not_null(*ORDERS.schema.names)
