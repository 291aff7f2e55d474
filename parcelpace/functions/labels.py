"""Report labels for routes, delivery status and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for missing values in the warehouse.
UNKNOWN = "UNKNOWN"
UNKNOWN_SELLER = "UNKNOWN_SELLER"
UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"


def fill_unknown(column: str, placeholder: str = UNKNOWN) -> Column:
    """Replace nulls in the column with a placeholder."""
    return F.coalesce(F.col(column), F.lit(placeholder))


def route() -> Column:
    """Build a route label from the origin and destination states."""
    return F.concat("seller_state", F.lit(" -> "), "customer_state")


def delivery_status(is_late: Column) -> Column:
    """Return ``Delayed`` or ``On Time``; null if ``is_late`` is null."""
    return F.when(is_late, "Delayed").when(~is_late, "On Time")
