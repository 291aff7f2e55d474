"""Durations, lateness and calendar keys derived from an order's five timestamps.

Raw orders and the fact table share these column names, so every expression works on both.
Durations stay in integer seconds until the last step, so sums are exact and equal means compare
equal regardless of partitioning.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpace.schemas import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    HANDED_OVER,
    PURCHASED,
    TIME,
)

SECONDS_PER_DAY = 86_400


def at(timestamp: datetime) -> Column:
    """Build a timezone-naive literal. Plain ``lit`` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast(TIME)


def seconds_between(start: str, end: str) -> Column:
    """Return the signed seconds from ``start`` to ``end``; null if either is null."""
    return (F.col(end) - F.col(start)).cast("long")


def calendar_days_between(start: str, end: str) -> Column:
    """Return the signed difference in calendar days: 23:59 to 00:01 is one day."""
    return F.datediff(F.col(end).cast("date"), F.col(start).cast("date"))


def seconds_to_days(seconds: Column) -> Column:
    """Convert seconds to fractional days."""
    return seconds / SECONDS_PER_DAY


def ceil_days(seconds: Column) -> Column:
    """Convert seconds to whole days, rounding up."""
    return F.ceil(seconds_to_days(seconds)).cast("int")


def lead_seconds() -> Column:
    """Return the lead time, from purchase to delivery."""
    return seconds_between(PURCHASED, DELIVERED)


def processing_seconds() -> Column:
    """Return the seller processing time, from payment approval to carrier handover."""
    return seconds_between(APPROVED, HANDED_OVER)


def transit_seconds() -> Column:
    """Return the transit time, from carrier handover to delivery."""
    return seconds_between(HANDED_OVER, DELIVERED)


def breach_seconds() -> Column:
    """Return the seconds from estimated to actual delivery; negative for early deliveries."""
    return seconds_between(ESTIMATED, DELIVERED)


def is_late() -> Column:
    """Check whether delivery was strictly after the estimate. Null means unknown, not on time."""
    return F.col(DELIVERED) > F.col(ESTIMATED)


def is_delivered_before_purchase() -> Column:
    """Check whether delivery precedes purchase; null if either timestamp is null."""
    return F.col(DELIVERED) < F.col(PURCHASED)


def purchase_hour() -> Column:
    """Return the purchase hour, 0 to 23."""
    return F.hour(PURCHASED)


def to_month_key(timestamp: Column) -> Column:
    """Convert a timestamp to an integer ``yyyyMM`` month key."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def purchase_month() -> Column:
    """Return the purchase month as the integer ``yyyyMM``."""
    return to_month_key(F.col(PURCHASED))
