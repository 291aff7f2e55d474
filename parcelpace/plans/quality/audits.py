"""Audits of data quality issues that a load would mask. None use joins, avoiding join skew."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.amounts import sum_counts, percent
from parcelpace.functions.populations import all_not_null, has_delivered_status
from parcelpace.operators.reshaping import aggregate_to_labelled_rows, union_by_name
from parcelpace.schemas import (
    APPROVED,
    CUSTOMERS,
    DELIVERED,
    ESTIMATED,
    EXPORTS,
    HANDED_OVER,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED,
    REVIEWS,
    SELLERS,
    TEXT,
    TRANSLATIONS,
    Export,
)
from parcelpace.sources.exports import Exports


class ForeignKey(NamedTuple):
    """Every value of ``column`` in ``source`` should exist in the same column of ``target``."""

    name: str
    source: Export
    column: str
    target: Export


FOREIGN_KEYS = (
    ForeignKey("order_customer", ORDERS, "customer_id", CUSTOMERS),
    ForeignKey("order_item", ORDERS, "order_id", ITEMS),
    ForeignKey("item_order", ITEMS, "order_id", ORDERS),
    ForeignKey("item_product", ITEMS, "product_id", PRODUCTS),
    ForeignKey("item_seller", ITEMS, "seller_id", SELLERS),
    ForeignKey("product_translation", PRODUCTS, "product_category_name", TRANSLATIONS),
    ForeignKey("review_order", REVIEWS, "order_id", ORDERS),
)

# Each check fails when the first timestamp is earlier than the second.
SEQUENCE_CHECKS = {
    "approval_before_purchase": (APPROVED, PURCHASED),
    "handover_before_approval": (HANDED_OVER, APPROVED),
    "delivery_before_handover": (DELIVERED, HANDED_OVER),
    "delivery_before_purchase": (DELIVERED, PURCHASED),
    "estimate_before_purchase": (ESTIMATED, PURCHASED),
}


def check_natural_keys(exports: Exports) -> DataFrame:
    """Count duplicate keys, null-key rows and keys with conflicting rows in each export."""
    return union_by_name(
        _check_natural_key(exports[export], export) for export in EXPORTS
    )


def _check_natural_key(df: DataFrame, export: Export) -> DataFrame:
    per_key = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*export.key)
        .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("variants"))
    )
    n_rows = F.col("n_rows")
    has_null_key = reduce(or_, map(F.isnull, export.key))
    return per_key.agg(
        F.lit(export.table).alias("table_name"),
        sum_counts(n_rows).alias("n_rows"),
        F.count("*").alias("n_distinct"),
        sum_counts(F.when(has_null_key, n_rows)).alias("n_null_key_rows"),
        F.count_if(n_rows > 1).alias("n_repeated_keys"),
        F.count_if(F.col("variants") > 1).alias("n_conflicting_keys"),
    ).withColumn("passed", n_rows == F.col("n_distinct"))


def check_referential_integrity(exports: Exports) -> DataFrame:
    """Count nulls, orphan rows and distinct orphan values for each foreign key."""
    columns = dict.fromkeys(fk.column for fk in FOREIGN_KEYS)
    return union_by_name(_count_orphans(exports, column) for column in columns)


def _count_orphans(exports: Exports, column: str) -> DataFrame:
    """Count orphans for all foreign keys on ``column`` from one set of per-table value counts."""
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.column == column]
    tables = list(
        dict.fromkeys(table for fk in foreign_keys for table in (fk.source, fk.target))
    )
    key_values = union_by_name(
        exports[table].select(column, F.lit(index).alias("place"))
        for index, table in enumerate(tables)
    )
    counts = key_values.groupBy(column).agg(
        *(
            F.count_if(F.col("place") == index).alias(t.table)
            for index, t in enumerate(tables)
        )
    )

    def build_aggs(fk: ForeignKey) -> dict[str, Column]:
        n_rows = F.col(fk.source.table)
        is_orphan = (
            F.col(column).isNotNull() & (n_rows > 0) & (F.col(fk.target.table) == 0)
        )
        return {
            "n_rows": sum_counts(n_rows),
            "n_null": sum_counts(F.when(F.isnull(column), n_rows)),
            "n_orphan_rows": sum_counts(F.when(is_orphan, n_rows)),
            "n_orphan_keys": F.count_if(is_orphan),
        }

    return aggregate_to_labelled_rows(
        counts, "link", {fk.name: build_aggs(fk) for fk in foreign_keys}
    )


def profile_exports(exports: Exports) -> DataFrame:
    """Compute null, empty-string and exact distinct counts for every column of every export."""
    return union_by_name(
        profile_columns(exports[export]).select(
            F.lit(export.table).alias("table_name"), "*"
        )
        for export in EXPORTS
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile a table in one pass, with one row per column. Null counts as a distinct value."""
    column_aggs = {}
    for field in df.schema:
        n_null = F.count_if(F.isnull(field.name))
        is_empty = F.col(field.name) == "" if field.dataType == TEXT else F.lit(False)
        column_aggs[field.name] = {
            "n_rows": F.count("*"),
            "n_null": n_null,
            "n_empty": F.count_if(is_empty),
            "n_distinct": F.count_distinct(field.name) + (n_null > 0).cast("long"),
            "n_complete_rows": F.count_if(all_not_null(*df.columns)),
        }
    return aggregate_to_labelled_rows(df, "column_name", column_aggs)


def audit_milestone_sequence(orders: DataFrame) -> DataFrame:
    """Count tested and failing orders for each timestamp sequence and status consistency check."""
    checks = {
        name: (all_not_null(first, second), F.col(first) < F.col(second))
        for name, (first, second) in SEQUENCE_CHECKS.items()
    }
    checks["delivered_without_time"] = (has_delivered_status(), F.isnull(DELIVERED))
    checks["time_without_delivered"] = (
        all_not_null(DELIVERED),
        ~has_delivered_status().eqNullSafe(True),
    )
    check_aggs = {
        name: {"n_tested": F.count_if(tested), "n_failed": F.count_if(tested & failed)}
        for name, (tested, failed) in checks.items()
    }
    return aggregate_to_labelled_rows(orders, "check_name", check_aggs).withColumn(
        "failed_pct", percent(F.col("n_failed"), F.col("n_tested"))
    )
