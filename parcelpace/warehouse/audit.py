"""Reconcile the warehouse tables against their source data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.comparison import (
    differing_columns,
    rows_differ,
    side_by_side,
    prune_unchanged_keys,
)
from parcelpace.operators.latest import deduplicate_mostly_unique
from parcelpace.operators.reshaping import union_by_name
from parcelpace.plans.star.dimensions import ADDRESS_DIMENSIONS, DIMENSIONS
from parcelpace.plans.star.fact import build_fact
from parcelpace.schemas import LOAD_SEQ, ORDERS, TEXT, Export
from parcelpace.session import run_concurrently
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import write_results
from parcelpace.warehouse.tables import StarSchemaSnapshot, Warehouse, with_load_seq

FINDINGS_TABLE = "audit_findings"

_TABLE_KEYS = {
    **{d.name: d.key for d in DIMENSIONS},
    "fact_deliveries": ("order_id", "seller_id"),
}


class AuditFailed(RuntimeError):
    """Raised when the warehouse does not match its sources."""


def audit_warehouse(
    warehouse: Warehouse,
    exports: Exports,
    changes: Mapping[Export, DataFrame],
    folder: str,
) -> DataFrame:
    """Audit the warehouse, overwrite ``audit_findings`` in ``folder`` and return the findings.

    ``exports`` are the inputs of the last full load, and ``changes`` holds any later incremental
    loads. Each key in each table gets the first ``finding`` that applies: ``missing``, ``surplus``,
    ``repeated`` or ``different`` (which also sets ``different_columns``). ``n_stored`` is the key's
    stored row count. Load sequence numbers and delay probabilities are not compared. The warehouse
    is not modified.

    Rows are compared only for keys whose hashes differ, so a collision can hide a mismatch with a
    probability of about ``2 ** -64``. Line item corrections and quarantined orders are also
    reported as findings unless ``exports`` reflect them.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        expected = _build_expected_star(
            exports, changes, warehouse.fact.exported.load_seq(), scratch
        )
        tables = zip(StarSchemaSnapshot._fields, warehouse.read(), expected)
        checks = (partial(_audit_table, *table, scratch) for table in tables)
        findings = union_by_name(run_concurrently(warehouse.spark, checks))
        return write_results(warehouse.spark, folder, {FINDINGS_TABLE: findings})[
            FINDINGS_TABLE
        ]


def require_no_findings(findings: DataFrame) -> None:
    """Raise ``AuditFailed`` if there are any findings, with counts by table and finding type."""
    if counts := sorted(findings.groupBy("table_name", "finding").count().collect()):
        raise AuditFailed(
            "; ".join(f"{table}: {n} {finding}" for table, finding, n in counts)
        )


def _build_expected_star(
    exports: Exports,
    changes: Mapping[Export, DataFrame],
    watermark: int,
    scratch: ScratchSpace,
) -> StarSchemaSnapshot:
    """Build the four tables from source data only, so warehouse errors cannot carry over."""

    def get_versions(export: Export) -> DataFrame:
        newer_changes = (
            [changes[export].filter(F.col(LOAD_SEQ) > watermark)]
            if export in changes
            else []
        )
        return union_by_name(
            [with_load_seq(exports[export], watermark), *newer_changes]
        )

    tables = {}
    for dimension in DIMENSIONS:
        df = dimension.convert(get_versions(dimension.export))
        df = df.select(*dimension.schema.names, LOAD_SEQ)
        latest = deduplicate_mostly_unique(
            df, dimension.key, [LOAD_SEQ, *dimension.tie_break], scratch
        )
        tables[dimension.name] = latest.drop(LOAD_SEQ)
    orders = deduplicate_mostly_unique(
        get_versions(ORDERS), ORDERS.key, [LOAD_SEQ], scratch
    )
    overrides = {ORDERS: orders.drop(LOAD_SEQ)}
    for dimension in (address.dimension for address in ADDRESS_DIMENSIONS):
        overrides[dimension.export] = tables[dimension.name]
    fact = scratch.materialize(build_fact(exports.replacing(overrides)))
    return StarSchemaSnapshot(**tables, fact_deliveries=fact)


def _audit_table(
    table_name: str, stored: DataFrame, expected: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    key = _TABLE_KEYS[table_name]
    value_columns = sorted(set(expected.columns) - set(key))
    finding = (
        F.when(F.col("n_old") == 0, "missing")
        .when(F.col("n_new") == 0, "surplus")
        .when(F.col("n_old") > 1, "repeated")
        .when(rows_differ(), "different")
    )
    mismatched_columns = F.array_join(differing_columns(value_columns), ",")
    return (
        side_by_side(*prune_unchanged_keys(stored, expected, key, scratch), key)
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key[0]).alias("first_id"),
            (F.col(key[1]) if len(key) > 1 else F.lit(None).cast(TEXT)).alias(
                "second_id"
            ),
            "finding",
            F.col("n_old").alias("n_stored"),
            F.when(F.col("finding") == "different", mismatched_columns).alias(
                "different_columns"
            ),
        )
    )
