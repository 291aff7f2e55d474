"""Named data quality queries for the exports in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from parcelpace.plans.quality import audits, gate
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import materialize, create_work_folder


def order_quality_gate(spark: SparkSession, source: str) -> DataFrame:
    """Report whether orders can be loaded. Duplicate ids fail; invalid orders only warn."""
    assessment = materialize(
        gate.assess_order_quality(Exports.open(spark, source).orders)
    )
    gate.collect_gate_result(assessment)
    return assessment


def quarantine_orders(spark: SparkSession, source: str) -> DataFrame:
    """Split orders into clean and quarantined tables, then read both back and union them."""
    clean, rejected = gate.quarantine(
        Exports.open(spark, source).orders, create_work_folder(spark)
    )
    return clean.unionByName(rejected, allowMissingColumns=True)


def source_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Check each export's natural key for duplicates, nulls and conflicting rows."""
    return audits.check_natural_keys(Exports.open(spark, source))


def orphan_reference_report(spark: SparkSession, source: str) -> DataFrame:
    """Report orphaned foreign keys, which the fact table would map to UNKNOWN or drop."""
    return audits.check_referential_integrity(Exports.open(spark, source))


def missing_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile missing values and exact cardinality for every exported column."""
    return audits.profile_exports(Exports.open(spark, source))


def milestone_sequence_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count orders whose timestamps are out of sequence or inconsistent with their status."""
    return audits.audit_milestone_sequence(Exports.open(spark, source).orders)
