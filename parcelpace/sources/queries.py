"""Named queries over the zipped exports in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from parcelpace.schemas import ORDERS, REVIEWS, TYPED_REVIEWS
from parcelpace.sources import archives


def archive_manifest_check(spark: SparkSession, source: str) -> DataFrame:
    """Report which of the seven required files each archive contains, with record counts."""
    counts_df = archives.unpack_archives(
        archives.read_archives(spark, source), records_of="none"
    )
    return archives.manifest(counts_df).drop("modified_at")


def zip_csv_order_scan(spark: SparkSession, source: str) -> DataFrame:
    """Read typed orders from the archives. Bad archives are reported; bad values become null."""
    return archives.scan_archives(archives.read_archives(spark, source), ORDERS)


def zip_csv_review_scan(spark: SparkSession, source: str) -> DataFrame:
    """Read typed reviews from the archives, preserving multi-line comments."""
    return archives.scan_archives(
        archives.read_archives(spark, source), REVIEWS, TYPED_REVIEWS
    )


def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each exported column's type and count the values that rule out a narrower one."""
    return archives.infer_column_types(
        archives.unpack_archives(archives.read_archives(spark, source))
    )
