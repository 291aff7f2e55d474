"""Named queries that stream a source folder's changes through a job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from parcelpace.plans.star.dimensions import (
    CUSTOMER_DIMENSION,
    SELLER_DIMENSION,
    Dimension,
)
from parcelpace.schemas import FACT, ORDERS, REVIEWS
from parcelpace.sources.exports import CHANGE_TABLES, Exports, table_path
from parcelpace.storage.scratch import create_work_folder
from parcelpace.streaming.alerts import LateDeliveryAlerts
from parcelpace.streaming.figures import (
    LoadQualityLog,
    MonthlyDelayTrend,
    ReviewScoreTrend,
)
from parcelpace.streaming.inbox import ArchiveInbox
from parcelpace.streaming.job import StreamJob
from parcelpace.streaming.scoring import DelayScoring
from parcelpace.streaming.warehouse import DimensionRefresh, FactRefresh
from parcelpace.warehouse.tables import Warehouse


def _run(job: StreamJob, source: str, table: str = CHANGE_TABLES[ORDERS]) -> DataFrame:
    return job.catch_up(str(table_path(job.spark, source, table)))


def incremental_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Upsert a stream of new and corrected orders into the fact table and return it."""
    job = FactRefresh(
        Exports.open(spark, source), Warehouse(spark, create_work_folder(spark))
    )
    return _run(job, source).select(*FACT.names)


def _run_dimension_refresh(
    spark: SparkSession, source: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse(spark, create_work_folder(spark))
    job = DimensionRefresh(Exports.open(spark, source), warehouse, dimension)
    return _run(job, source, CHANGE_TABLES[dimension.export])


def stream_customer_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert a stream of late-arriving changes into the customer dimension and return it."""
    return _run_dimension_refresh(spark, source, CUSTOMER_DIMENSION)


def stream_seller_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert a stream of late-arriving changes into the seller dimension and return it."""
    return _run_dimension_refresh(spark, source, SELLER_DIMENSION)


def stream_load_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return the quality gate result for each order load in the stream."""
    return _run(LoadQualityLog(spark, create_work_folder(spark)), source)


def stream_monthly_delay_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly delay rate, updated as orders are delivered, corrected or canceled."""
    return _run(
        MonthlyDelayTrend(
            spark, create_work_folder(spark), Exports.open(spark, source)
        ),
        source,
    )


def stream_late_delivery_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return one alert per order that an incoming load reports as late for the first time."""
    return _run(
        LateDeliveryAlerts(
            spark, create_work_folder(spark), Exports.open(spark, source)
        ),
        source,
    )


def stream_review_score_by_delay(spark: SparkSession, source: str) -> DataFrame:
    """Stream reviews and return average scores of late and on-time orders per purchase month."""
    job = ReviewScoreTrend(
        spark, create_work_folder(spark), Exports.open(spark, source)
    )
    return _run(job, source, REVIEWS.table)


def stream_delay_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Score incoming orders for delay risk using a model saved before the stream starts."""
    return _run(
        DelayScoring(spark, create_work_folder(spark), Exports.open(spark, source)),
        source,
    )


def archive_inbox_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Ingest incoming archives and return each one's status and metrics for its warehouse rows."""
    return ArchiveInbox(Warehouse(spark, create_work_folder(spark))).catch_up(source)
