"""Named queries that run a report job on a source folder and return its summary metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelpace.reports.dashboard import REQUIRED_DIMENSIONS, refresh_dashboard
from parcelpace.reports.exploration import run_studies
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import create_work_folder
from parcelpace.warehouse.load import load_without_validation
from parcelpace.warehouse.tables import Warehouse


def _loaded(spark: SparkSession, source: str) -> Warehouse:
    warehouse = Warehouse(spark, create_work_folder(spark))
    load_without_validation(Exports.open(spark, source), warehouse, REQUIRED_DIMENSIONS)
    return warehouse


def dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Load a temporary warehouse and refresh all eleven dashboard tiles from it."""
    return refresh_dashboard(_loaded(spark, source), create_work_folder(spark))


def dashboard_period_refresh(
    spark: SparkSession,
    source: str,
    start: datetime = datetime(2024, 6, 15),
    end: datetime = datetime(2024, 12, 15),
) -> DataFrame:
    """Refresh the dashboard tiles for one purchase period from a warehouse with full history."""
    return refresh_dashboard(
        _loaded(spark, source), create_work_folder(spark), start, end
    )


def exploration_report(spark: SparkSession, source: str) -> DataFrame:
    """Run the exploratory analyses of delivery durations, slow sellers and review scores."""
    return run_studies(Exports.open(spark, source), create_work_folder(spark))
