"""Named queries that run a storage job on a source folder and report on its output.

Each query writes to a new folder in the shared checkpoint directory. To keep the tables, call the
underlying job directly with your own target folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from parcelpace.plans.star.dimensions import (
    CUSTOMER_DIMENSION,
    REVIEW_DIMENSION,
    SELLER_DIMENSION,
    Dimension,
)
from parcelpace.plans.star.fact import build_fact
from parcelpace.schemas import CUSTOMERS, ITEMS, LOAD_SEQ, MONTH, ORDERS, SELLERS
from parcelpace.session import INPUT_BYTES_PER_PARTITION
from parcelpace.sources.archives import read_archives
from parcelpace.sources.exports import Exports, read_changes, table_path
from parcelpace.storage.batches import ParquetBatchWriter, export_in_batches
from parcelpace.storage.scratch import ScratchSpace, materialize, create_work_folder
from parcelpace.warehouse.load import (
    load_archives,
    load_exports,
    run_load_with_report,
    load_without_validation,
)
from parcelpace.warehouse.monthly import summarize_by_month
from parcelpace.warehouse.refresh import OrderRefresh
from parcelpace.warehouse.restatement import restate_routes
from parcelpace.warehouse.tables import DimensionTable, Warehouse, with_null_probability

SELLER_CITY_SQL = """
    SELECT coalesce(s.seller_state, 'UNKNOWN') AS seller_state,
           coalesce(s.seller_city, 'UNKNOWN') AS seller_city,
           count(*) AS n_deliveries,
           count_if(f.is_delayed = 1) AS n_delayed,
           count(DISTINCT c.customer_unique_id) AS n_buyers,
           count(low.order_id) AS n_low_rated
    FROM fact_deliveries f
    JOIN dim_sellers s ON s.seller_id = f.seller_id
    LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
    -- Appending nothing to the key gives this side its own shuffle, so a hot order can be split.
    LEFT JOIN (SELECT DISTINCT order_id FROM dim_reviews WHERE review_score <= 2) low
        ON low.order_id || '' = f.order_id
    GROUP BY 1, 2
"""


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_work_folder(spark))


def warehouse_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the hourly load end to end and return one summary row per table."""
    exports = Exports.open(spark, source, check_columns=True)
    return run_load_with_report(
        partial(load_exports, exports), _create_warehouse(spark)
    )


def archive_warehouse_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the hourly load from the raw zipped CSV exports and return one summary row per table."""
    return run_load_with_report(
        partial(load_archives, read_archives(spark, source)), _create_warehouse(spark)
    )


def _loaded(spark: SparkSession, source: str, dimension: Dimension) -> DimensionTable:
    table = DimensionTable(spark, create_work_folder(spark), dimension)
    table.load(Exports.open(spark, source)[dimension.export])
    return table


def dim_customers_load(spark: SparkSession, source: str) -> DataFrame:
    """Load and return the customer dimension, typed and deduplicated by customer id."""
    return _loaded(spark, source, CUSTOMER_DIMENSION).read().drop(LOAD_SEQ)


def dim_sellers_load(spark: SparkSession, source: str) -> DataFrame:
    """Load and return the seller dimension, typed and deduplicated by seller id."""
    return _loaded(spark, source, SELLER_DIMENSION).read().drop(LOAD_SEQ)


def dim_reviews_load(spark: SparkSession, source: str) -> DataFrame:
    """Load and return the review dimension, parsing dirty strings into scores and timestamps."""
    return _loaded(spark, source, REVIEW_DIMENSION).read().drop(LOAD_SEQ)


def _upsert_dimension(
    spark: SparkSession, source: str, dimension: Dimension
) -> DataFrame:
    table = _loaded(spark, source, dimension)
    table.merge(read_changes(spark, source, dimension.export))
    return table.read()


def customer_dim_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer dimension after upserting all late-arriving changes."""
    return _upsert_dimension(spark, source, CUSTOMER_DIMENSION)


def seller_dim_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Return the seller dimension after upserting all late-arriving changes."""
    return _upsert_dimension(spark, source, SELLER_DIMENSION)


def monthly_fact_sink(spark: SparkSession, source: str) -> DataFrame:
    """Write the partitioned fact table twice to simulate a rerun, and return a monthly summary."""
    fact_table = _create_warehouse(spark).fact
    with ScratchSpace(spark) as scratch:
        df = with_null_probability(
            scratch.materialize(build_fact(Exports.open(spark, source)))
        )
        fact_table.write_months(df)
        fact_table.write_months(df)
    return summarize_by_month(fact_table.read())


def fact_month_rebuild(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly fact row counts before and after merging new and corrected orders."""
    warehouse = _create_warehouse(spark)
    refresh = OrderRefresh.of_fact(Exports.open(spark, source), warehouse)
    refresh.seed()
    before = materialize(
        summarize_by_month(warehouse.fact.read()).select(
            MONTH, F.col("n_rows").alias("n_before")
        )
    )
    rewritten_months = refresh.merge(read_changes(spark, source, ORDERS))
    after = summarize_by_month(warehouse.fact.read()).select(
        MONTH,
        F.col("n_rows").alias("n_after"),
        F.col("n_delayed").alias("n_delayed_after"),
    )
    monthly_counts = before.join(after, MONTH, "full").fillna(0)
    return monthly_counts.withColumn("touched", F.col(MONTH).isin(rewritten_months))


def fact_route_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Apply late-arriving address changes and return the deliveries whose route changed."""
    warehouse = _create_warehouse(spark)
    address_dimensions = CUSTOMER_DIMENSION.name, SELLER_DIMENSION.name
    load_without_validation(Exports.open(spark, source), warehouse, address_dimensions)
    changes = (read_changes(spark, source, export) for export in (CUSTOMERS, SELLERS))
    return restate_routes(warehouse, *changes)


def batched_fact_export(spark: SparkSession, source: str) -> DataFrame:
    """Export the fact table to Parquet in batches and read the written files back."""
    fact = build_fact(Exports.open(spark, source))
    folder = ScratchSpace(spark).folder
    writer_factory = partial(
        ParquetBatchWriter, folder.uri(), to_arrow_schema(fact.schema)
    )
    estimated_partitions = (
        table_path(spark, source, ITEMS.table).size() // INPUT_BYTES_PER_PARTITION
    )
    n_writers = max(estimated_partitions, spark.sparkContext.defaultParallelism)
    export_in_batches(fact, writer_factory, writers=n_writers)
    return spark.read.schema(fact.schema).parquet(str(folder))


def warehouse_star_sql(spark: SparkSession, source: str) -> DataFrame:
    """Count deliveries, delays, buyers and low ratings per seller city with star schema SQL."""
    warehouse = _create_warehouse(spark)
    load_without_validation(Exports.open(spark, source), warehouse)
    return warehouse.sql(SELLER_CITY_SQL)
