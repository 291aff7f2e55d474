"""Streaming jobs that maintain dashboard metrics. Each micro-batch shuffles only its own keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import percent
from parcelpace.functions.populations import all_not_null, has_delivery_outcome
from parcelpace.operators.joins import pushdown_semi_join, skew_join
from parcelpace.operators.latest import deduplicate_by_key
from parcelpace.plans.customers.reviews import aggregate_order_outcomes
from parcelpace.plans.quality.gate import count_rows_per_order
from parcelpace.plans.star.dimensions import REVIEW_DIMENSION
from parcelpace.schemas import (
    INT,
    LOAD_SEQ,
    LONG,
    MONTH,
    ORDERS,
    REVIEWS,
    TEXT,
    schema_of,
)
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import Table
from parcelpace.streaming.job import StreamJob, read_file_stream
from parcelpace.streaming.revisions import COUNTED, build_changelog
from parcelpace.streaming.totals import SEED_BATCH, RunningTotals
from parcelpace.warehouse.tables import with_load_seq


class MonthlyDelayTrend(StreamJob):
    """Maintains the delay rate per purchase month, retracting superseded order versions.

    Spark's state store holds the latest version of each order. The first batch initializes it from
    the exported orders; later batches access only the state buckets of the orders they contain.
    """

    name = "monthly_delay_trend"
    needs_rows_in_stream = True

    def __init__(self, spark: SparkSession, folder: str, exports: Exports):
        super().__init__(spark, folder)
        self._exports = exports
        self._exported = Table(
            spark, folder, f"{self.name}_export", ORDERS.change_schema
        )
        sum_cols = ["n_orders", "n_delayed"]
        derived_cols = {
            "delay_rate_pct": percent(F.col("n_delayed"), F.col("n_orders"))
        }
        self._figures = RunningTotals(
            spark, folder, self.name, {MONTH: INT}, sum_cols, derived_cols
        )

    def seed(self) -> None:
        self._exported.overwrite(
            with_load_seq(deduplicate_by_key(self._exports.orders, ORDERS.key))
        )
        self.apply(
            _with_trend_contribution(self._exported.read()).withColumn(
                "sign", F.lit(1)
            ),
            SEED_BATCH,
        )

    def arrivals(self, path: str, **read_options: object) -> DataFrame:
        """Return a changelog stream of each order's purchase month and delay flag."""
        snapshot = read_file_stream(
            self.spark, str(self._exported.path), ORDERS.change_schema
        )
        changes = (
            super().arrivals(path, **read_options).withColumn(COUNTED, F.lit(False))
        )
        versions = _with_trend_contribution(
            changes.unionByName(snapshot.withColumn(COUNTED, F.lit(True)))
        )
        order_by = [
            LOAD_SEQ,
            *(name for name in ORDERS.schema.names if name not in ORDERS.key),
        ]
        return build_changelog(versions, ORDERS.key, order_by, [MONTH, "is_delayed"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = {
            "n_orders": F.col("sign"),
            "n_delayed": F.col("sign") * F.col("is_delayed"),
        }
        self._figures.add(
            batch_df.filter(all_not_null(MONTH)).withColumns(deltas), batch_id
        )

    def result(self) -> DataFrame:
        return self._figures.read()


def _with_trend_contribution(orders: DataFrame) -> DataFrame:
    """Add the purchase month and delay flag; both are null for orders with no delivery outcome."""
    columns = {
        MONTH: timeline.purchase_month(),
        "is_delayed": timeline.is_late().cast(INT),
    }
    return orders.withColumns(
        {name: F.when(has_delivery_outcome(), value) for name, value in columns.items()}
    )


class ReviewScoreTrend(StreamJob):
    """Maintains the average review score of late and on-time orders per purchase month.

    A duplicate review is counted once but may raise the score held in Spark's state store. Orders
    are static and stored sorted by ID, so each batch can look up only the ones it needs.
    """

    name = "review_score_by_delay"
    arriving_schema = REVIEWS.schema
    needs_rows_in_stream = True

    def __init__(self, spark: SparkSession, folder: str, exports: Exports):
        super().__init__(spark, folder)
        self._exports = exports
        group_cols = {MONTH: INT, "delivery_status": TEXT}
        outcome_schema = schema_of({"order_id": TEXT, **group_cols})
        self._outcomes = Table(
            spark, folder, f"{self.name}_orders", outcome_schema, sort_by=ORDERS.key
        )
        sum_cols = ["n_reviews", "points"]
        derived_cols = {"avg_review_score": F.try_divide("points", "n_reviews")}
        self._figures = RunningTotals(
            spark, folder, self.name, group_cols, sum_cols, derived_cols
        )

    def seed(self) -> None:
        self._outcomes.overwrite(
            aggregate_order_outcomes(self._exports.orders).drop("days_late")
        )
        self._figures.create()

    def arrivals(self, path: str, **read_options: object) -> DataFrame:
        """Return a changelog stream of review scores."""
        reviews = REVIEW_DIMENSION.convert(super().arrivals(path, **read_options))
        score_cols = ["review_score"]
        return build_changelog(
            reviews.filter(all_not_null(*score_cols)),
            REVIEWS.key,
            score_cols,
            score_cols,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes = pushdown_semi_join(self._outcomes.read(), batch_df, "order_id")
        sign = F.col("sign").cast(LONG)
        deltas = {"n_reviews": sign, "points": sign * F.col("review_score")}
        self._figures.add(
            skew_join(batch_df, outcomes, "order_id").withColumns(deltas), batch_id
        )

    def result(self) -> DataFrame:
        return self._figures.read().drop("points")


class LoadQualityLog(StreamJob):
    """Maintains the quality gate result for each load, even if its rows span several batches."""

    name = "load_quality"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        id_schema = schema_of({LOAD_SEQ: LONG, "order_id": TEXT})
        self._seen = Table(spark, folder, f"{self.name}_ids", id_schema)
        sum_cols = ["n_rows", "n_distinct", "n_invalid"]
        derived_cols = {"passed": F.col("n_rows") == F.col("n_distinct")}
        self._verdicts = RunningTotals(
            spark, folder, self.name, {LOAD_SEQ: LONG}, sum_cols, derived_cols
        )

    def seed(self) -> None:
        self._seen.create()
        self._verdicts.create()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_seq, max_seq = batch_df.agg(F.min(LOAD_SEQ), F.max(LOAD_SEQ)).first()
        if min_seq is None:
            return
        # Parquet statistics prune other loads. Use a union instead of a join so null IDs match.
        seen_ids = self._seen.read().filter(F.col(LOAD_SEQ).between(min_seq, max_seq))
        combined_df = count_rows_per_order(batch_df, LOAD_SEQ).unionByName(
            seen_ids, allowMissingColumns=True
        )
        is_new = ~F.bool_or(F.isnull("n_rows"))
        with ScratchSpace(self.spark) as scratch:
            order_counts = scratch.materialize(
                combined_df.groupBy(LOAD_SEQ, "order_id")
                .agg(
                    F.sum("n_rows").alias("n_rows"),
                    F.sum("n_invalid").alias("n_invalid"),
                    is_new.cast(LONG).alias("n_distinct"),
                )
                .filter(all_not_null("n_rows"))
            )
            self._verdicts.add(order_counts, batch_id)
            self._seen.append(
                order_counts.filter(F.col("n_distinct") == 1).select(
                    LOAD_SEQ, "order_id"
                )
            )

    def result(self) -> DataFrame:
        return self._verdicts.read()
