"""Evaluate the delay model on a time-based holdout set."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import sum_counts
from parcelpace.functions.populations import all_not_null, is_valid_order
from parcelpace.risk.features import (
    FEATURES,
    LABEL,
    count_by_features,
    build_feature_rows,
)
from parcelpace.risk.model import DelayModel
from parcelpace.schemas import PROBABILITY, PURCHASED
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import write_results


def build_risk_table(model: DelayModel, feature_counts: DataFrame) -> DataFrame:
    """Return predicted risk and observed delays for each feature combination with labelled rows."""
    return model.score(
        feature_counts.filter(F.col("n_rows") > 0).select(
            *FEATURES, "n_rows", "n_delayed"
        )
    )


def compute_accuracy_metrics(risk_table: DataFrame, base_rate: float) -> DataFrame:
    """Return one row with the risk table's ROC AUC and MSE, and the MSE of a constant baseline."""
    late = F.col("late")
    on_time = F.col("on_time")
    score = F.col(PROBABILITY)
    # This unpartitioned window has one row per distinct score, at most one per feature combination.
    cumulative_window = Window.orderBy(PROBABILITY)
    score_counts = (
        risk_table.groupBy(PROBABILITY)
        .agg(
            F.sum("n_delayed").cast("double").alias("late"),
            F.sum(F.col("n_rows") - F.col("n_delayed")).alias("on_time"),
        )
        .withColumn("outranked", F.sum(on_time).over(cumulative_window) - on_time / 2)
    )
    n_rows = F.sum(late + on_time)
    n_comparisons = F.sum(late) * F.sum(on_time)

    def mean_squared_error(prediction: Column) -> Column:
        return F.try_divide(
            F.sum(late * (1 - prediction) ** 2 + on_time * prediction**2), n_rows
        )

    return score_counts.agg(
        sum_counts(late + on_time).cast("long").alias("n_rows"),
        F.try_divide(F.sum(late), n_rows).alias("late_share"),
        F.try_divide(F.sum(score * (late + on_time)), n_rows).alias("mean_probability"),
        F.try_divide(F.sum(late * F.col("outranked")), n_comparisons).alias("roc_area"),
        mean_squared_error(score).alias("mean_squared_error"),
        mean_squared_error(F.lit(base_rate)).alias("baseline_mean_squared_error"),
    )


def evaluate_holdout(
    exports: Exports, cutoff: datetime, folder: str
) -> dict[str, DataFrame]:
    """Fit on orders purchased before ``cutoff`` and evaluate the model on the rest.

    Writes and returns ``holdout_risks`` and ``holdout_accuracy``. The baseline always predicts the
    training set's delay rate. Holdout rows are not used to fit the forest or the encoding.
    """
    spark = exports.orders.sparkSession
    labelled_df = build_feature_rows(exports).filter(
        is_valid_order() & all_not_null(LABEL)
    )
    split_df = labelled_df.withColumn(
        "held_out", F.col(PURCHASED) >= timeline.at(cutoff)
    )
    with ScratchSpace(spark) as scratch:
        feature_counts = scratch.materialize(count_by_features(split_df, "held_out"))
        train_counts = feature_counts.filter(~F.col("held_out"))
        base_rate = train_counts.agg(
            F.try_divide(F.sum("n_delayed"), F.sum("n_rows"))
        ).first()[0]
        risk_table = build_risk_table(
            DelayModel.fit(train_counts), feature_counts.filter("held_out")
        )
        results = {
            "holdout_risks": risk_table,
            "holdout_accuracy": compute_accuracy_metrics(risk_table, base_rate or 0.0),
        }
        return write_results(spark, folder, results)
