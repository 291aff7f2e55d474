"""Named queries that fit and apply the delay model on a source folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.risk import evaluation, features, scoring
from parcelpace.risk.features import LABEL, STATE_FEATURES, StateEncoding
from parcelpace.risk.model import DelayModel
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import ScratchSpace, materialize, create_work_folder

HOLDOUT_CUTOFF = datetime(2024, 7, 1)


def state_index_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Return the category index of each seller and customer state, most frequent first."""
    features_df = features.build_feature_rows(Exports.open(spark, source))
    return features.build_state_indexes(features.count_by_features(features_df))


def delay_feature_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the model input per order and seller: encoded states, purchase hour and label."""
    id_columns = ["order_id", "seller_id"]
    raw_df = features.build_feature_rows(Exports.open(spark, source))
    features_df = materialize(
        features.with_default_hour(raw_df).select(
            *id_columns, *features.FEATURES, LABEL
        )
    )
    index_columns = (
        F.col(f"{feature}_index").cast("int") for feature in STATE_FEATURES
    )
    encoded_df = StateEncoding.fit(features.count_by_features(features_df)).transform(
        features_df
    )
    return encoded_df.select(
        *id_columns, *STATE_FEATURES, *index_columns, "purchase_hour", LABEL
    )


def delay_model_fit(spark: SparkSession, source: str) -> DataFrame:
    """Train and save the model; return its risk and the observed delays per feature combination."""
    feature_counts = materialize(
        features.count_by_features(
            features.build_feature_rows(Exports.open(spark, source))
        )
    )
    folder = create_work_folder(spark)
    DelayModel.fit(feature_counts).save(spark, folder)
    return evaluation.build_risk_table(DelayModel.load(spark, folder), feature_counts)


def delay_model_holdout(
    spark: SparkSession, source: str, cutoff: datetime = HOLDOUT_CUTOFF
) -> DataFrame:
    """Return predicted risk and observed delays for the time-based holdout set."""
    exports = Exports.open(spark, source)
    return evaluation.evaluate_holdout(exports, cutoff, create_work_folder(spark))[
        "holdout_risks"
    ]


def delay_model_accuracy(
    spark: SparkSession, source: str, cutoff: datetime = HOLDOUT_CUTOFF
) -> DataFrame:
    """Return ROC AUC and MSE on the holdout set, along with the MSE of a constant baseline."""
    exports = Exports.open(spark, source)
    return evaluation.evaluate_holdout(exports, cutoff, create_work_folder(spark))[
        "holdout_accuracy"
    ]


def fact_deliveries_scored(spark: SparkSession, source: str) -> DataFrame:
    """Return the warehouse fact table with each delivered order's delay probability."""
    return scoring.build_scored_fact(
        Exports.open(spark, source), ScratchSpace(spark)
    ).rows


def forward_delay_risk(spark: SparkSession, source: str) -> DataFrame:
    """Predict every order's delay probability, including open orders unscored in the fact table."""
    return scoring.predict_delay_risk(Exports.open(spark, source), ScratchSpace(spark))


def open_order_risk(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of open deliveries expected to arrive late on each route."""
    return scoring.aggregate_open_risk_by_route(
        Exports.open(spark, source), ScratchSpace(spark)
    )
