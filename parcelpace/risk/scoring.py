"""Fit the delay model on a set of exports and score their deliveries."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.labels import route
from parcelpace.functions.populations import (
    has_delivered_status,
    is_open,
    is_valid_order,
)
from parcelpace.operators.joins import skew_join
from parcelpace.plans.star.fact import build_unfiltered_fact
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


class ScoringResult(NamedTuple):
    """Rows with their delay probability, and the model that scored them."""

    rows: DataFrame
    model: DelayModel


def train(exports: Exports) -> DelayModel:
    """Fit a model on all labelled deliveries in the exports."""
    with ScratchSpace(exports.orders.sparkSession) as scratch:
        return DelayModel.fit(
            scratch.materialize(count_by_features(build_feature_rows(exports)))
        )


def fit_and_score(df: DataFrame, scratch: ScratchSpace) -> ScoringResult:
    """Fit on all rows of ``df`` and score the valid orders.

    Each feature combination is scored once, and the scores are joined back to the rows.
    """
    df = scratch.materialize(df)
    feature_counts = scratch.materialize(count_by_features(df))
    model = DelayModel.fit(feature_counts)
    score_lookup = model.score(feature_counts.select(*FEATURES))
    scored_df = skew_join(df.filter(is_valid_order()), score_lookup, FEATURES, "left")
    return ScoringResult(scored_df.select(*df.columns, PROBABILITY), model)


def mask_undelivered_scores(scored_df: DataFrame, model: DelayModel) -> DataFrame:
    """Null out undelivered orders' scores for the warehouse, unless the model is untrained."""
    probability = F.col(PROBABILITY)
    masked_score = (
        F.when(has_delivered_status(), probability) if model.is_trained else probability
    )
    return scored_df.withColumn(PROBABILITY, masked_score.cast("float"))


def score_deliveries(df: DataFrame, scratch: ScratchSpace) -> ScoringResult:
    """Fit on all rows of ``df`` and score the valid orders for the warehouse."""
    scored_df, model = fit_and_score(df, scratch)
    return ScoringResult(mask_undelivered_scores(scored_df, model), model)


def build_scored_fact(exports: Exports, scratch: ScratchSpace) -> ScoringResult:
    """Build the 21-column scored fact table. The model is refitted on every call."""
    return score_deliveries(build_unfiltered_fact(exports), scratch)


def predict_delay_risk(exports: Exports, scratch: ScratchSpace) -> DataFrame:
    """Predict the delay probability for every order and seller, including open orders."""
    columns = ["order_id", "seller_id", "order_status", *FEATURES, LABEL]
    features_df = build_feature_rows(exports).select(*columns, PURCHASED)
    return fit_and_score(features_df, scratch).rows.select(*columns, PROBABILITY)


def aggregate_open_risk_by_route(exports: Exports, scratch: ScratchSpace) -> DataFrame:
    """Count open deliveries per route, with the sum and mean of their delay probabilities."""
    features_df = build_feature_rows(exports).withColumn("open", is_open())
    feature_counts = scratch.materialize(count_by_features(features_df, "open"))
    n_open = F.sum("n_seen")
    expected_late = F.sum(F.col("n_seen") * F.col(PROBABILITY))
    return (
        DelayModel.fit(feature_counts)
        .score(feature_counts.filter("open"))
        .groupBy(route().alias("route"))
        .agg(
            n_open.alias("n_open"),
            expected_late.alias("expected_late"),
            (expected_late / n_open).alias("avg_delay_probability"),
        )
    )
