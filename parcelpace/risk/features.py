"""Feature preparation for the delay model.

The three features have low cardinality, so any number of deliveries aggregates to a small number
of (origin, destination, hour) combinations. All fitting and evaluation uses counts per feature
combination, so the deliveries are scanned only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.plans.star.fact import build_deliveries_with_route, with_measures
from parcelpace.sources.exports import Exports

STATE_FEATURES = ("seller_state", "customer_state")
FEATURES = (*STATE_FEATURES, "purchase_hour")
LABEL = "is_delayed"

# The hour imputed for orders with no purchase timestamp.
DEFAULT_HOUR = 12


def build_feature_rows(exports: Exports) -> DataFrame:
    """Build features and label per order row and seller, including rows the fact table excludes."""
    return with_measures(build_deliveries_with_route(exports))


def with_default_hour(df: DataFrame) -> DataFrame:
    """Fill in missing purchase hours."""
    return df.fillna({"purchase_hour": DEFAULT_HOUR})


def count_by_features(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rows grouped by the features and ``extra_keys``.

    ``n_seen`` counts all rows, ``n_rows`` labelled rows and ``n_delayed`` delayed rows.
    """
    return (
        with_default_hour(df)
        .groupBy(*FEATURES, *extra_keys)
        .agg(
            F.count("*").alias("n_seen"),
            F.count(LABEL).alias("n_rows"),
            F.count_if(F.col(LABEL) == 1).alias("n_delayed"),
        )
    )


def build_state_indexes(feature_counts: DataFrame) -> DataFrame:
    """Index each feature's states from 0 by descending frequency, breaking ties by name."""
    frequency_window = Window.partitionBy("feature").orderBy(F.desc("n_rows"), "state")
    return (
        feature_counts.unpivot("n_seen", list(STATE_FEATURES), "feature", "state")
        .groupBy("feature", "state")
        .agg(F.sum("n_seen").alias("n_rows"))
        .withColumn("state_index", F.row_number().over(frequency_window) - 1)
    )


@dataclass(frozen=True)
class StateEncoding:
    """Each feature's states in index order. Unseen states map to the next unused index."""

    states: dict[str, list[str]]

    @classmethod
    def fit(cls, feature_counts: DataFrame) -> StateEncoding:
        """Fit the encoding on all rows counted in ``feature_counts``, labelled or not."""
        indexed = sorted(
            build_state_indexes(feature_counts).collect(),
            key=lambda row: row.state_index,
        )
        return cls(
            {
                f: [row.state for row in indexed if row.feature == f]
                for f in STATE_FEATURES
            }
        )

    @property
    def n_categories(self) -> int:
        """The maximum cardinality of the state features, including the unseen-state category."""
        return max(map(len, self.states.values())) + 1

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_index`` columns, marked as categorical for Spark's tree estimators."""
        for feature, states in self.states.items():
            indexer = StringIndexerModel.from_labels(
                states, feature, f"{feature}_index", "keep"
            )
            df = indexer.transform(df)
        return df
