"""Random forest model that estimates the probability of a late delivery.

The model is a probability forest (Malley et al., 2012): regression trees on the 0/1 label. They
choose the same splits as classification trees would, and each leaf predicts its delay rate. Spark's
classifier merges sibling leaves with the same majority class, which would prune most of the learned
splits because few deliveries are late.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.amounts import sum_counts
from parcelpace.risk.features import (
    DEFAULT_HOUR,
    FEATURES,
    STATE_FEATURES,
    StateEncoding,
)
from parcelpace.schemas import PROBABILITY
from parcelpace.storage.paths import SharedPath

# Random forest hyperparameters and seed.
N_TREES = 20
MAX_DEPTH = 5
SEED = 42

# Model metadata file, written last to mark a save as complete.
DESCRIPTION_FILE = "model.json"

_MIN_BINS = 32


@dataclass(frozen=True)
class DelayModel:
    """A random forest and its state encoding. ``forest`` is None if no rows were labelled."""

    encoding: StateEncoding
    forest: RandomForestRegressionModel | None

    @classmethod
    def fit(cls, feature_counts: DataFrame) -> DelayModel:
        """Fit on materialized counts, using two weighted rows per feature combination.

        The trees differ only through feature subsampling. Bootstrapping is disabled because it is
        as likely to drop a combination with millions of deliveries as one with a single delivery.
        As a result, the mean score equals the delay rate, and the same counts give the same model.
        """
        encoding = StateEncoding.fit(feature_counts)
        n_labelled = feature_counts.agg(sum_counts("n_rows")).first()[0]
        if not n_labelled:
            return cls(encoding, None)
        # Keep zero-weight rows because Spark requires at least as many rows as categories.
        label_weights = F.create_map(
            F.lit(0.0),
            F.col("n_rows") - F.col("n_delayed"),
            F.lit(1.0),
            F.col("n_delayed"),
        )
        train_df = feature_counts.select(
            *FEATURES, F.explode(label_weights).alias("label", "weight")
        )
        regressor = RandomForestRegressor(
            weightCol="weight",
            predictionCol=PROBABILITY,
            numTrees=N_TREES,
            maxDepth=MAX_DEPTH,
            seed=SEED,
            featureSubsetStrategy="sqrt",
            bootstrap=False,
            maxBins=max(_MIN_BINS, encoding.n_categories),
            minWeightFractionPerNode=0.25 / n_labelled,
        )
        return cls(encoding, regressor.fit(_with_feature_vector(train_df, encoding)))

    @property
    def is_trained(self) -> bool:
        """Whether the model was fitted on at least one labelled row."""
        return self.forest is not None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the delay probability to every row. An untrained model predicts 0."""
        if self.forest is None:
            return df.withColumn(PROBABILITY, F.lit(0.0))
        return self.forest.transform(_with_feature_vector(df, self.encoding)).select(
            *df.columns, PROBABILITY
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a folder with no existing model. The final metadata write commits the save."""
        if is_saved(spark, folder):
            raise FileExistsError(f"{folder} already holds a model")
        root = SharedPath(spark, folder)
        forest_folder = None
        if self.forest is not None:
            forest_folder = f"forest-{uuid.uuid4().hex}"
            self.forest.save(str(root / forest_folder))
        metadata = {"states": self.encoding.states, "forest": forest_folder}
        (root / DESCRIPTION_FILE).write_once(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DelayModel:
        """Load a model written by ``save``."""
        root = SharedPath(spark, folder)
        metadata = json.loads((root / DESCRIPTION_FILE).read_text())
        forest = metadata["forest"] and RandomForestRegressionModel.load(
            str(root / metadata["forest"])
        )
        return cls(StateEncoding(metadata["states"]), forest)


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a fully saved model."""
    return (SharedPath(spark, folder) / DESCRIPTION_FILE).exists()


def _with_feature_vector(df: DataFrame, encoding: StateEncoding) -> DataFrame:
    hour = F.coalesce("purchase_hour", F.lit(DEFAULT_HOUR))
    input_columns = [
        *(f"{feature}_index" for feature in STATE_FEATURES),
        "hour_feature",
    ]
    encoded_df = encoding.transform(df).withColumn("hour_feature", hour)
    return VectorAssembler(inputCols=input_columns, outputCol="features").transform(
        encoded_df
    )
