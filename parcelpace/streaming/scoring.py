"""Score incoming orders for delay risk before they are delivered."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelpace.functions.populations import is_valid_order
from parcelpace.risk.features import FEATURES, LABEL, build_feature_rows
from parcelpace.risk.model import DelayModel, is_saved
from parcelpace.risk.scoring import train
from parcelpace.schemas import (
    DOUBLE,
    INT,
    PROBABILITY,
    PURCHASED,
    TEXT,
    TIME,
    schema_of,
)
from parcelpace.sources.exports import Exports
from parcelpace.streaming.job import StreamJob
from parcelpace.warehouse.monthly import MonthPartitionedTable
from parcelpace.warehouse.refresh import OrderRefresh

_SCORES_SCHEMA = schema_of(
    {
        "order_id": TEXT,
        "seller_id": TEXT,
        PURCHASED: TIME,
        "seller_state": TEXT,
        "customer_state": TEXT,
        "purchase_hour": INT,
        LABEL: INT,
        PROBABILITY: DOUBLE,
    }
)


class DelayScoring(StreamJob):
    """Maintains delay scores for the latest version of each incoming order, regardless of status.

    All batches and restarts use the model in ``model_folder``. If none exists on the first run, a
    model is trained on the exports and saved there.
    """

    name = "delay_scores"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exports: Exports,
        model_folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self._exports = exports
        self._model_folder = model_folder or f"{folder}/delay_model"
        self._scores = MonthPartitionedTable(spark, folder, self.name, _SCORES_SCHEMA)
        self._refresh = OrderRefresh(exports, self._scores, self._score)

    @cached_property
    def model(self) -> DelayModel:
        """The saved model, loaded on first access."""
        return DelayModel.load(self.spark, self._model_folder)

    def seed(self) -> None:
        if not is_saved(self.spark, self._model_folder):
            train(self._exports).save(self.spark, self._model_folder)
        self._scores.table.create()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._refresh.merge(batch_df)

    def result(self) -> DataFrame:
        return self._scores.read().select(
            "order_id", "seller_id", *FEATURES, LABEL, PROBABILITY
        )

    def _score(self, exports: Exports) -> DataFrame:
        return self.model.score(
            build_feature_rows(exports).filter(is_valid_order())
        ).select(*_SCORES_SCHEMA.names)
