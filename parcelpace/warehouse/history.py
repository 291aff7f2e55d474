"""Audit history: every version of every order, and the model from each full load."""

from pyspark.sql import SparkSession

from parcelpace.risk.model import DESCRIPTION_FILE, DelayModel
from parcelpace.schemas import ORDERS
from parcelpace.storage.paths import SharedPath
from parcelpace.storage.table import Table


def order_history(spark: SparkSession, folder: str) -> Table:
    """Return the append-only ``order_history`` table, whose rows are never filtered or merged."""
    return Table(spark, folder, "order_history", ORDERS.change_schema)


class ModelHistory:
    """Stores one model version per full load in the ``delay_models`` folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = SharedPath(spark, folder) / "delay_models"

    def add(self, model: DelayModel) -> None:
        """Save a model under the next version number."""
        latest_folder = self._last_folder()
        version = int(latest_folder.name) + 1 if latest_folder else 1
        model.save(self._spark, str(self._root / f"{version:08d}"))

    def latest(self) -> DelayModel | None:
        """Return the model that scored the last full load, or None if no model has been saved."""
        latest_folder = self._last_folder()
        return latest_folder and DelayModel.load(self._spark, str(latest_folder))

    def _last_folder(self) -> SharedPath | None:
        description_path = self._root.last(f"*/{DESCRIPTION_FILE}")
        return description_path and description_path.parent
