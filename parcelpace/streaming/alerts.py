"""Alerts for orders that an incoming export reports as late for the first time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.populations import all_not_null
from parcelpace.operators.joins import semi_join, anti_join
from parcelpace.schemas import DOUBLE, LOAD_SEQ, LONG, ORDERS, TEXT, schema_of
from parcelpace.sources.exports import Exports
from parcelpace.storage.keyed import KeyedTable
from parcelpace.storage.table import Table
from parcelpace.streaming.job import StreamJob

_ALERT_SCHEMA = schema_of(
    {"order_id": TEXT, "first_load_seq": LONG, "days_late": DOUBLE}
)


def _filter_late_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(all_not_null("order_id") & timeline.is_late())


class LateDeliveryAlerts(StreamJob):
    """Maintains one alert per late order, based on the earliest load that reports it as late.

    Orders that were already late before the stream started are excluded. Later corrections do not
    retract an alert, but an earlier load that arrives out of order updates it.
    """

    name = "late_delivery_alerts"

    def __init__(self, spark: SparkSession, folder: str, exports: Exports):
        super().__init__(spark, folder)
        self._exports = exports
        self._known = Table(
            spark, folder, f"{self.name}_known", schema_of({"order_id": TEXT})
        )
        self._alerts = KeyedTable(
            spark,
            folder,
            self.name,
            _ALERT_SCHEMA,
            ORDERS.key,
            -F.col("first_load_seq"),
            ["days_late"],
        )

    def seed(self) -> None:
        self._known.overwrite(
            _filter_late_orders(self._exports.orders).select("order_id").distinct()
        )
        self._alerts.create()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        late_orders = _filter_late_orders(batch_df).select(
            "order_id",
            F.col(LOAD_SEQ).alias("first_load_seq"),
            timeline.seconds_to_days(timeline.breach_seconds()).alias("days_late"),
        )
        known_late_orders = semi_join(self._known.read(), late_orders, ORDERS.key)
        self._alerts.merge(anti_join(late_orders, known_late_orders, ORDERS.key))

    def result(self) -> DataFrame:
        return self._alerts.read()
