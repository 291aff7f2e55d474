"""Persist line item corrections until a full export includes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.labels import UNKNOWN_SELLER, fill_unknown, route
from parcelpace.operators.joins import semi_join, anti_join, look_up, skew_join
from parcelpace.schemas import FLOAT, LOAD_SEQ, LONG, ORDERS, TEXT, schema_of
from parcelpace.storage.table import Table

_SHIPMENT_COLUMNS = {
    "seller_id": TEXT,
    "freight_value": FLOAT,
    "primary_category": TEXT,
}
_CORRECTION_SCHEMA = schema_of({"order_id": TEXT, **_SHIPMENT_COLUMNS, LOAD_SEQ: LONG})


class LineCorrections:
    """The ``line_corrections`` table: all shipments of each order with corrected line items.

    Without this table, the next change to a corrected order would rebuild it from the exported line
    items. An order with no remaining line items is stored as one row with a null seller.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(spark, folder, "line_corrections", _CORRECTION_SCHEMA)

    def is_unused(self) -> bool:
        """Return True if no correction has ever been recorded."""
        return not self._table.path.exists()

    def read(self) -> DataFrame:
        """Return the current shipments of all corrected orders."""
        return self._table.read()

    def record(self, order_ids: DataFrame, shipments: DataFrame, load_seq: int) -> None:
        """Replace the shipments of the given orders, skipping orders corrected by a later load."""
        self._table.recover()
        order_keys = order_ids.select("order_id").dropna().distinct()
        incoming = skew_join(order_keys, shipments, "order_id", "left")
        incoming = incoming.withColumn(LOAD_SEQ, F.lit(load_seq))
        incoming = incoming.select(
            *(F.col(f.name).cast(f.dataType) for f in _CORRECTION_SCHEMA)
        )
        stored = self.read()
        is_newer = F.col(LOAD_SEQ) > load_seq
        newer_corrections = stored.filter(is_newer)
        unaffected = anti_join(stored.filter(~is_newer), order_keys, ORDERS.key)
        upserts = anti_join(incoming, newer_corrections, ORDERS.key)
        self._table.rewrite(
            newer_corrections.unionByName(unaffected).unionByName(upserts)
        )

    def supersede(self, load_seq: int) -> None:
        """Delete corrections at or below ``load_seq``, since the export already includes them."""
        if not self.is_unused():
            self._table.rewrite(self.read().filter(F.col(LOAD_SEQ) > load_seq))

    def applied_to(self, fact: DataFrame, sellers: DataFrame) -> DataFrame:
        """Return the unscored fact rows, rebuilding corrected orders from their new shipments."""
        corrections = self.read().drop(LOAD_SEQ)
        orders = semi_join(fact, corrections, ORDERS.key)
        orders = orders.drop(*_SHIPMENT_COLUMNS, "seller_state", "route").distinct()
        rebuilt = (
            skew_join(orders, corrections, "order_id")
            .transform(look_up, sellers, "seller_id", "seller_state")
            .withColumn("seller_id", fill_unknown("seller_id", UNKNOWN_SELLER))
            .withColumn("seller_state", fill_unknown("seller_state"))
            .withColumn("route", route())
        )
        return anti_join(fact, corrections, ORDERS.key).unionByName(rebuilt)
