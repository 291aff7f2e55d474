"""The delivery fact table: one row per order and seller.

Joining orders directly to order lines would fan out to one row per line. The lines, the largest
table, are therefore aggregated to shipments (one per order and seller) before any lookups.

Several independent exports can be processed at once. Their tables then have extra columns that
identify the export, which are passed as ``within`` and added to the grouping and join keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.functions import timeline
from parcelpace.functions.amounts import total
from parcelpace.functions.labels import (
    UNKNOWN_CUSTOMER,
    UNKNOWN_SELLER,
    fill_unknown,
    route,
)
from parcelpace.functions.populations import is_valid_order
from parcelpace.operators.joins import semi_join, look_up, pushdown_semi_join, skew_join
from parcelpace.schemas import (
    CUSTOMERS,
    FACT,
    FLOAT,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Export,
)
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import ScratchSpace

_ENGLISH = "product_category_name_english"


def aggregate_shipments(items: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the item count, total freight and first line's product per order and seller."""
    nulls_last_key = F.struct(
        F.isnull("item_seq").alias("unnumbered"),
        "item_seq",
        F.isnull("product_id").alias("unnamed"),
        "product_id",
    )
    return items.groupBy("order_id", "seller_id", *within).agg(
        F.count("*").alias("n_items"),
        total("freight_value").alias("freight_value"),
        F.min(nulls_last_key)["product_id"].alias("product_id"),
    )


def translate_product_categories(
    products: DataFrame, translations: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Map each ``product_id`` to its English ``primary_category``, or null if it has none."""
    product_key = ["product_id", *within]
    categories = products.groupBy(product_key).agg(
        F.max("product_category_name").alias("product_category_name")
    )
    translated = look_up(
        categories, translations, ["product_category_name", *within], _ENGLISH
    )
    return translated.select(*product_key, F.col(_ENGLISH).alias("primary_category"))


def with_category(
    df: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Replace ``product_id`` with its ``primary_category``."""
    categories = translate_product_categories(products, translations, within)
    return skew_join(df, categories, ["product_id", *within], "left").drop("product_id")


def with_destination(
    orders: DataFrame, customers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``customer_state``, defaulting to ``UNKNOWN`` when it is missing."""
    enriched = look_up(orders, customers, ["customer_id", *within], "customer_state")
    return enriched.withColumn("customer_state", fill_unknown("customer_state"))


def build_deliveries(
    exports: Exports,
    *,
    origin: bool = False,
    destination: bool = False,
    category: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left join orders to shipments. An order row with no lines appears once, with a null seller.

    Each lookup costs a join, so they are opt-in: ``origin`` adds ``seller_state``,
    ``destination`` adds ``customer_state``, both together add ``route``, and ``category`` adds
    ``primary_category``. Filters on the result are pushed down to the scans.
    """
    orders = exports.orders
    shipments = aggregate_shipments(exports.items, within)
    if category:
        shipments = with_category(
            shipments, exports.products, exports.translations, within
        )
    if origin:
        shipments = look_up(
            shipments, exports.sellers, ["seller_id", *within], "seller_state"
        )
    if destination:
        orders = with_destination(orders, exports.customers, within)
    deliveries = skew_join(
        orders, shipments.drop("n_items", "product_id"), ["order_id", *within], "left"
    )
    if origin:
        deliveries = deliveries.withColumn("seller_state", fill_unknown("seller_state"))
    return (
        deliveries.withColumn("route", route())
        if origin and destination
        else deliveries
    )


def build_deliveries_with_route(exports: Exports) -> DataFrame:
    """Build deliveries with the seller state, customer state and route."""
    return build_deliveries(exports, origin=True, destination=True)


def with_measures(deliveries: DataFrame) -> DataFrame:
    """Add the four durations, delay flag and purchase hour, and fill missing ids and statuses."""
    return deliveries.withColumns(
        {
            "customer_id": fill_unknown("customer_id", UNKNOWN_CUSTOMER),
            "seller_id": fill_unknown("seller_id", UNKNOWN_SELLER),
            "order_status": fill_unknown("order_status"),
            "lead_time_days": timeline.seconds_to_days(timeline.lead_seconds()),
            "seller_processing_days": timeline.seconds_to_days(
                timeline.processing_seconds()
            ),
            "carrier_transit_days": timeline.seconds_to_days(
                timeline.transit_seconds()
            ),
            "sla_breach_days": timeline.seconds_to_days(timeline.breach_seconds()),
            "is_delayed": timeline.is_late().cast("int"),
            "purchase_hour": timeline.purchase_hour(),
        }
    )


def build_unfiltered_fact(exports: Exports, within: Sequence[str] = ()) -> DataFrame:
    """Build fact rows for all orders, including those missing an id or purchase timestamp."""
    deliveries = build_deliveries(
        exports, origin=True, destination=True, category=True, within=within
    )
    float_casts = {
        f.name: F.col(f.name).cast(FLOAT) for f in FACT if f.dataType == FLOAT
    }
    return (
        with_measures(deliveries).withColumns(float_casts).select(*FACT.names, *within)
    )


def build_fact(exports: Exports, within: Sequence[str] = ()) -> DataFrame:
    """Build the 20-column fact table from valid orders, before scoring."""
    return build_unfiltered_fact(exports, within).filter(is_valid_order())


def filter_exports_by_orders(
    exports: Exports, orders: DataFrame, scratch: ScratchSpace
) -> Exports:
    """Filter the exports to the given orders and the rows they reference.

    A left outer join cannot broadcast its left side, so joining a few orders to full tables would
    shuffle those tables. The semi-joins here only scan them. For a small batch, the order ids are
    pushed down to the items scan, enabling data skipping where the files support it.
    """
    items = scratch.materialize(pushdown_semi_join(exports.items, orders, "order_id"))
    referenced_by = {CUSTOMERS: orders, SELLERS: items, PRODUCTS: items}

    def read_filtered(export: Export) -> DataFrame:
        if export in referenced_by:
            return semi_join(exports[export], referenced_by[export], export.key)
        return exports[export]

    return Exports(read_filtered).replacing({ORDERS: orders, ITEMS: items})
