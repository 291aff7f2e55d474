"""Column names and schemas for the raw exports and the warehouse tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

# The five order timestamps. They are timezone-naive, so no result depends on the session time zone.
PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
HANDED_OVER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASED, APPROVED, HANDED_OVER, DELIVERED, ESTIMATED)

LOAD_SEQ = "load_seq"
MONTH = "purchase_month"
PROBABILITY = "predicted_delay_probability"


class SchemaMismatch(ValueError):
    """Raised when a file, batch or stored table does not match its declared schema."""


def schema_of(
    columns: dict[str, DataType], required: tuple[str, ...] = ()
) -> StructType:
    """Build a schema in which only the ``required`` columns are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def require_columns(
    source_name: str, actual: Collection[str], expected: Collection[str]
) -> None:
    """Raise ``SchemaMismatch`` if any expected column is missing."""
    if missing := sorted(set(expected) - set(actual)):
        raise SchemaMismatch(f"{source_name} lacks the columns {missing}")


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType([*schema.fields, *schema_of(columns).fields])


@dataclass(frozen=True)
class Export:
    """A raw export definition. Sources may contain nulls in any column and duplicate keys."""

    table: str
    file_name: str
    schema: StructType
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def change_schema(self) -> StructType:
        """The schema of incremental loads: full rows plus a load sequence number."""
        return extend_schema(self.schema, load_seq=LONG)


ORDERS = Export(
    "raw_orders",
    "orders.csv",
    schema_of(
        {"order_id": TEXT, "customer_id": TEXT, "order_status": TEXT}
        | dict.fromkeys(ORDER_TIMES, TIME)
    ),
    key=("order_id",),
)
ITEMS = Export(
    "raw_order_items",
    "order_items.csv",
    schema_of(
        {
            "order_id": TEXT,
            "item_seq": INT,
            "product_id": TEXT,
            "seller_id": TEXT,
            "freight_value": DOUBLE,
        }
    ),
    key=("order_id", "item_seq"),
    optional=("item_seq",),
)
PRODUCTS = Export(
    "raw_products",
    "products.csv",
    schema_of({"product_id": TEXT, "product_category_name": TEXT}),
    key=("product_id",),
)
TRANSLATIONS = Export(
    "category_translation",
    "category_translation.csv",
    schema_of({"product_category_name": TEXT, "product_category_name_english": TEXT}),
    key=("product_category_name",),
)
CUSTOMERS = Export(
    "raw_customers",
    "customers.csv",
    schema_of(
        {
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": TEXT,
            "customer_city": TEXT,
            "customer_state": TEXT,
        }
    ),
    key=("customer_id",),
)
SELLERS = Export(
    "raw_sellers",
    "sellers.csv",
    schema_of(
        {
            "seller_id": TEXT,
            "seller_zip_code_prefix": TEXT,
            "seller_city": TEXT,
            "seller_state": TEXT,
        }
    ),
    key=("seller_id",),
)
REVIEWS = Export(
    "raw_order_reviews",
    "order_reviews.csv",
    schema_of(
        {
            "review_id": TEXT,
            "order_id": TEXT,
            "review_score": TEXT,
            "review_comment": TEXT,
            "review_creation_date": TEXT,
            "review_answer_timestamp": TEXT,
        }
    ),
    key=("order_id", "review_id"),
    optional=("review_comment",),
)
EXPORTS = (ORDERS, ITEMS, PRODUCTS, TRANSLATIONS, CUSTOMERS, SELLERS, REVIEWS)

# The schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = schema_of(
    {
        "path": TEXT,
        "modificationTime": TimestampType(),
        "length": LONG,
        "content": BinaryType(),
    }
)

TYPED_REVIEWS = schema_of(
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INT,
        "review_comment": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    }
)

DIM_CUSTOMERS = schema_of(
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": INT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    required=("customer_id",),
)
DIM_SELLERS = schema_of(
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": INT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    required=("seller_id",),
)
DIM_REVIEWS = schema_of(
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    required=("review_id", "order_id"),
)
FACT = schema_of(
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "seller_id": TEXT,
        "order_status": TEXT,
        **dict.fromkeys(ORDER_TIMES, TIME),
        "lead_time_days": FLOAT,
        "seller_processing_days": FLOAT,
        "carrier_transit_days": FLOAT,
        "sla_breach_days": FLOAT,
        "is_delayed": INT,
        "freight_value": FLOAT,
        "purchase_hour": INT,
        "route": TEXT,
        "customer_state": TEXT,
        "seller_state": TEXT,
        "primary_category": TEXT,
    },
    required=(
        "order_id",
        "customer_id",
        "seller_id",
        "order_status",
        PURCHASED,
        "route",
        "customer_state",
        "seller_state",
    ),
)
SCORED_FACT = extend_schema(FACT, predicted_delay_probability=FLOAT)
