"""The customer, seller and review dimensions: typed, with one row per key."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace import schemas
from parcelpace.functions.labels import UNKNOWN_CUSTOMER, UNKNOWN_SELLER
from parcelpace.functions.parsing import parse_columns
from parcelpace.functions.populations import all_not_null
from parcelpace.schemas import Export


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension table is derived from its source export.

    Duplicate keys within a load are resolved by keeping the row with the greatest ``tie_break``
    values, so the result never depends on row order.
    """

    name: str
    export: Export
    schema: StructType
    tie_break: tuple[str, ...]

    @property
    def key(self) -> tuple[str, ...]:
        """The natural key columns."""
        return self.export.key

    def convert(self, raw_df: DataFrame) -> DataFrame:
        """Parse strings to the dimension's types. Invalid values become null; rows are kept."""
        return parse_columns(raw_df, self.schema)


CUSTOMER_DIMENSION = Dimension(
    "dim_customers",
    schemas.CUSTOMERS,
    schemas.DIM_CUSTOMERS,
    tie_break=(
        "customer_state",
        "customer_city",
        "customer_zip_code_prefix",
        "customer_unique_id",
    ),
)
SELLER_DIMENSION = Dimension(
    "dim_sellers",
    schemas.SELLERS,
    schemas.DIM_SELLERS,
    tie_break=("seller_state", "seller_city", "seller_zip_code_prefix"),
)
REVIEW_DIMENSION = Dimension(
    "dim_reviews",
    schemas.REVIEWS,
    schemas.DIM_REVIEWS,
    tie_break=("review_score", "review_creation_date", "review_answer_timestamp"),
)
DIMENSIONS = (CUSTOMER_DIMENSION, SELLER_DIMENSION, REVIEW_DIMENSION)


class AddressDimension(NamedTuple):
    """A route endpoint: its dimension, state column and fact table placeholder for a null id."""

    dimension: Dimension
    state: str
    placeholder: str


ADDRESS_DIMENSIONS = (
    AddressDimension(CUSTOMER_DIMENSION, "customer_state", UNKNOWN_CUSTOMER),
    AddressDimension(SELLER_DIMENSION, "seller_state", UNKNOWN_SELLER),
)


def extract_review_scores(raw_df: DataFrame) -> DataFrame:
    """Return the highest score per review key from a raw export, without reading timestamps."""
    reviews = REVIEW_DIMENSION.convert(raw_df).filter(
        all_not_null(*REVIEW_DIMENSION.key)
    )
    return reviews.groupBy(*REVIEW_DIMENSION.key).agg(
        F.max("review_score").alias("review_score")
    )
