"""Infer CSV column types from all values. A single unparseable value rules out a type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace.functions.parsing import (
    exact_int,
    quoted,
    readable_number,
    readable_time,
)
from parcelpace.schemas import DOUBLE, INT, TEXT, TIME, schema_of

_TYPES = {"int": INT, "double": DOUBLE, "timestamp": TIME, "string": TEXT}


def profile_types(values_df: DataFrame, *group_by: str) -> DataFrame:
    """Per group, count the ``value`` strings that parse as each type and infer the narrowest."""
    value = F.col("value")
    n_values = F.col("n_values")
    counts = {
        "n_values": F.count(value),
        "n_integers": F.count(exact_int(value)),
        "n_numbers": F.count(readable_number(value)),
        "n_times": F.count(readable_time(value)),
    }
    inferred_type = (
        F.when(n_values == 0, "string")
        .when(F.col("n_integers") == n_values, "int")
        .when(F.col("n_numbers") == n_values, "double")
        .when(F.col("n_times") == n_values, "timestamp")
        .otherwise("string")
    )
    return (
        values_df.groupBy(*group_by)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(*group_by, inferred_type.alias("inferred_type"), *counts)
    )


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest schema that fits every value in a DataFrame of string columns."""
    values_df = raw_df.select(
        F.posexplode(F.array(*map(quoted, raw_df.columns))).alias("place", "value")
    )
    type_names = dict(
        profile_types(values_df, "place").select("place", "inferred_type").collect()
    )
    return schema_of(
        {
            name: _TYPES[type_names.get(index, "string")]
            for index, name in enumerate(raw_df.columns)
        }
    )
