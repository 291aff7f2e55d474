"""Strict parsing of export strings: malformed values become null instead of failing the job.

Spark's casts are too permissive (``1e3``, ``NaN``, a bare year), so values must first match a
regex. Leading and trailing ASCII whitespace is ignored.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from parcelpace.schemas import DOUBLE, INT, LONG, TEXT, TIME

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_NUMBER_PATTERN = r"\A\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
_INTEGER_PART_PATTERN = r"\A\s*[+-]?[0-9]+(?=(\.[0-9]+)?\s*\z)"
_TIMESTAMP_PATTERN = (
    r"\A\s*(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\s*\z"
)


def readable_number(text: Column) -> Column:
    """Parse digits with an optional sign and optional fractional part as a double."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(DOUBLE))


def truncated_int(text: Column, kind: IntegralType = INT) -> Column:
    """Parse a number, truncating toward zero: ``4.7`` is 4, ``01037`` is 1037. Null on overflow."""
    return F.regexp_substr(text, F.lit(_INTEGER_PART_PATTERN)).try_cast(kind)


def exact_int(text: Column) -> Column:
    """Parse an integer; null if it has a fractional part or overflows 32 bits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(INT))


def readable_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))


_PARSERS = {
    INT: truncated_int,
    LONG: partial(truncated_int, kind=LONG),
    DOUBLE: readable_number,
    TIME: readable_time,
}


def parse_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each string column that ``schema`` declares as a numeric or timestamp type."""
    string_columns = {field.name for field in df.schema if field.dataType == TEXT}
    return df.withColumns(
        {
            field.name: _PARSERS[field.dataType](quoted(field.name))
            for field in schema
            if field.name in string_columns and field.dataType != TEXT
        }
    )


def quoted(name: str) -> Column:
    """Reference a column by its escaped name, since CSV headers may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
