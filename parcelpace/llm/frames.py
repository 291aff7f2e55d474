"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.storage.scratch import ScratchSpace

ROW_KEY = ["doc_id", "version"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` (a hash to distinguish texts sharing an id) and ``text``."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def join_results(
    documents: DataFrame, results: DataFrame, version: Column | None = None
) -> DataFrame:
    """Left-join ``documents`` with ``results``, which must be unique on ``ROW_KEY``.

    Unmatched documents get nulls. Result columns replace input columns of the same name. Pass a
    ``version`` expression if the results do not use the text hash from ``select_keyed_texts``.
    """
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    doc_version, result_id, result_version = (
        f"key_{uuid.uuid4().hex}" for _ in range(3)
    )
    results = results.withColumnsRenamed(
        {"doc_id": result_id, "version": result_version}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(result_id)) & (
        F.col(doc_version) == F.col(result_version)
    )
    return (
        documents.drop(*result_columns)
        .withColumn(doc_version, F.xxhash64("text") if version is None else version)
        .join(results, join_condition, "left")
        .drop(doc_version, result_id, result_version)
    )


def stored(rows: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage, clean up its shuffle files and read it back.

    The table lives as long as ``scratch``, or as long as the application if none is given.
    Materializing an aggregate before joining it back also lets AQE split skewed join keys.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (scratch or ScratchSpace(rows.sparkSession)).materialize(
            rows, compression=None
        )
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def replace_with_spaces(text: Column, characters: str = "\t\n\x0b\x0c\r") -> Column:
    """Replace each of ``characters`` (by default, non-space ASCII whitespace) with a space."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), characters, text
    )


def word_array(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into an array of non-empty words, preserving order."""
    # Splitting on a single literal character bypasses the regex engine.
    return F.array_remove(F.split(replace_with_spaces(text), " "), "")
