"""Combine the summary metrics of several result tables into one long-format table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.reshaping import union_by_name


def extract_summary_metrics(
    results: Mapping[str, DataFrame],
    name_column: str,
    metric_exprs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Return rows of result name, ``label`` and ``value``.

    ``metric_exprs`` maps each result name to the SQL expressions for its label and value.
    """
    return union_by_name(
        results[name].select(
            F.lit(name).alias(name_column),
            F.expr(label_expr).cast("string").alias("label"),
            F.expr(value_expr).cast("double").alias("value"),
        )
        for name, (label_expr, value_expr) in metric_exprs.items()
    )
