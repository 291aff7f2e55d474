"""Ridge regression on two crossed categorical factors, such as sellers and destinations.

The model is ``y = mean + a[many] + b[few]``, where ``many`` is the high-cardinality factor and
``few`` is the low-cardinality factor. It minimises the squared errors plus ``penalty`` times the
squared effects. Given ``b``, every ``a`` has a closed form. Substituting it leaves one linear
system with an unknown per level of ``few``, regardless of the cardinality of ``many``. The system
is solved by conjugate gradients, using vectors of that size and one data pass per iteration.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.joins import skew_join
from parcelpace.storage.scratch import ScratchSpace, materialize

TOLERANCE = 1e-12


def fit_two_way_effects(
    df: DataFrame,
    high_card_col: str,
    low_card_col: str,
    target_col: str,
    penalty: float,
) -> DataFrame:
    """Fit the model and return ``factor``, ``member``, ``n`` and ``adjusted`` per factor level.

    ``adjusted`` is the overall mean plus the level's effect. Neither factor may contain nulls.
    """
    cells = materialize(
        df.groupBy(
            F.col(high_card_col).alias("many"), F.col(low_card_col).alias("few")
        ).agg(
            F.count("*").alias("n"),
            F.sum(F.col(target_col).cast("double")).alias("sum"),
        )
    )
    mean = cells.agg(F.try_divide(F.sum("sum"), F.sum("n"))).first()[0]
    cells = cells.withColumn("excess", F.col("sum") - F.col("n") * (mean or 0.0))
    fitted = skew_join(cells, _solve_low_cardinality_effects(cells, penalty), "few")

    residual = F.sum(F.col("excess") - F.col("n") * F.col("effect"))
    effects = {
        high_card_col: ("many", residual / (F.sum("n") + penalty)),
        low_card_col: ("few", F.max("effect")),
    }
    high_card_df, low_card_df = (
        fitted.groupBy(
            F.lit(factor).alias("factor"), F.col(level_col).alias("member")
        ).agg(F.sum("n").alias("n"), (effect + mean).alias("adjusted"))
        for factor, (level_col, effect) in effects.items()
    )
    return high_card_df.unionByName(low_card_df)


def _solve_low_cardinality_effects(cells: DataFrame, penalty: float) -> DataFrame:
    spark = cells.sparkSession
    totals = cells.groupBy("few").agg(F.sum("n") + penalty, F.sum("excess")).toArrow()
    levels = totals[0]
    weights = totals[1].to_numpy()
    centered_sums = totals[2].to_numpy()
    level_indices = spark.createDataFrame(
        pa.table({"few": levels, "place": np.arange(len(levels))})
    )
    with ScratchSpace(spark) as scratch:
        # Each collected list is bounded: at most one cell per low-cardinality level.
        cell_list = F.collect_list(F.struct("place", "n")).alias("cells")
        grouped_cells = scratch.materialize(
            skew_join(cells, level_indices, "few")
            .groupBy("many")
            .agg(cell_list, F.sum("excess").alias("excess"))
            .drop("many")
        )
        effects = _conjugate_gradients(
            lambda vector: weights * vector
            - _compute_absorbed_effects(grouped_cells, penalty, len(levels), vector),
            centered_sums
            - _compute_absorbed_effects(grouped_cells, penalty, len(levels)),
            weights,
        )
    return spark.createDataFrame(pa.table({"few": levels, "effect": effects}))


def _compute_absorbed_effects(
    grouped_cells: DataFrame,
    penalty: float,
    n_levels: int,
    effects: np.ndarray | None = None,
) -> np.ndarray:
    """Return the part of ``effects`` absorbed by the high-cardinality factor, per level of ``few``.

    Uses the ``excess`` column instead when ``effects`` is None.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_levels)
        for batch in batches:
            level_idx, n = (
                column.to_numpy() for column in batch["cells"].flatten().flatten()
            )
            parent_idx = batch["cells"].value_parent_indices().to_numpy()
            totals = (
                batch["excess"]
                if effects is None
                else np.bincount(parent_idx, n * effects[level_idx])
            )
            group_effects = np.asarray(totals) / (np.bincount(parent_idx, n) + penalty)
            sums += np.bincount(level_idx, n * group_effects[parent_idx], n_levels)
        yield pa.record_batch({"place": np.arange(n_levels), "value": sums})

    partial_sums = grouped_cells.mapInArrow(
        compute_partial_sums, "place long, value double"
    )
    sums = partial_sums.groupBy("place").sum("value").toArrow()
    vector = np.zeros(n_levels)
    vector[sums[0].to_numpy()] = sums[1].to_numpy()
    return vector


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, preconditioned by the given diagonal.

    Search directions are kept conjugate explicitly, so it takes at most one iteration per unknown.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    history = []
    threshold = TOLERANCE**2 * (rhs @ (rhs / diagonal))
    while len(history) < len(rhs) and residual @ (residual / diagonal) > threshold:
        direction = residual / diagonal
        for prev_direction, product in history:
            direction -= (
                prev_direction * (direction @ product) / (prev_direction @ product)
            )
        product = matvec(direction)
        step_size = (direction @ residual) / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        history.append((direction, product))
    return solution
