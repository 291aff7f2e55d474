"""Tests for the delay model: calibration, holdout performance and edge cases."""

import os
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from parcelpace.catalog import render_sql
from parcelpace.risk import queries
from parcelpace.risk.evaluation import evaluate_holdout
from parcelpace.risk.features import FEATURES, count_by_features
from parcelpace.risk.model import DelayModel
from parcelpace.schemas import PROBABILITY
from parcelpace.sources.exports import Exports
from tests import plain, sources
from tests.comparing import assert_matches_sql, assert_rows_equal, database

OBSERVATION_SCHEMA = (
    "seller_state string, customer_state string, purchase_hour int, is_delayed int"
)


def fit(spark, rows) -> DelayModel:
    return DelayModel.fit(
        count_by_features(spark.createDataFrame(rows, OBSERVATION_SCHEMA))
    )


def scores(spark, model, rows) -> list[float]:
    df = spark.createDataFrame(
        [(*row[:3], None) for row in rows], OBSERVATION_SCHEMA
    ).coalesce(1)
    return [row[PROBABILITY] for row in model.score(df).collect()]


def bias(scored: list[tuple[float, int, int]]) -> float:
    return sum(p * n - n_delayed for p, n, n_delayed in scored) / sum(
        n for _, n, _ in scored
    )


def mean_squared_error(
    scored: list[tuple[float, int, int]], baseline: float | None = None
) -> float:
    predictions = [
        (p if baseline is None else baseline, n, n_delayed)
        for p, n, n_delayed in scored
    ]
    errors = (
        n_delayed * (1 - p) ** 2 + (n - n_delayed) * p**2
        for p, n, n_delayed in predictions
    )
    return sum(errors) / sum(n for _, n, _ in scored)


def fetch_cell_counts(source: str, condition: str) -> list[tuple]:
    query = f"""
        SELECT seller_state, customer_state, coalesce(purchase_hour, 12),
               count(*), count(*) FILTER (late)
        FROM ({render_sql("order_deliveries")}) WHERE late IS NOT NULL AND {condition} GROUP BY ALL
    """
    with database(source) as connection:
        return connection.sql(query).fetchall()


@pytest.mark.parametrize("name", ["marketplace", "awkward"])
def test_saved_model_is_calibrated_and_beats_baseline(spark, request, name):
    source = request.getfixturevalue(name)
    cells = queries.delay_model_fit(spark, source).collect()
    assert_rows_equal([cell[:5] for cell in cells], fetch_cell_counts(source, "true"))
    scored = [(cell[PROBABILITY], cell.n_rows, cell.n_delayed) for cell in cells]
    delay_rate = sum(cell.n_delayed for cell in cells) / sum(
        cell.n_rows for cell in cells
    )
    assert all(0 <= p <= 1 for p, _, _ in scored)
    assert bias(scored) == pytest.approx(0, abs=1e-9)
    assert mean_squared_error(scored) < mean_squared_error(scored, delay_rate)
    assert name == "awkward" or plain.roc_area(scored) >= 0.7


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_model_generalizes_to_holdout_orders(spark, tmp_path, size):
    source = str(Path(os.environ["TEST_DATA_DIR"]) / size)
    evaluate_holdout(Exports.open(spark, source), datetime(2024, 7, 1), str(tmp_path))
    cells = spark.read.parquet(str(tmp_path / "holdout_risks")).collect()
    holdout_filter = "recorded AND order_purchase_timestamp >= '2024-07-01'"
    assert_rows_equal(
        [cell[:5] for cell in cells], fetch_cell_counts(source, holdout_filter)
    )

    scored = [(cell[PROBABILITY], cell.n_rows, cell.n_delayed) for cell in cells]
    train_cells = fetch_cell_counts(source, f"recorded AND NOT ({holdout_filter})")
    delay_rate = sum(cell[4] for cell in train_cells) / sum(
        cell[3] for cell in train_cells
    )
    metrics = spark.read.parquet(str(tmp_path / "holdout_accuracy")).first()
    assert metrics.roc_area == pytest.approx(plain.roc_area(scored))
    assert metrics.mean_squared_error == pytest.approx(mean_squared_error(scored))
    assert metrics.baseline_mean_squared_error == pytest.approx(
        mean_squared_error(scored, delay_rate)
    )
    assert metrics.roc_area >= 0.65
    assert abs(bias(scored)) <= 0.05


def test_holdout_scores_are_zero_without_training_data(spark, worked):
    cutoff = datetime(2020, 1, 1)
    risks_df = queries.delay_model_holdout(spark, worked, cutoff)
    assert {row[PROBABILITY] for row in risks_df.collect()} == {0.0}
    assert_rows_equal(
        queries.delay_model_accuracy(spark, worked, cutoff),
        [(5, 0.4, 0.0, 0.5, 0.4, 0.4)],
    )


def test_open_order_risk_aggregates_scores_by_route(spark, awkward):
    forward_df = queries.forward_delay_risk(spark, awkward).select(
        *FEATURES, PROBABILITY
    )
    score_by_features = {row[:3]: row[3] for row in forward_df.collect()}
    query = f"""
        SELECT route, seller_state, customer_state, purchase_hour
        FROM ({render_sql("order_deliveries")})
        WHERE recorded AND order_delivered_customer_date IS NULL
          AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
    """
    scores_by_route = defaultdict(list)
    with database(awkward) as connection:
        for route, *features in connection.sql(query).fetchall():
            scores_by_route[route].append(score_by_features[tuple(features)])
    expected = [
        (route, len(p), sum(p), sum(p) / len(p)) for route, p in scores_by_route.items()
    ]
    assert expected
    assert_rows_equal(queries.open_order_risk(spark, awkward), expected)


def test_fact_matches_forward_view_but_scores_only_delivered_orders(spark, awkward):
    fact_df = queries.fact_deliveries_scored(spark, awkward)
    assert_matches_sql(
        fact_df.drop(PROBABILITY), awkward, render_sql("fact_deliveries_build")
    )
    forward_df = queries.forward_delay_risk(spark, awkward)
    assert_rows_equal(
        forward_df.drop(PROBABILITY), fact_df.select(*forward_df.columns[:-1]).collect()
    )

    cell_scores = forward_df.select(*FEATURES, PROBABILITY).distinct().collect()
    score_by_features = {row[:3]: row[3] for row in cell_scores}
    assert len(score_by_features) == len(cell_scores)
    for row in fact_df.collect():
        score = pytest.approx(
            score_by_features[tuple(row[name] for name in FEATURES)], rel=1e-6
        )
        assert row[PROBABILITY] == (score if row.order_status == "delivered" else None)


def test_fact_scores_are_zero_without_labels(spark, tmp_path):
    undelivered = [
        (*row[:6], None, row[7]) for row in sources.WORKED_EXAMPLE_TABLES["raw_orders"]
    ]
    source = sources.write(
        tmp_path, sources.WORKED_EXAMPLE_TABLES | {"raw_orders": undelivered}
    )
    assert_rows_equal(
        queries.fact_deliveries_scored(spark, source).select(PROBABILITY), [(0.0,)] * 7
    )
    assert queries.delay_model_fit(spark, source).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, label):
    rows = [("A", "B", 3, label), ("C", "B", None, label), ("D", "E", 5, None)]
    assert scores(spark, fit(spark, rows), [*rows, ("new", "new", 0)]) == [label] * 4


def test_single_feature_combination_predicts_its_delay_rate(spark):
    rows = [("A", "A", 1, 1)] + [("A", "A", 1, 0)] * 9
    assert scores(
        spark, fit(spark, rows), [rows[0], ("new", "A", 23)]
    ) == pytest.approx([0.1, 0.1])


def test_handles_high_cardinality_states_with_few_labels(spark):
    rows = [(f"S{n}", "A", 0, n if n < 2 else None) for n in range(300)]
    on_time_score, delayed_score = scores(spark, fit(spark, rows), rows[:2])
    assert on_time_score < delayed_score


@pytest.mark.parametrize(
    "labels", [(0, 1, 0), (None,) * 3], ids=["trained", "untrained"]
)
def test_save_and_load_preserves_scores(spark, tmp_path, labels):
    cells = [("😀", "", 9), ("A", '"', 20), ("A", "", 9)]
    rows = [(*cell, label) for cell, label in zip(cells, labels)]
    model = fit(spark, rows)
    model.save(spark, str(tmp_path))
    test_rows = [*rows, ("new", "", 3)]
    loaded_model = DelayModel.load(spark, str(tmp_path))
    assert scores(spark, loaded_model, test_rows) == scores(spark, model, test_rows)
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
