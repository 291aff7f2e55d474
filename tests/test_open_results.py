"""Approximate, sampled and iterative queries, checked against exact brute-force results."""

import math
from collections import defaultdict

import pytest

from parcelpace.catalog import discover_queries, render_sql
from parcelpace.plans.exploration.studies import MILESTONES
from tests import plain
from tests.comparing import assert_rows_equal, database

QUERIES = discover_queries()


@pytest.fixture(params=["marketplace", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def query_sql_file(source: str, sql_name: str, query: str) -> list[tuple]:
    """Run ``query`` against one of the package's SQL files, exposed as the CTE ``t``."""
    with database(source) as connection:
        return connection.sql(f"WITH t AS ({render_sql(sql_name)}) {query}").fetchall()


def assert_near_rank(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    n, values = len(values), sorted(values)
    ranks = (
        math.floor((quantile - rank_error) * n),
        math.ceil((quantile + rank_error) * n) + 1,
    )
    low, high = (values[min(max(rank, 1), n) - 1] for rank in ranks)
    assert low <= estimate <= high


def test_route_quantiles_are_within_rank_error(spark, source):
    lead_times = defaultdict(list)
    query = (
        "SELECT route, max(lead_s) / 86400 FROM t WHERE judged GROUP BY route, order_id"
    )
    for route, days in query_sql_file(source, "order_deliveries", query):
        lead_times[route].append(days)
    rows = QUERIES["approx_route_lead_time_quantiles"](spark, source).collect()
    expected_counts = [(route, len(days)) for route, days in lead_times.items()]
    assert_rows_equal([row[:2] for row in rows], expected_counts)
    for route, _, *estimates in rows:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_near_rank(estimate, lead_times[route], quantile, 0.005)


def test_freight_thresholds_are_within_rank_error_and_counts_are_exact(spark, source):
    points = query_sql_file(
        source, "charged_deliveries", "SELECT freight_value, lead_time_days FROM t"
    )
    n, freight, days, n_flagged = QUERIES["approx_freight_efficiency"](
        spark, source
    ).first()
    assert (n, n_flagged) == (
        len(points),
        sum(f > freight and d > days for f, d in points),
    )
    if not points:
        assert (freight, days) == (None, None)
    for threshold, values in zip((freight, days), zip(*points)):
        assert_near_rank(threshold, values, 0.75, 0.001)


def test_buyer_estimates_are_within_five_percent(spark, source):
    query = """
        SELECT customer_state, purchase_month,
               count(DISTINCT buyer), count(DISTINCT buyer) FILTER (late)
        FROM t WHERE judged AND buyer IS NOT NULL GROUP BY customer_state, ROLLUP (purchase_month)
    """
    exact_counts = {
        row[:2]: row[2:] for row in query_sql_file(source, "located_orders", query)
    }
    rows = QUERIES["approx_distinct_buyers"](spark, source).collect()
    assert_rows_equal([row[:2] for row in rows], exact_counts)
    for row in rows:
        for estimate, exact_count in zip(row[2:], exact_counts[row[:2]]):
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_seller_and_region_effects_match_dense_ridge_fit(spark, source):
    query = """
        SELECT seller_id, customer_state, lead_s / 86400 FROM t WHERE judged AND seller_id NOT NULL
    """
    observations = query_sql_file(source, "order_deliveries", query)
    expected = plain.fit_ridge_effects(
        ("seller", "customer_state"), observations, penalty=10
    )
    assert_rows_equal(
        QUERIES["seller_region_effects"](spark, source), expected, tolerance=1e-7
    )


def test_lifecycle_sample_contains_complete_indexed_timelines(spark, source):
    timestamp_columns = ", ".join(MILESTONES.values())
    eligible = defaultdict(set)
    query = f"""
        SELECT order_id, {timestamp_columns} FROM t WHERE judged AND seller_s NOT NULL AND customer_id NOT NULL
    """
    for order_id, *timeline in query_sql_file(source, "timed_orders", query):
        eligible[order_id].add(tuple(timeline))

    rows = QUERIES["order_lifecycle_sample"](spark, source).collect()
    timelines = defaultdict(dict)
    for order_id, milestone, index, timestamp in rows:
        timelines[index, order_id][milestone] = timestamp
    assert len(rows) == 4 * len(timelines)
    expected_size = 0.1 * len(eligible)
    tolerance = 5 * math.sqrt(0.09 * len(eligible)) + 1
    assert (
        min(200, expected_size - tolerance)
        <= len(timelines)
        <= min(200, expected_size + tolerance)
    )
    sorted_keys = sorted(
        timelines, key=lambda key: (timelines[key]["Purchased"], key[1])
    )
    assert [index for index, _ in sorted_keys] == list(range(len(timelines)))
    for (_, order_id), timeline in timelines.items():
        assert (
            tuple(timeline[milestone] for milestone in MILESTONES) in eligible[order_id]
        )
    assert_rows_equal(QUERIES["order_lifecycle_sample"](spark, source), rows)
