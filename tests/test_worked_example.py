"""Check query results against hand-calculated values for a seven-order dataset."""

from parcelpace.catalog import discover_queries
from parcelpace.plans.sellers.metrics import rank_slowest_sellers
from parcelpace.plans.star.fact import build_deliveries
from parcelpace.schemas import ORDER_TIMES
from parcelpace.sources.exports import Exports
from tests import sources
from tests.comparing import assert_rows_equal

QUERIES = discover_queries()


def test_fact_matches_expected_rows(spark, worked):
    fact_df = QUERIES["fact_deliveries_build"](spark, worked)
    unknown_route = "UNKNOWN -> UNKNOWN"
    assert_rows_equal(
        fact_df.drop(*ORDER_TIMES, "order_status", "customer_state", "seller_state"),
        [
            ("o1", "c1", "s1", 4.0, 0.25, 3.25, -5.0, 0, 15.5, 10, "AA -> AA", "fruit"),
            ("o2", "c2", "s1", 9.5, 2.0, 7.0, 0.25, 1, 8.0, 18, "AA -> BB", "fruit"),
            ("o2", "c2", "s2", 9.5, 2.0, 7.0, 0.25, 1, 4.0, 18, "CC -> BB", None),
            ("o3", "c1", "s2", 7.0, -0.5, 6.5, 0.0, 0, 3.0, 0, "CC -> AA", None),
            (
                "o4",
                "c9",
                "s9",
                None,
                1.0,
                None,
                None,
                None,
                7.0,
                8,
                unknown_route,
                None,
            ),
            (
                "o5",
                "UNKNOWN_CUSTOMER",
                "UNKNOWN_SELLER",
                *[None] * 6,
                23,
                unknown_route,
                None,
            ),
            ("o6", "c2", "s1", -1.0, 1.0, -2.0, -10.5, 0, 2.0, 12, "AA -> BB", "fruit"),
        ],
    )


def test_delay_rate_counts_multi_seller_order_once(spark, worked):
    assert_rows_equal(
        QUERIES["overall_delay_rate"](spark, worked), [(4, 1, 25.0, 75.0)]
    )


def test_reviews_count_once_in_mean_and_once_per_seller_in_detail(spark, worked):
    means_df = QUERIES["review_score_by_delay"](spark, worked)
    assert_rows_equal(means_df, [("Delayed", 2, 1.5), ("On Time", 1, 5.0)])
    detail_df = QUERIES["review_scores_by_status"](spark, worked)
    assert_rows_equal(
        detail_df, [(0, 5, "On Time"), *[(1, 1, "Delayed"), (1, 2, "Delayed")] * 2]
    )


def test_calendar_days_ignore_time_of_day(spark, worked):
    durations_df = QUERIES["order_calendar_durations"](spark, worked)
    assert_rows_equal(
        durations_df,
        [("o1", 4, 1, 3), ("o2", 9, 2, 7), ("o3", 6, -1, 7), ("o6", -1, 1, -2)],
    )
    assert_rows_equal(QUERIES["delivery_duration_median"](spark, worked), [(4, 5.0)])


def test_delay_is_attributed_to_carrier(spark, worked):
    assert_rows_equal(
        QUERIES["delay_accountability"](spark, worked),
        [("o2", 0.25, 2.0, 7.0, "carrier")],
    )


def test_seller_ranking_requires_more_than_fifty_orders_with_durations(spark, tmp_path):
    order_counts = {"fifty": 50, "one_more": 51, "tied": 51, "unlisted": 60}
    known_sellers = order_counts.keys() - {"unlisted"}
    timestamps = "01-01T00 01-01T00 01-03T00 - -"
    order_sellers = [
        (f"{seller}{n}", seller)
        for seller, count in order_counts.items()
        for n in range(count)
    ]
    tables = {
        "raw_orders": [
            sources.make_order(order_id, None, None, timestamps)
            for order_id, _ in order_sellers
        ],
        "raw_order_items": [
            (order_id, 1, None, seller, None) for order_id, seller in order_sellers
        ]
        * 2,
        "raw_sellers": [(seller, None, None, None) for seller in known_sellers] * 2,
    }
    exports = Exports.open(spark, sources.write(tmp_path, tables))
    ranking_df = rank_slowest_sellers(build_deliveries(exports), exports.sellers)
    assert ranking_df.collect() == [("one_more", 1, 51, 2.0), ("tied", 2, 51, 2.0)]
