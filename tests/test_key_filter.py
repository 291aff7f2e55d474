"""Key filters let most rows skip the shuffle and never change results, even when saturated."""

import pytest

from parcelpace.operators import key_filter
from parcelpace.operators.comparison import prune_unchanged_keys
from parcelpace.operators.joins import prefiltered_semi_join, prefiltered_anti_join
from parcelpace.operators.key_filter import KeyFilter
from parcelpace.operators.latest import deduplicate_mostly_unique
from parcelpace.storage.scratch import ScratchSpace
from tests.comparing import assert_rows_equal

SCHEMA = "key string, first string, second string"


@pytest.fixture
def numbered(spark):
    def make_keys_df(*range_args: int):
        return spark.range(*range_args, numPartitions=2).selectExpr("'k' || id AS key")

    return make_keys_df


def test_filter_has_no_false_negatives_and_few_false_positives(numbered):
    prefilter = KeyFilter.of(numbered(0, 20_000, 20), ["key"])
    df = numbered(0, 20_000)
    candidate_keys = {row.key for row in prefilter.suspects(df).collect()}
    assert {f"k{n}" for n in range(0, 20_000, 20)} <= candidate_keys and len(
        candidate_keys
    ) < 1010
    assert prefilter.cleared(df).count() == 20_000 - len(candidate_keys)


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_joins_are_exact_even_with_saturated_filter(
    spark, numbered, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "_WORDS", words)
    edge_cases_df = spark.createDataFrame([(None,), ("k0",)], "key string").coalesce(1)
    left_df = numbered(0, 400).union(edge_cases_df)
    right_df = numbered(0, 400, 2).union(edge_cases_df)
    assert_rows_equal(
        prefiltered_semi_join(left_df, right_df, ["key"]),
        [(f"k{n}",) for n in (0, *range(0, 400, 2))],
    )
    unmatched_rows = [(None,), *((f"k{n}",) for n in range(1, 400, 2))]
    assert_rows_equal(prefiltered_anti_join(left_df, right_df, ["key"]), unmatched_rows)


def test_removes_duplicates_and_preserves_unique_rows(spark):
    rows = [
        ("a", "9", "1"),
        ("a", "1", "2"),
        *[("b", None, None)] * 2,
        ("c", "1", None),
    ]
    df = spark.createDataFrame([*rows, (None, "1", "1")], SCHEMA).coalesce(1)
    with ScratchSpace(spark) as scratch:
        assert_rows_equal(
            deduplicate_mostly_unique(df, ["key"], ["second"], scratch),
            rows[1::2] + rows[-1:],
        )


def test_prunes_only_keys_with_one_identical_row_on_each_side(spark):
    unchanged_rows = [("same", "1", None)]
    duplicate_rows = [("twice", "1", "1")] * 2
    old_rows = [*duplicate_rows, *[("gone", "1", "1")] * 2, ("moved", "1", None)]
    new_rows = [*duplicate_rows, ("new", None, None), ("moved", None, "1")]
    dfs = (
        spark.createDataFrame(rows + unchanged_rows, SCHEMA).coalesce(1)
        for rows in (old_rows, new_rows)
    )
    with ScratchSpace(spark) as scratch:
        for remaining_df, rows in zip(
            prune_unchanged_keys(*dfs, ["key"], scratch), (old_rows, new_rows)
        ):
            assert_rows_equal(remaining_df, rows)
