"""Physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from parcelpace.catalog import discover_queries
from parcelpace.operators.joins import look_up
from parcelpace.plans.delays import rates
from parcelpace.plans.star.fact import build_deliveries_with_route
from parcelpace.schemas import INT, TEXT, schema_of
from parcelpace.session import MAX_SHUFFLE_PARTITIONS, tune_shuffle_partitions
from parcelpace.sources.exports import Exports
from parcelpace.storage.keyed import KeyedTable

QUERIES = discover_queries()
ANALYSES = [name for name, query in QUERIES.items() if ".plans." in query.__module__]
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    """Return a helper that captures a DataFrame's plan as text (the final AQE plan once executed)."""

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_forced_broadcasts_cartesian_joins_and_python_udfs(
    spark, worked, settings_for_test, plan_of, name
):
    settings_for_test(NO_AUTO_BROADCAST_CONF)
    plan = plan_of(QUERIES[name](spark, worked))
    assert not re.search("Broadcast|Cartesian|Python|InArrow|InPandas", plan)


def test_skewed_join_key_is_split_across_tasks(spark, settings_for_test, plan_of):
    settings_for_test(
        NO_AUTO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    join_key = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id"))
        .cast("string")
        .alias("key")
    )
    skewed_df = spark.range(30_000, numPartitions=8).select(
        join_key, F.md5(F.bin("id")).alias("payload")
    )
    lookup_df = spark.range(30_000).select(join_key, F.col("id").alias("value"))
    joined_df = look_up(skewed_df, lookup_df, "key", "value")
    aggregated_df = joined_df.groupBy("key").agg(F.max("payload"), F.sum("value"))
    assert len(aggregated_df.collect()) == 20_001
    assert "skew=true" in plan_of(aggregated_df)


def test_metric_uses_predicate_pushdown_and_column_pruning(spark, worked, plan_of):
    plan = plan_of(QUERIES["worst_routes"](spark, worked), "formatted")
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,seller_id:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_review_analyses_prune_comment_and_timestamp_columns(spark, worked, plan_of):
    plan = plan_of(QUERIES["review_score_by_delay"](spark, worked), "formatted")
    assert (
        "ReadSchema: struct<review_id:string,order_id:string,review_score:string>"
        in plan
    )


def test_distinct_order_count_reuses_join_shuffle(
    spark, worked, settings_for_test, plan_of
):
    settings_for_test(NO_AUTO_BROADCAST_CONF)
    deliveries_df = build_deliveries_with_route(Exports.open(spark, worked))
    assert plan_of(rates.compute_delay_rates(deliveries_df, "route")).count(
        "Exchange"
    ) == (plan_of(deliveries_df).count("Exchange") + 1)


def test_cube_explodes_rows_after_last_shuffle_by_order_id(spark, worked, plan_of):
    plan_after_explode = plan_of(QUERIES["delay_rate_cube"](spark, worked)).partition(
        "Generate"
    )[0]
    assert "Exchange hashpartitioning(order_id" not in plan_after_explode


def test_cube_explode_parallelism_scales_with_row_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(rates, "_COPIES_PER_TASK", 100, raising=False)
    deliveries_df = spark.range(1000).selectExpr(
        "string(id DIV 2) AS order_id",
        "string(id % 2) AS seller_state",
        "'AA' AS customer_state",
        "'delivered' AS order_status",
        "timestamp_ntz'2024-01-01' AS order_purchase_timestamp",
        "timestamp_ntz'2024-01-09' AS order_delivered_customer_date",
        "timestamp_ntz'2024-01-05' AS order_estimated_delivery_date",
    )
    cube_df = rates.build_delay_cube(deliveries_df)
    (n_tasks,) = re.findall(
        r"hashpartitioning\(order_id#\d+, (\d+)\)", plan_of(cube_df)
    )
    assert 1000 * 8 / int(n_tasks) <= 100
    assert [(row.n_orders, row.n_delayed) for row in cube_df.collect()] == [
        (500, 500)
    ] * 12


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path):
    schema = schema_of({"key": TEXT, "version": INT})
    table = KeyedTable(spark, str(tmp_path), "k", schema, ["key"], "version")
    table.merge(spark.range(30_000).selectExpr("string(id) AS key", "0 AS version"))
    matched_df = table.rows_for(spark.createDataFrame([("7", 1)], schema))
    assert len(table.files.partitions()) == 8 and len(matched_df.inputFiles()) == 1
    assert matched_df.collect() == [("7", 0)]


def test_building_plan_leaves_session_conf_unchanged(spark, worked):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    conf_before = session.conf.getAll
    QUERIES["fact_deliveries_build"](session, worked)
    assert session.conf.getAll == conf_before


@pytest.mark.parametrize(
    "input_bytes, expected",
    [(0, 200), (2**40, 16_384), (100 * 2**40, MAX_SHUFFLE_PARTITIONS)],
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, input_bytes, expected
):
    session = spark.newSession()
    repartition_sql = "SELECT /*+ REPARTITION(id) */ id FROM range(9)"
    tune_shuffle_partitions(session, input_bytes)
    assert ", 8)" in session.sql(f"EXPLAIN {repartition_sql}").first().plan
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, input_bytes)
    assert f", {expected})" in session.sql(f"EXPLAIN {repartition_sql}").first().plan
