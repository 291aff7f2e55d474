"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import pytest

from parcelpace.catalog import discover_queries, render_sql
from parcelpace.cli import main
from parcelpace.reports import exploration
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_failed_quality_gate_or_missing_export_exits_nonzero(
    run, worked, awkward, tmp_path
):
    assert run("check", worked) == 0
    assert run("check", awkward) == 1
    assert run("load", awkward, tmp_path / "warehouse") == 1
    assert run("load", tmp_path, tmp_path / "warehouse") == 1
    assert list(tmp_path.iterdir()) == []


def test_load_can_quarantine_invalid_orders(spark, run, worked, tmp_path):
    assert (
        run("load", worked, tmp_path, "--sound-only", "--load-seq", 4, "--single-line")
        == 0
    )
    loaded_ids, quarantined_ids = (
        {row.order_id for row in spark.read.parquet(str(tmp_path / table)).collect()}
        for table in ("fact_deliveries", "quarantined_orders")
    )
    assert (loaded_ids, quarantined_ids) == ({"o1", "o2", "o3", "o4", "o5"}, {"o6"})


def test_explore_writes_every_report_in_full(spark, run, awkward, tmp_path):
    assert run("explore", awkward, tmp_path) == 0
    reports_with_sql = {*exploration.SUMMARY_METRICS, "delivery_duration_density"}
    assert {path.name for path in tmp_path.iterdir()} == {
        *reports_with_sql,
        "order_lifecycle_sample",
    }
    for name in reports_with_sql:
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)), awkward, render_sql(name)
        )


def test_lists_and_runs_named_queries(run, worked, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert run("query", "worst_routes", worked) == 0
    assert "AA -> BB" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", "no_such_query", worked)
