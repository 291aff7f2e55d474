"""Test helpers for simulating crashes and tracking which files a job reads and modifies."""

from pathlib import Path

from pyspark.sql import DataFrame


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def get_parquet_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*.parquet")
    }


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by the single scan of an already collected DataFrame."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
