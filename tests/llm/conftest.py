"""Fixtures for the sample corpus."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to a dataset with a thousand documents, some pages and a benchmark."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus: str) -> list[tuple]:
    """Return the sample documents as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(
        f"{corpus}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
