"""Query catalog checks: every SQL file is used and every named query is documented."""

import re

import pytest

from parcelpace.catalog import discover_queries, find_sql_files

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_files().keys())


def test_every_sql_file_is_a_query_or_included_fragment():
    all_sql = "".join(
        path.read_text(encoding="utf-8") for path in find_sql_files().values()
    )
    assert set(find_sql_files()) <= set(QUERIES) | set(
        re.findall(r"\{([a-z_]+)\}", all_sql)
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
