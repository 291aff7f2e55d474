"""Tests for trigram queries, and for indexed secret scans against a brute-force regex scan."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcelpace.llm.corpus_queries import secret_scan
from parcelpace.llm.trigram_query import required_trigrams
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    rows_equal,
    with_edge_case_rows,
)

# All of these credentials are fake test data.
TEXTS = [
    '😀 é PassWord\' : "abcdefghijkl" and token=short secret=0123456789abcdef0',
    "AKIA" + "B" * 13 + " AKIA" + "C" * 14 + " akia" + "D" * 20,
    "token=token=abcdefghijk apikey=" + "x" * 12 + " api_key:\t" + "y" * 12,
    "0123456789abcde 0123456789ABCDEF " + "f" * 40,
    "toKen=abcdefghijklm tok",
    "en ghp_" + "a1Z" * 12 + " https://user:hunter22@example.com",
    generate_text(0, 90_000) + " passwd=" + "z" * 12,
]
ASSIGNMENT_PATTERN = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Z0-9+/_.=-]+)"
)
CORE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
PATTERNS = (
    r"abc a(bc|cb)+a (?i)ab?c[ab]a (abc)?b ab*cab|ccc \bab(?!c)a.cc [^a]bca{2}".split()
)


def find_spans(text: str | None, rules) -> list[tuple]:
    spans = sorted(
        (
            match.start(0 if kind == "assign" else group),
            rule_index,
            match.end(group),
            kind,
        )
        for rule_index, (kind, pattern, group, min_length, *_) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    return [(start, end, kind) for start, _, end, kind in spans]


def matches_query(query, text: str) -> bool:
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if query[0] == "and" else any)(
        matches_query(operand, text) for operand in query[1:]
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), alphabet="abcABC é"))
    assert matches_query(required_trigrams(pattern, re.ASCII), text)


def test_query_counts_and_hashes_core_rule_spans(spark, tmp_path, corpus_rows):
    rows = with_edge_case_rows([*TEXTS, *(text for _, text, _ in corpus_rows)])
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text, _ in rows:
        spans = find_spans(text, CORE_RULES)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind, *_ in CORE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert rows_equal(
        secret_scan(spark, str(tmp_path)).drop("spans").collect(), expected
    )
