"""Test license span detection against a brute-force phrase search."""

import random
import re

import pytest

from parcelpace.llm.corpus_queries import license_scan
from parcelpace.llm.license_scan import TEMPLATES, Template, scan_licenses
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_test_df,
    generate_text,
    get_ngrams,
    rows_equal,
    with_edge_case_rows,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_phrase_matches(doc_id: int | None, text: str | None, *_) -> tuple:
    lowercased = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, ngram in enumerate(get_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_query_counts_all_core_phrase_occurrences(spark, tmp_path, corpus_rows):
    texts = [
        "under the MIT",
        "cc by nc CC-BY-NC\ncc_by_nc",
        "under the mit x the mit license",
    ]
    texts += ["cc by", "nc", "Apache License, Version 20", "écc by nc"]
    texts += [f"{generate_text(0, 90_000)} cc by nc"]
    rows = with_edge_case_rows([*texts, *(text for _, text, _ in corpus_rows)])
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scanned = license_scan(spark, str(tmp_path)).collect()
    assert rows_equal(
        [row[:6] for row in scanned], [reference_phrase_matches(*row) for row in rows]
    )
    assert all(
        set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in scanned
    )
    assert {row.score for row in scanned} == {0.0, 1.0}


def test_detects_edited_notice_across_adjacent_diagonals(spark):
    notice = next(t.text for t in TEMPLATES if t.label == "bsd")
    edited_notice = notice.replace("binary", "binary or other").replace(
        "the following", "these"
    )
    rows = [
        (1, f"one two {edited_notice}", None),
        (2, " ".join(notice.split()[:9]), None),
    ]
    spans = {
        row.doc_id: row.spans
        for row in scan_licenses(create_test_df(spark, rows)).collect()
    }
    assert [(s.start, s.end, s.label, round(s.score, 2)) for s in spans[1]] == [
        (2, 24, "bsd", 0.9)
    ]
    assert spans[2] == []


def compute_lcs_length(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for word in a:
        prev_row, row = row, [0]
        for j, other in enumerate(b):
            row.append(
                prev_row[j] + 1 if word == other else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def test_randomly_edited_notice_scores_match_lcs_ratio(spark):
    rng = random.Random(0)
    notice = [f"clause{n}" for n in range(40)]
    rows, expected = [], []
    for doc_id in range(300):
        words = list(notice)
        for pos in sorted(rng.sample(range(4, 34, 5), rng.randrange(5)), reverse=True):
            words[pos : pos + rng.randrange(3)] = ["other"] * rng.randrange(3)
        if doc_id % 10 == 0:
            words = words[:20]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 30)} {' '.join(words)} {generate_text(0, 30)}",
                None,
            )
        )
        lcs_ratio = compute_lcs_length(notice, words) / len(notice)
        expected.append((doc_id, [lcs_ratio] if lcs_ratio >= 0.75 else []))
    scanned_df = scan_licenses(
        create_test_df(spark, rows), [Template("own", " ".join(notice), 0.75)]
    )
    assert rows_equal(scanned_df.select("doc_id", "spans.score").collect(), expected)


def test_rejects_template_with_too_few_words(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(create_test_df(spark, []), [Template("mit", "MIT license")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_test_df(spark, [])).collect() == []
