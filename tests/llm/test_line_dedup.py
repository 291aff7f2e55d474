"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from parcelpace.llm import line_dedup as module
from parcelpace.llm.corpus_queries import line_dedup
from parcelpace.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_test_df,
    generate_text,
    rows_equal,
    meets_jaccard_threshold,
    split_words,
)


def reference_line_dedup(rows: list[tuple], percent: int) -> list[tuple]:
    seen_word_sets, result = [], []
    for doc_id, text, _ in sorted(rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            word_set = set(split_words(line))
            if any(
                meets_jaccard_threshold(word_set, other, percent)
                for other in seen_word_sets
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_word_sets.append(word_set)
        result.append((doc_id, text and "\n".join(kept_lines), removed_indices))
    return result


def generate_random_rows() -> list[tuple]:
    rng = random.Random(0)
    base_line = " ".join(f"c{n}" for n in range(40))
    lines = [
        generate_text(seed, rng.randint(1, 25), vocabulary=rng.choice([8, 30]))
        for seed in range(900)
    ]
    lines += [
        replace_random_words(base_line, seed, rng.randint(0, 5)) for seed in range(200)
    ]
    lines += [
        "a b c d",
        "a b c d e",
        "e\td  c b\r",
        "",
        " ",
        generate_text(1, 9000),
        generate_text(1, 9000) + " x",
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[n : n + 9]) for n in range(0, len(lines), 9)
    ] + EDGE_CASE_TEXTS
    return [
        (n, text, None)
        for n, text in zip(rng.sample(range(-99, 999), len(texts)), texts)
    ]


@pytest.mark.parametrize("percent, rarity_bits", [(80, 20), (55, 4), (100, 8)])
def test_line_dedup_matches_brute_force(spark, percent, rarity_bits):
    rows = generate_random_rows()
    deduped_df = remove_repeated_lines(
        create_test_df(spark, rows), percent, rarity_bits
    )
    actual = deduped_df.select("doc_id", "text", "removed_lines").collect()
    assert rows_equal(actual, reference_line_dedup(rows, percent))


def test_duplicate_rows_get_same_result_and_null_ids_pass_through(spark):
    rows = [
        (None, "a\nb", None),
        (2, "a\nc\nc", None),
        (2, "a\nc\nc", None),
        (3, "c\nb", None),
    ]
    rows += [(4, "d\ne", None), (4, "d\nf", None)]
    deduped = (
        remove_repeated_lines(create_test_df(spark, rows))
        .select("doc_id", "text", "slot")
        .collect()
    )
    expected = [(None, "a\nb"), (2, "a\nc"), (2, "a\nc"), (3, "b")]
    assert rows_equal([row[:2] for row in deduped if row.doc_id != 4], expected)
    assert {row.text for row in deduped if row.doc_id == 4} in (
        {"d\ne", "f"},
        {"e", "d\nf"},
    )
    assert {row.slot for row in deduped} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_test_df(spark, [])).collect() == []


def test_query_removes_and_counts_duplicate_lines_with_small_plans(
    spark, tmp_path, monkeypatch, capsys
):
    def capture_plan_and_store(df, scratch=None):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_stored(df, scratch)

    plans, original_stored = [], module.stored
    monkeypatch.setattr(module, "stored", capture_plan_and_store)
    rows = [(1, "a b c d e\n\nf", None), (2, "g\n\ne d c b\nf ", None)]
    create_test_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(1, 0, [], rows[0][1]), (2, 2, [2, 3], "g\n")]
    assert rows_equal(line_dedup(spark, str(tmp_path)).collect(), expected)
    # The rarity table must not be inlined as a literal or added to every row as a column.
    assert all(len(plan) < 30_000 and "levels#" not in plan for plan in plans)
    assert not any(
        word in plan for plan in plans for word in ("Python", "Arrow", "Pandas")
    )
