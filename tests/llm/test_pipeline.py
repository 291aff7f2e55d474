"""Test the corpus pipeline stages individually and end to end."""

import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parcelpace.llm import latent_space
from parcelpace.llm.frames import stored
from parcelpace.llm.subwords import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_test_df,
    generate_text,
    rows_equal,
    with_edge_case_rows,
)

ITEM_TEXT = generate_text(-5, 30, 10**6)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame([(1, ITEM_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def rewrap_text(text: str, words_per_line: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[n : n + words_per_line])
        for n in range(0, len(words), words_per_line)
    )


def test_each_stage_removes_expected_documents(spark, folder):
    shared_line = generate_text(1, 20)
    original = generate_text(2, 300)
    texts = {
        0: f"{generate_text(0, 60)}\n{shared_line}",
        1: "spam " * 40,
        2: f"{shared_line}\n{generate_text(3, 60)}",
        3: f"{shared_line}\na few words of its own",
        4: original,
        5: rewrap_text(replace_random_words(original, 0, 1), 25),
        6: f"{generate_text(4, 80)} {ITEM_TEXT}",
        7: generate_text(5, 5000, 10**6),
    }
    rows = [(n, text, "site", len(text)) for n, text in texts.items()]
    docs_df = create_test_df(
        spark, [*rows, rows[0]], "doc_id long, text string, source string, n_chars long"
    )
    ids_by_stage, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        output_rows = docs_df.collect()
        assert all(
            row.n_chars == len(row.text) and row.kept == "extra" for row in output_rows
        )
        ids_by_stage.append(sorted(row.doc_id for row in output_rows))
    assert ids_by_stage == [
        [0, 0, 2, 3, 4, 5, 6, 7],
        [0, 0, 2, 4, 5, 6, 7],
        [0, 2, 4, 6, 7],
        [0, 2, 4, 7],
    ]
    assert {row.doc_id: row.text for row in output_rows}[2] == generate_text(3, 60)
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    assert {row.doc_id for row in pieces} == {0, 2, 4, 7} and len(pieces) > 4


@pytest.mark.parametrize(
    "stage, n_left",
    [
        (corpus_pipeline.apply_quality_rules, 5),
        (corpus_pipeline.drop_repeated_lines, 14),
        (corpus_pipeline.drop_near_duplicates, 13),
        (corpus_pipeline.drop_contaminated, 14),
    ],
)
def test_each_filter_handles_edge_case_rows(spark, folder, stage, n_left):
    rows = with_edge_case_rows([generate_text(0, 60), generate_text(1, 60)])
    output_rows = stage(spark, create_test_df(spark, rows), folder).collect()
    if stage is corpus_pipeline.apply_quality_rules:
        output_rows = [
            row for row in output_rows if row.text not in EDGE_CASE_TEXTS[-2:]
        ]
    assert len(rows) == 14 and len(output_rows) == n_left


def test_packing_preserves_edge_case_rows(spark, folder):
    rows = with_edge_case_rows([generate_text(0, 60), generate_text(1, 60)])
    pieces = corpus_pipeline.pack_sequences(
        spark, create_test_df(spark, rows), folder
    ).collect()
    assert rows_equal(
        [[row.doc_id] for row in pieces if row.piece == 0], [row[:1] for row in rows]
    )
    assert [row.ids for row in pieces if row.doc_id in (2, 3)] == [bytes(4)] * 2


def test_pipeline_preserves_long_document_and_drops_its_duplicate(
    spark, folder, tmp_path
):
    text = rewrap_text(" ".join(f"w{n}" for n in range(60_000)), 20_000)
    docs_df = create_test_df(spark, [(2, text, None), (1, text, None), (3, None, None)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copytree(f"{folder}/benchmark.parquet", tmp_path / "benchmark.parquet")
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    ids = (
        Tokenizer.from_str(read_tokenizer()).encode(text, add_special_tokens=False).ids
    )
    assert {row.doc_id for row in pieces} == {1}
    assert np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist() == [
        *ids,
        0,
    ]


def test_empty_input_returns_no_rows(spark, folder):
    create_test_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_decontamination_fits_on_all_passages(spark, folder, monkeypatch):
    sketches = []
    original_sketch = latent_space._sketch
    monkeypatch.setattr(
        latent_space,
        "_sketch",
        lambda *args: sketches.append(original_sketch(*args)) or sketches[-1],
    )
    rows = [(n, f"three words {n}", None) for n in range(500)] + [
        (500, ITEM_TEXT, None)
    ]
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, create_test_df(spark, rows), folder
    )
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == list(range(500))
    assert [n_passages for _, n_passages in sketches] == [501]
