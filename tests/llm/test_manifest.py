"""Test the Merkle manifest against an in-memory reference tree."""

import random

import pytest

from parcelpace.llm.manifest import Manifest, find_multiproof_nodes
from tests.llm.corpora import EDGE_CASE_TEXTS, create_test_df, generate_text, rows_equal
from tests.llm.merkle import compute_root_from_path, leaf_of, build_proofs

ROW_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    lang_counts = {"en": 301, None: 5, "": 2, "*": 1, "é": 16, "～": 17, "😀": 3}
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    ids = rng.sample(range(-500, 500), len(langs))
    rows = [
        (n, "web", lang, n, rng.choice(EDGE_CASE_TEXTS)) for n, lang in zip(ids, langs)
    ]
    duplicate_id_row = (rows[1][0], None, "en", None, generate_text(0, 200_000))
    return [
        *rows,
        *[rows[0]] * 20,
        duplicate_id_row,
        (None, "a", "en", 1, "x"),
        (None,) * 5,
    ]


def paths(result_df) -> list[tuple]:
    rows = result_df.select("leaf", "subroot", "root", "proof").collect()
    return [(*row[:3], list(map(tuple, row.proof))) for row in rows]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> Manifest:
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    docs_df = create_test_df(spark, make_edge_case_rows(), ROW_SCHEMA).selectExpr(
        "*", "0 AS leaf", "0 AS tree", "0 AS key"
    )
    built_manifest = Manifest.build(docs_df, tier_height=4)
    built_manifest.write(manifest_dir)
    with pytest.raises(FileExistsError):
        built_manifest.write(manifest_dir)
    return Manifest.read(spark, manifest_dir)


def test_unmodified_copy_verifies_and_matches_reference_proofs(spark, manifest):
    result_df = manifest.verify(
        create_test_df(spark, make_edge_case_rows()[::-1], ROW_SCHEMA),
        partition_leaves=23,
    )
    assert rows_equal(
        paths(result_df), [entry[1:] for entry in build_proofs(make_edge_case_rows())]
    )
    assert result_df.filter(
        "NOT verified OR found != leaf OR folded_root != root"
    ).isEmpty()


def test_proves_non_contiguous_subset_of_leaves(manifest):
    result_df = manifest.prove(
        manifest.leaves.filter("key % 9 = 0"), partition_leaves=100
    )
    expected = [
        entry[1:]
        for entry in build_proofs(make_edge_case_rows())
        if entry[0][0] in range(-504, 504, 9)
    ]
    assert rows_equal(paths(result_df), expected)


def test_only_modified_deleted_and_added_rows_fail_verification(spark, manifest):
    rows = make_edge_case_rows()
    original, deleted = rows.pop(5), rows.pop(5)
    modified = (*original[:4], "made-up forgery")
    added = (900, "web", "xx", 0, "")
    result_df = manifest.verify(
        create_test_df(spark, [*rows, modified, added], ROW_SCHEMA)
    )
    proof_path = next(
        entry[4]
        for entry in build_proofs(make_edge_case_rows())
        if entry[0] == original
    )
    expected = [
        (
            original[0],
            leaf_of(original),
            leaf_of(modified),
            compute_root_from_path(leaf_of(modified), proof_path),
        ),
        (deleted[0], leaf_of(deleted), None, None),
        (900, None, leaf_of(added), None),
    ]
    failed_df = result_df.filter("NOT verified").select(
        "key", "leaf", "found", "folded_root"
    )
    assert rows_equal(failed_df.collect(), expected)


def test_single_leaf_is_root(spark):
    row = (1, "web", "en", 2, "hé")
    manifest = Manifest.build(create_test_df(spark, [row], ROW_SCHEMA))
    assert paths(manifest.prove(manifest.leaves)) == [(*[leaf_of(row)] * 3, [])]


def test_empty_input_has_no_root(spark):
    manifest = Manifest.build(create_test_df(spark, [], ROW_SCHEMA))
    assert (
        manifest.root is None
        and manifest.verify(create_test_df(spark, [], ROW_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("width", [1, 2, 7, 64, 100])
def test_multiproof_contains_only_off_path_siblings(width):
    rng = random.Random(width)
    for _ in range(30):
        leaves = rng.sample(range(width), rng.randint(1, width))
        levels = range((width - 1).bit_length())
        tree_nodes = {
            (level, leaf >> level) for level in levels for leaf in range(width)
        }
        path_nodes = {(level, leaf >> level) for level in levels for leaf in leaves}
        siblings = {(level, index ^ 1) for level, index in path_nodes} & tree_nodes
        assert sorted(find_multiproof_nodes(leaves, width)) == sorted(
            siblings - path_nodes
        )


def test_contiguous_leaves_need_at_most_two_proof_nodes_per_level():
    assert len(list(find_multiproof_nodes(range(123_457, 127_457), 10**9))) <= 2 * 30
