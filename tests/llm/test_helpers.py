"""Tests for word splitting, alignment, subword encoding and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelpace.llm.alignment import Pattern
from parcelpace.llm.components import connected_components
from parcelpace.llm.frames import stored
from parcelpace.llm.subwords import SubwordEncoder, read_tokenizer
from parcelpace.llm.words import Words, iter_chunks
from parcelpace.storage.scratch import ScratchSpace
from tests.llm.corpora import EDGE_CASE_TEXTS, common_length, split_words

TEXTS_STRATEGY = st.lists(st.none() | st.text("abAÉ \n\t\0 ", max_size=80), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_words_match_regex_split_and_are_hashed_by_content(texts, fold):
    words = Words(pa.array(texts, pa.string()), fold=fold)
    expected = [word for text in texts for word in split_words(text, fold)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_chunking_preserves_whole_rows():
    batch = pa.record_batch({"text": ["x" * 500, None, "y" * 5000, "", "z"]})
    chunks = list(iter_chunks([batch.slice(0, 0), batch], size=400))
    assert len(chunks) > 1 and pa.concat_batches(chunks) == batch


@given(
    st.lists(st.integers(0, 3), max_size=90), st.lists(st.integers(0, 4), max_size=40)
)
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    assert Pattern(a).common_length(b) == common_length(a, b)


def test_per_word_encoding_matches_full_text_encoding(corpus_rows, monkeypatch):
    monkeypatch.setattr("parcelpace.llm.subwords._MAX_REMEMBERED_WORDS", 5000)
    tokenizer_json = read_tokenizer()
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = SubwordEncoder(tokenizer_json)
    fragments = [*"aZé1'.,!<|> \ń̸ 日", "'s", "'re", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        random_texts,
        [row[1] for row in corpus_rows[:60]],
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=0)
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_connected_components_label_shuffled_chain_and_cycle_with_min_node(spark):
    chain = random.Random(2).sample(range(10, 50), 40)
    edges = [*zip(chain, chain[1:]), (3, 1), (2, 3), (1, 2), (1, 2), (7, 7)]
    with ScratchSpace(spark) as scratch:
        roots_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        assert dict(roots_df.collect()) == {
            2: 1,
            3: 1,
            **dict.fromkeys(range(11, 50), 10),
        }


def test_materializing_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert stored(spark.range(5).repartition(2)).count() == 5
    assert spark.conf.getAll == original_conf
