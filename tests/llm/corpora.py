"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = [
    "version",
    "kept",
    "n_words",
    "row",
    "host",
    "slot",
    "words",
    "matches",
    "a.b",
    "score",
]

# Synthetic texts that a naive tokenizer would mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "no break  em \x85next \x1cfile \0nul",
    "ÉCOLE École école ΟΔΟΣ İstanbul J̌ <|endoftext|> <|ENDOFTEXT|> it's 1,5. a≮",
    "😀 emoji 😀😀 " + "x" * 5000 + " " + "x" * 4999 + "y",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with the skewed word frequencies of real text."""
    rng = random.Random(str(seed))
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Build numbered rows, adding edge-case texts, a duplicate row, a conflicting id and null ids."""
    rows = [
        (doc_id, text, f"site{doc_id % 3}")
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        rows[0],
        (1, generate_text(-1, 70), None),
        (None, texts[0], None),
        (None, None, None),
    ]


def create_test_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that test for name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def rows_equal(actual, expected) -> bool:
    """Return whether two collections have the same rows, counting duplicates and ignoring order."""
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )


def split_words(text: str | None, fold: bool = False) -> list[str]:
    """Split text on ASCII whitespace, lowercasing A-Z if ``fold`` is set."""
    text = (text or "").encode().lower().decode() if fold else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of the given size."""
    return [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]


def meets_jaccard_threshold(a: set, b: set, threshold_percent: int) -> bool:
    """Return whether ``a`` is non-empty and its Jaccard similarity to ``b`` meets the threshold."""
    return bool(a) and 100 * len(a & b) >= threshold_percent * len(a | b)


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the id, deduplicated text, word count and removed word count for each row."""
    min_doc_id_by_ngram = {}
    for doc_id, text, *_ in rows:
        for ngram in (
            get_ngrams(split_words(text), window_size) if doc_id is not None else ()
        ):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    result = []
    for doc_id, text, *_ in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words, window_size)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window_size))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, deduplicated_text, len(words), len(removed_positions)))
    return result


def reference_near_dedup(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Compare all pairs and return each row's id, shingle count, component id and keep flag."""
    tokenized_texts = [split_words(text, fold=True) for _, text, *_ in rows]
    shingle_sets = [
        set(get_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized_texts
    ]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        can_merge = (
            None not in (rows[a][0], rows[b][0]) and components[a] is not components[b]
        )
        if can_merge and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold_percent
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    roots = [min(rows[member][0] for member in component) for component in components]
    return [
        (row[0], len(shingles), root, row[0] == root)
        for row, shingles, root in zip(rows, shingle_sets, roots)
    ]


def common_length(a: list, b: list) -> int:
    """Compute the longest common subsequence (LCS) length with standard dynamic programming."""
    row = [0] * (len(b) + 1)
    for x in a:
        previous_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(
                previous_row[j] + 1 if x == y else max(previous_row[j + 1], row[j])
            )
    return row[-1]
