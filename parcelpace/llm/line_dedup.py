"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of words sorted rarest first, so two similar lines must share a word
in their prefixes. Lines are joined on those prefix tokens, and length, position and parity filters
prune candidate pairs before Jaccard similarity is verified on the actual words. The filters produce
no false negatives. Only built-in Spark expressions run on the executors.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.llm.frames import (
    join_results,
    select_keyed_texts,
    let,
    replace_with_spaces,
    stored,
    word_array,
)
from parcelpace.storage.scratch import ScratchSpace

# A line is keyed by document and slot. A slot packs the version's upper 32 bits and a line number.
_POSITION_KEY = ["doc_id", "slot"]
_LINE_MASK = (1 << 32) - 1
_DEDUP_KEY = ["fingerprint", "checksum"]
_SKETCH_COLUMNS = ["size", "low_bits", "high_bits"]
_CROWD, _LEADERS = 32, 8
_TOKENS_PER_ROW = 8
_INLINE_WHITESPACE = "\t\x0b\x0c\r"


def remove_repeated_lines(
    documents: DataFrame, percent: int = 80, bucket_bits: int = 20, n_passes: int = 2
) -> DataFrame:
    """Return every input row, removing lines of ``text`` that match an earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position. Two lines match if their
    word sets have a Jaccard similarity of at least ``percent``, even if the earlier line is itself
    removed. Adds ``removed_lines`` (0-based line numbers), replacing any column of that name.

    Word frequencies are counted in ``2 ** bucket_bits`` hash buckets. The join runs in ``n_passes``
    passes, each needing ``1 / n_passes`` of the shuffle space. Neither setting affects the result.

    Blank lines are kept and null texts stay null. Texts and lines are never truncated. Rows with a
    null id cannot be ordered, so they are excluded from matching and keep their text. Duplicate
    rows get the same result, and different texts with the same id are ordered by hash. Empty input
    returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    texts = select_keyed_texts(documents).filter(F.col("doc_id").isNotNull())
    with ScratchSpace(documents.sparkSession) as scratch:
        distinct_lines = stored(
            _build_sketches(_distinct_lines(texts, percent), percent, bucket_bits),
            scratch,
        )
        sketches = distinct_lines.filter(_allows_inexact_match(F.col("size"), percent))
        leader_matches = _verify_pairs(
            _leader_candidate_pairs(sketches, percent, scratch), texts, percent, scratch
        )
        sketches = sketches.join(
            leader_matches.withColumn("settled", F.lit(True)), _POSITION_KEY, "left"
        )
        pairs = [
            stored(_prefix_candidate_pairs(sketches, percent, n, n_passes), scratch)
            for n in range(n_passes)
        ]
        prefix_matches = _verify_pairs(
            reduce(DataFrame.union, pairs), texts, percent, scratch
        )
        retained = stored(
            _retained_line_numbers(distinct_lines, leader_matches.union(prefix_matches))
        )
    result = join_results(
        documents, retained, version=F.xxhash64("text").bitwiseAND(~_LINE_MASK)
    )
    line_numbers = F.col("removed_lines")
    result = result.withColumn("removed_lines", _duplicate_line_numbers(line_numbers))
    text = F.when(F.size(line_numbers) > 0, _remove_lines(line_numbers)).otherwise(
        F.col("text")
    )
    return result.withColumn("text", text)


def _first_slot() -> Column:
    return F.col("version").bitwiseAND(~_LINE_MASK)


def _slot_text_key() -> Column:
    return F.col("slot").bitwiseAND(~_LINE_MASK)


def _slot_line_number() -> Column:
    return F.col("slot").bitwiseAND(_LINE_MASK).cast("int")


def _allows_inexact_match(size: Column, percent: int) -> Column:
    """Return whether a set of this size can match a non-identical set."""
    return 100 * size.cast("long") >= percent * (size.cast("long") + 1)


def _retained_line_numbers(
    distinct_lines: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return each text's line numbers that are first occurrences and match no earlier line."""
    positions = distinct_lines.select(
        *_POSITION_KEY, _slot_line_number().alias("first")
    ).unionByName(
        duplicates.withColumn("matched", _slot_line_number()), allowMissingColumns=True
    )
    retained = F.array_except(F.collect_list("first"), F.collect_list("matched"))
    by_text = positions.groupBy("doc_id", _slot_text_key().alias("version"))
    # Reuse the output column's name for the retained lines so no other input column is overwritten.
    return by_text.agg(retained.alias("removed_lines"))


def _duplicate_line_numbers(retained: Column) -> Column:
    """Return the numbers of non-blank lines not in ``retained``; empty if ``doc_id`` is null."""
    empty = F.array().cast("array<int>")

    def find_duplicates(lines: Column) -> Column:
        numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(retained, empty)
        )
        return F.filter(
            numbers, lambda number: lines[number].rlike(f"[^ {_INLINE_WHITESPACE}]")
        )

    return F.coalesce(
        F.when(
            F.col("doc_id").isNotNull(), let(F.split("text", "\n"), find_duplicates)
        ),
        empty,
    )


def _remove_lines(numbers: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(retained, lambda number: lines[number]), "\n")

    return let(F.split("text", "\n"), rebuild_text)


def _with_tokens(lines: DataFrame, tokens: Column, *extra_cols: str) -> DataFrame:
    """Compute ``tokens`` in its own projection; inlined in a later lambda it would skip codegen."""
    projected = lines.select(*_POSITION_KEY, *extra_cols, tokens.alias("tokens"))
    return projected.select(
        *_POSITION_KEY, *extra_cols, F.explode(F.array("tokens")).alias("tokens")
    )


def _distinct_lines(texts: DataFrame, percent: int) -> DataFrame:
    """Return each line's position and distinct word hashes, dropping later exact duplicates.

    Each task deduplicates locally before the shuffle. Lines that differ only in word order are left
    to the similarity join, unless they are too short to take part in it.
    """
    text, tokens = F.col("text"), F.col("tokens")
    needs_normalizing = reduce(or_, map(text.contains, _INLINE_WHITESPACE))
    text = F.when(
        needs_normalizing, replace_with_spaces(text, _INLINE_WHITESPACE)
    ).otherwise(text)
    exploded = F.posexplode(F.split(text, "\n")).alias("n", "line")
    lines = texts.select("doc_id", _first_slot().alias("first"), exploded)
    lines = lines.withColumn("slot", F.col("first") + F.col("n"))
    hashes = F.array_distinct(
        F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    )
    lines = _with_tokens(lines, F.array_remove(hashes, F.xxhash64(F.lit(""))))
    tokens = F.when(_allows_inexact_match(F.size(tokens), percent), tokens).otherwise(
        F.sort_array(tokens)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_DEDUP_KEY).orderBy(*_POSITION_KEY)
    )
    return (
        lines.withColumn("tokens", tokens)
        .withColumns(dict(zip(_DEDUP_KEY, (F.xxhash64("tokens"), F.hash("tokens")))))
        .withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
        .select(*_POSITION_KEY, *_DEDUP_KEY, "tokens")
    )


def _rarity_levels(lines: DataFrame, bucket_bits: int) -> Column:
    """Return an array of the log-scaled line frequency of each word hash bucket.

    The array is a scalar subquery of at most ``2 ** bucket_bits`` bytes, so it reaches the tasks
    without being embedded in the plan. Empty buckets are backfilled with the next level.
    """
    level = F.least(F.floor(3 * F.log2("count")), F.lit(127))
    packed = (F.col("bucket") * 128 + level).cast("int")
    entries = F.col("entries")

    def backfill_level(entry: Column, index: Column) -> Column:
        previous = F.coalesce(F.shiftright(F.get(entries, index - 1), 7), F.lit(-1))
        return F.array_repeat(
            entry.bitwiseAND(127).cast("byte"), F.shiftright(entry, 7) - previous
        )

    return (
        lines.select(F.explode_outer("tokens").alias("token"))
        .groupBy(
            F.coalesce("token", F.lit(0))
            .bitwiseAND((1 << bucket_bits) - 1)
            .alias("bucket")
        )
        .count()
        .agg(F.sort_array(F.collect_list(packed)).alias("entries"))
        .select(F.flatten(F.transform(entries, backfill_level)))
        .scalar()
    )


def _build_sketches(lines: DataFrame, percent: int, bucket_bits: int) -> DataFrame:
    """Compute each line's set size, parity bitmap and prefix of rarest tokens.

    Frequency counting and sketching run in one query, so both reuse the same shuffle of the lines.
    """

    def to_sort_key(word_hash: Column) -> Column:
        level = F.col("levels")[word_hash.bitwiseAND((1 << bucket_bits) - 1)].cast(
            "long"
        )
        # Spark sorts arrays of non-nullable elements without boxing.
        level = F.coalesce(level, F.lit(0))
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(word_hash, 8))

    lines = lines.withColumn("levels", _rarity_levels(lines, bucket_bits))
    lines = _with_tokens(
        lines, F.sort_array(F.transform("tokens", to_sort_key)), *_DEDUP_KEY
    )
    tokens, size = F.col("tokens"), F.size("tokens")
    prefix_length = _prefix_length(size, percent, 100)
    sketch = {
        "size": size,
        "prefix": F.slice(tokens, 1, prefix_length),
        "last": F.get(tokens, prefix_length - 1),
        "last_but_one": F.get(tokens, prefix_length - 2),
    }
    # A fixed token count per row allows codegen, unlike a lambda. Grouping needs no extra shuffle.
    starts = F.sequence(
        F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(_TOKENS_PER_ROW)
    )
    return (
        lines.withColumns(sketch)
        .withColumn("start", F.explode(starts))
        .groupBy(*_DEDUP_KEY, *_POSITION_KEY, *sketch)
        .agg(
            *(
                F.bit_xor(_parity_bits(half)).alias(name)
                for half, name in enumerate(_SKETCH_COLUMNS[1:])
            )
        )
        .drop(*_DEDUP_KEY)
    )


def _parity_bits(half: int) -> Column:
    """Return a row's XOR mask for one half of a 128-bit parity bitmap; each token flips one bit."""

    def to_bit_mask(token: Column) -> Column:
        is_in_half = (token.bitwiseAND(64) == 64 * half).cast("long")
        bit = F.call_function("shiftleft", is_in_half, token.bitwiseAND(63).cast("int"))
        return F.coalesce(bit, F.lit(0))

    masks = (
        to_bit_mask(F.get("tokens", F.col("start") + n)) for n in range(_TOKENS_PER_ROW)
    )
    return reduce(lambda a, b: a.bitwiseXOR(b), masks)


def _prefix_length(size: Column, numerator: int, denominator: int) -> Column:
    """Return 1 + the number of tokens a set may miss at ``numerator / denominator`` overlap."""
    return (
        F.floor(size.cast("long") * (denominator - numerator) / denominator) + 1
    ).cast("int")


def _passes_pair_filters(percent: int) -> Column:
    """Apply the length and parity filters to ``a`` and ``b``; bits differ only if words do."""
    size_a = F.col("a.size").cast("long")
    size_b = F.col("b.size").cast("long")
    hamming_dist = F.bit_count(
        F.col("a.low_bits").bitwiseXOR(F.col("b.low_bits"))
    ) + F.bit_count(F.col("a.high_bits").bitwiseXOR(F.col("b.high_bits")))
    return ((100 + percent) * hamming_dist <= (100 - percent) * (size_a + size_b)) & (
        100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    )


def _position_struct(side: str) -> Column:
    return F.struct(*(F.col(f"{side}.{name}").alias(name) for name in _POSITION_KEY))


def _ordered_pair() -> list[Column]:
    a = _position_struct("a")
    b = _position_struct("b")
    return [F.least(a, b).alias("earlier"), F.greatest(a, b).alias("later")]


def _leader_candidate_pairs(
    sketches: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Pair each line in or near a large block with the block's leaders (its earliest few lines).

    One earlier match is enough to mark a duplicate, so checking leaders first avoids an all-pairs
    comparison in large groups of near-duplicates. The blocking key is a size class and one of the
    last two prefix tokens. Leaders are indexed under their full prefix and the adjacent size
    classes, so lines just outside the block can match them too.
    """

    def explode_block_keys(
        df: DataFrame, tokens: Column, class_offsets: list[int]
    ) -> DataFrame:
        size_class = F.floor(F.log(1.25, "size"))
        keys = F.array(
            *(F.xxhash64("token", size_class + offset) for offset in class_offsets)
        )
        by_token = df.select(
            *_POSITION_KEY, *_SKETCH_COLUMNS, F.explode(tokens).alias("token")
        ).dropna()
        return by_token.select(
            *_POSITION_KEY, *_SKETCH_COLUMNS, F.explode(keys).alias("crowd")
        )

    def select_leaders(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("crowd").orderBy(*_POSITION_KEY)
        )
        return stored(
            df.withColumn("turn", row_number).filter(F.col("turn") <= _LEADERS), scratch
        )

    def get_members(blocks: DataFrame) -> DataFrame:
        return members.join(
            stored(blocks.select("crowd"), scratch), "crowd", "left_semi"
        )

    members = explode_block_keys(sketches, F.array("last_but_one", "last"), [0])
    seeds = select_leaders(
        get_members(members.groupBy("crowd").count().filter(F.col("count") >= _CROWD))
    )
    seeds = sketches.join(seeds, _POSITION_KEY, "left_semi")
    leaders = select_leaders(explode_block_keys(seeds, F.col("prefix"), [-1, 0, 1]))
    return (
        get_members(leaders.filter(F.col("turn") == 1))
        .alias("a")
        .join(leaders.alias("b"), "crowd")
        .filter(
            _passes_pair_filters(percent)
            & (_position_struct("b") < _position_struct("a"))
        )
        .select(*_ordered_pair())
    )


def _prefix_candidate_pairs(
    sketches: DataFrame, percent: int, pass_index: int, n_passes: int
) -> DataFrame:
    """Return pairs that share a prefix token assigned to this pass and satisfy all filters.

    Pairs whose later line is a known duplicate (``settled``) are skipped.
    """

    def explode_prefix(df: DataFrame, prefix: Column, *extra_cols: str) -> DataFrame:
        exploded = F.posexplode(prefix).alias("position", "token")
        postings = df.select(*_POSITION_KEY, *_SKETCH_COLUMNS, *extra_cols, exploded)
        return postings.filter(F.pmod("token", F.lit(n_passes)) == pass_index)

    # The smaller set of a pair must share more of its tokens, so a shorter prefix is indexed. Known
    # duplicates do not probe, but index their full prefix so later lines of any size can match.
    short_prefix = F.slice(
        "prefix", 1, _prefix_length(F.col("size"), 2 * percent, 100 + percent)
    )
    index = explode_prefix(
        sketches,
        F.when(F.col("settled"), F.col("prefix")).otherwise(short_prefix),
        "settled",
    )
    probes = explode_prefix(sketches.filter(F.col("settled").isNull()), F.col("prefix"))
    size_a = F.col("a.size").cast("long")
    size_b = F.col("b.size").cast("long")
    max_overlap = F.least(size_a - F.col("a.position"), size_b - F.col("b.position"))
    is_earlier = _position_struct("b") < _position_struct("a")
    is_canonical_order = F.when(
        F.col("settled").isNull() & (size_a != size_b), size_b < size_a
    ).otherwise(is_earlier)
    return (
        probes.alias("a")
        .join(index.alias("b"), "token")
        .filter(
            _passes_pair_filters(percent)
            & ((100 + percent) * max_overlap >= percent * (size_a + size_b))
            & is_canonical_order
        )
        .select(*_ordered_pair())
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the position of the later line of each pair that meets the Jaccard threshold."""
    pairs = stored(pairs.distinct(), scratch)
    candidate_lines = (
        pairs.select(F.inline(F.array("earlier", "later")))
        .groupBy("doc_id", _slot_text_key().alias("first"))
        .agg(F.collect_set(_slot_line_number()).alias("numbers"))
    )

    def extract_word_sets(lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda n: F.struct(
                (F.col("first") + n).alias("slot"),
                F.array_distinct(word_array(F.get(lines, n))).alias("words"),
            ),
        )

    word_sets = (
        texts.select("doc_id", _first_slot().alias("first"), "text")
        .join(candidate_lines, ["doc_id", "first"])
        .select("doc_id", F.inline(let(F.split("text", "\n"), extract_word_sets)))
        .dropDuplicates(_POSITION_KEY)
        .select(F.struct(*_POSITION_KEY), "words")
    )
    overlap = F.size(F.array_intersect("earlier_words", "later_words")).cast("long")
    total_size = (F.size("earlier_words") + F.size("later_words")).cast("long")
    return stored(
        pairs.join(word_sets.toDF("earlier", "earlier_words"), "earlier")
        .join(word_sets.toDF("later", "later_words"), "later")
        .filter((100 + percent) * overlap >= percent * total_size)
        .select("later.*")
        .distinct(),
        scratch,
    )
