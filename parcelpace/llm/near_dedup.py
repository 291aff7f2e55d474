"""Near-duplicate detection using one-permutation MinHash, LSH banding and star candidate graphs.

Each shingle is hashed once into one signature bin; empty bins are filled from non-empty ones by
optimal densification (Shrivastava, 2017). Documents that match on a band share a bucket. Bucket
members are compared with a centre rather than pairwise, and candidate edges are verified against
the full shingle sets.

A single star can miss edges between the other members, so a bucket that still spans multiple
components gets more centres until every edge is covered. If that would take many centres, its
members are first re-bucketed by prefix filtering: any two similar sets must share one of their
rarest shingles (Xiao et al., 2008). This separates documents that only share boilerplate. A parity
bitmap per set prunes most edges before the sets are shuffled, because the Hamming distance between
two bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.llm.components import connected_components
from parcelpace.llm.frames import ROW_KEY, join_results, select_keyed_texts, stored
from parcelpace.llm.words import (
    Words,
    iter_chunks,
    list_array,
    mix64,
    lengths_to_offsets,
    window_hashes,
)
from parcelpace.storage.scratch import ScratchSpace

_LARGE_BUCKET_THRESHOLD = 64
_FIRST_CENTRES, _MORE_CENTRES = 1024, 64
_MAX_COMMON_SHINGLES = 1 << 16
_PARITY_WORDS = 16
_MEMBER_COLUMNS = ["bucket", "node", "n_shingles", "listed", "root"]
_SHINGLE_SET_SCHEMA = "node long, shingles array<long>, parity array<long>"
_ORDERED_SET_SCHEMA = "node long, root long, n_common long, shingles array<long>"


@dataclass(frozen=True)
class MinHash:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With the default bands, the false negative rate (a pair sharing no bucket) is about 2 in 10,000
    at 80% similarity and about 1 in a million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 36
    bins_per_band: int = 7


def find_near_duplicates(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Return every input row with ``n_shingles``, ``component_id`` and ``kept`` added or replaced.

    Each document is represented as a set of word shingles, with A-Z lowercased; a document shorter
    than a shingle uses all its words as a single shingle. Documents are connected if their Jaccard
    similarity is at least ``percent``. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true when it equals the row's own id.

    Null and empty texts never match. Neither do rows with a null id, which are kept and have no
    component. Duplicate rows get the same result, so all duplicates of a kept row are kept. Texts
    are shingled without truncation, and empty input produces an empty result.
    """
    texts = select_keyed_texts(documents)
    schema = "doc_id long, version long, n_shingles long, fingerprint binary, buckets array<long>"
    with ScratchSpace(documents.sparkSession) as scratch:
        sketches = stored(
            texts.mapInArrow(lambda rows: _sketch(rows, settings), schema), scratch
        )
        is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        nodes = stored(
            sketches.where(is_matchable)
            .groupBy("fingerprint")
            .agg(F.min(F.struct(*ROW_KEY, "n_shingles", "buckets")).alias("first"))
            .select(
                "fingerprint", "first.*", F.monotonically_increasing_id().alias("node")
            ),
            scratch,
        )
        roots = _cluster_similar_sets(nodes, texts, settings, scratch)
        with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        component_ids = stored(
            with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")),
            scratch,
        )
        fingerprint_components = with_roots.join(component_ids, "root").select(
            "fingerprint", "component_id"
        )
        component_id = F.when(is_matchable, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        results = stored(
            sketches.join(fingerprint_components, "fingerprint", "left")
            .select(*ROW_KEY, "n_shingles", component_id.alias("component_id"))
            .distinct()
        )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return join_results(documents, results.withColumn("kept", is_canonical))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words(texts, fold=True)
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - start < width:
            yield window_hashes(hashes[start:end], width)[:1]
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def probe_ranks(n_bins: int) -> np.ndarray:
    """Return ``ranks[j, i]``, the rank of bin ``j`` in bin ``i``'s probe order; ``i`` is first."""
    priorities = mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    np.fill_diagonal(priorities, 0)
    return priorities.argsort(axis=0).argsort(axis=0).astype(np.uint16)


def compute_signature(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum hash in each bin. ``shingles`` must be sorted.

    An empty bin copies the first non-empty bin in its probe order.
    """
    bins = ((shingles >> np.uint64(32)) * np.uint64(len(ranks)) >> np.uint64(32)).view(
        np.int64
    )
    is_bin_min = np.append(True, bins[1:] != bins[:-1])
    filled_bins = bins[is_bin_min]
    min_hashes = shingles[is_bin_min]
    return (
        min_hashes
        if len(filled_bins) == len(ranks)
        else min_hashes[ranks[filled_bins].argmin(axis=0)]
    )


def _sketch(
    batches: Iterator[pa.RecordBatch], settings: MinHash
) -> Iterator[pa.RecordBatch]:
    n_bins = settings.bands * settings.bins_per_band
    ranks = probe_ranks(n_bins)
    salts = mix64(np.arange(1, n_bins + 1, dtype=np.uint64))
    for chunk in iter_chunks(batches):
        sets = list(shingle_sets(chunk["text"], settings.shingle_words))
        signatures = np.zeros((len(sets), n_bins), np.uint64)
        for row, shingles in enumerate(sets):
            if len(shingles):
                signatures[row] = compute_signature(shingles, ranks)
        buckets = (
            mix64(signatures ^ salts).reshape(-1, settings.bins_per_band).sum(axis=1)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "n_shingles": pa.array(
                    [len(doc_shingles) for doc_shingles in sets], pa.int64()
                ),
                "fingerprint": [
                    xxhash.xxh3_128_digest(doc_shingles.tobytes())
                    for doc_shingles in sets
                ],
                "buckets": list_array(
                    buckets.view(np.int64), np.arange(len(sets) + 1) * settings.bands
                ),
            }
        )


def _parity_map(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * _PARITY_WORDS
    counts = np.bincount(
        (shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits
    )
    return np.packbits(counts & 1).view(np.int64)


def _build_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = list(shingle_sets(chunk["text"], width))
        offsets = lengths_to_offsets(
            np.array([len(doc_shingles) for doc_shingles in sets])
        )
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "shingles": list_array(np.concatenate(sets).view(np.int64), offsets),
                "parity": pa.array(map(_parity_map, sets), pa.list_(pa.int64())),
            }
        )


def _cluster_similar_sets(
    nodes: DataFrame, texts: DataFrame, settings: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return ``node`` and ``root`` for each distinct shingle set connected to a smaller node id."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", "n_shingles")
    shared_buckets = stored(
        members.groupBy("bucket").count().where(F.col("count") > 1), scratch
    )
    members = stored(members.join(shared_buckets, "bucket", "left_semi"), scratch)
    sets = stored(
        texts.join(
            nodes.join(members, "node", "left_semi").select(*ROW_KEY, "node"), ROW_KEY
        )
        .dropDuplicates(["node"])
        .mapInArrow(
            lambda rows: _build_shingle_batches(rows, settings.shingle_words),
            _SHINGLE_SET_SCHEMA,
        ),
        scratch,
    )

    def merge_via_centres(
        members: DataFrame, is_eligible: Column, n_centres: int
    ) -> tuple[DataFrame, DataFrame]:
        """Compare members with bucket centres; return merged roots and the non-centre members."""
        # Each bucket samples its own centres, so a member is compared with a different one in each
        # band. Half the buckets prefer small sets, which are similar to the most documents when
        # documents extend a common base text.
        size_priority = F.col("n_shingles") * F.col("bucket").bitwiseAND(1)
        bucket_window = Window.partitionBy("bucket").orderBy(
            size_priority, F.xxhash64("node", "bucket")
        )
        rank = F.row_number().over(bucket_window)
        centres = members.where(is_eligible).withColumn("place", rank)
        centres = stored(centres.where(F.col("place") <= n_centres), scratch)
        edges = _verify_edges(centres, members, sets, settings.percent)
        remaining = members.join(centres, ["bucket", "node"], "left_anti")
        return connected_components(edges, scratch), remaining

    members = members.withColumns({"root": F.col("node"), "listed": F.lit(True)})
    roots, remaining = merge_via_centres(members, F.lit(True), 1)
    remaining, n_centres = (
        stored(_update_roots(remaining, roots).select(*_MEMBER_COLUMNS), scratch),
        _FIRST_CENTRES,
    )
    unresolved_buckets = _find_multi_component_buckets(remaining, scratch)
    is_large = F.col("n_outside") > _LARGE_BUCKET_THRESHOLD
    members = stored(
        remaining.join(unresolved_buckets.where(~is_large), "bucket"), scratch
    )
    if not unresolved_buckets.where(is_large).isEmpty():
        large_bucket_nodes = remaining.join(
            unresolved_buckets.where(is_large), "bucket", "left_semi"
        )
        large_bucket_nodes = large_bucket_nodes.groupBy("node").agg(
            F.min("root").alias("root")
        )
        rebucketed = _bucket_by_rarest_shingles(
            sets.join(large_bucket_nodes, "node"), settings, scratch
        )
        members = members.union(_multi_component_bucket_members(rebucketed, scratch))
    while not members.isEmpty():
        # Every missing edge has an endpoint outside the bucket's largest component.
        merged_roots, remaining = merge_via_centres(
            members, F.col("root") != F.col("largest"), n_centres
        )
        roots = stored(
            _update_roots(roots, merged_roots).unionByName(merged_roots), scratch
        )
        has_more = F.col("n_outside") > n_centres
        if members.where(has_more).isEmpty():
            break
        members = _multi_component_bucket_members(
            _update_roots(remaining.where(has_more), merged_roots), scratch
        )
        n_centres *= _MORE_CENTRES
    return roots


def _update_roots(rows: DataFrame, merged_roots: DataFrame) -> DataFrame:
    """Update ``root`` for rows whose component was merged into another."""
    joined = rows.join(merged_roots.toDF("root", "new_root"), "root", "left")
    return joined.withColumn("root", F.coalesce("new_root", "root")).drop("new_root")


def _order_common_shingles_first(
    batches: Iterator[pa.RecordBatch], common_shingles: pd.Index
) -> Iterator[pa.RecordBatch]:
    """Sort each set's common shingles first, in index order, and count them in ``n_common``."""
    for batch in batches:
        sets, n_common = [], []
        for doc_shingles in batch["shingles"]:
            shingles = doc_shingles.values.to_numpy()
            positions = common_shingles.get_indexer(shingles)
            sets.append(
                shingles[
                    np.argsort(np.where(positions < 0, len(common_shingles), positions))
                ]
            )
            n_common.append(np.count_nonzero(positions >= 0))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "root": batch["root"],
                "n_common": pa.array(n_common, pa.int64()),
                "shingles": pa.array(sets, pa.list_(pa.int64())),
            }
        )


def rank_shingles(
    sets: DataFrame, scratch: ScratchSpace, max_common: int = _MAX_COMMON_SHINGLES
) -> DataFrame:
    """Return each set's shared shingles as ``bucket``, with their frequency rank as ``reach``.

    Ranking by descending frequency allows shingles unique to one set to be omitted. Shingles with
    more than ``1 / max_common`` of all occurrences (fewer than ``max_common`` of them) are sent to
    every task and ranked within each row. Only the rest are joined to their counts, which avoids
    hot keys in that join.
    """
    sets = sets.select("node", "root", "shingles")
    counts = (
        sets.select(F.explode("shingles").alias("bucket")).groupBy("bucket").count()
    )
    counts = stored(counts.where(F.col("count") > 1), scratch)
    is_common = (
        F.col("count") > (counts.agg(F.sum("count")).first()[0] or 0) // max_common
    )
    sort_keys = [("count", "descending"), ("bucket", "ascending")]
    common_shingles = pd.Index(
        counts.where(is_common).toArrow().sort_by(sort_keys)["bucket"].to_numpy()
    )
    ordered = sets.mapInArrow(
        lambda rows: _order_common_shingles_first(rows, common_shingles),
        _ORDERED_SET_SCHEMA,
    )
    exploded = stored(ordered, scratch).select(
        *("node", "root", "n_common"),
        F.size("shingles").cast("long").alias("n_shingles"),
        F.posexplode("shingles").alias("place", "bucket"),
    )
    position = F.col("place").cast("long")
    n_common = F.col("n_common")
    rare_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    rare_shingles = exploded.where(position >= n_common).join(
        counts.where(~is_common), "bucket"
    )
    output_cols = ["node", "root", "n_shingles", "bucket"]
    ranked_common = exploded.where(position < n_common).select(
        *output_cols, (position + 1).alias("reach")
    )
    return ranked_common.union(rare_shingles.select(*output_cols, n_common + rare_rank))


def _bucket_by_rarest_shingles(
    sets: DataFrame, settings: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Bucket sets by the shared shingles among their rarest (prefix filtering).

    The smaller set of a similar pair must share a larger fraction of its shingles, so it needs only
    a shorter prefix, flagged as ``listed``. A pair only needs to be compared in buckets where at
    least one of the two is listed.
    """
    percent = settings.percent
    size = F.col("n_shingles")
    prefixes = stored(
        rank_shingles(sets, scratch)
        .where(100 * F.col("reach") >= percent * size)
        .withColumn("listed", (100 + percent) * F.col("reach") >= 2 * percent * size),
        scratch,
    )
    # Deduplicate buckets with identical members to avoid redundant comparisons.
    buckets = (
        prefixes.groupBy("bucket")
        .agg(
            F.min(F.when(F.col("listed"), size)).alias("smallest"),
            F.bit_xor(F.xxhash64("node", "listed")).alias("membership"),
            F.max("reach").alias("rarity"),
        )
        .where(F.col("smallest").isNotNull())
        .groupBy("membership", "smallest")
        .agg(F.max_by("bucket", "rarity").alias("bucket"))
    )
    can_meet_threshold = (100 + percent) * F.col("reach") >= percent * (
        size + F.col("smallest")
    )
    return prefixes.join(stored(buckets, scratch), "bucket").where(can_meet_threshold)


def star_edges(centres: DataFrame, members: DataFrame) -> DataFrame:
    """Join each ``centre`` to each ``member`` of its bucket where at least one is ``listed``."""
    matching_flags = F.when(F.col("listed"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    centres = centres.withColumn("listed", F.explode(matching_flags))
    return centres.alias("centre").join(members.alias("member"), ["bucket", "listed"])


def _verify_edges(
    centres: DataFrame, members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the root pairs of cross-component star edges that meet the exact Jaccard threshold."""
    bitmaps = sets.select("node", "parity")
    sets = sets.select("node", "shingles")
    sizes = F.col("centre.n_shingles"), F.col("member.n_shingles")
    endpoints = F.col("centre.node"), F.col("member.node")
    roots = F.col("centre.root"), F.col("member.root")
    hamming_distance = sum(
        F.bit_count(F.col("centre.parity")[i].bitwiseXOR(F.col("member.parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    edges = (
        star_edges(centres.join(bitmaps, "node"), members.join(bitmaps, "node"))
        .where(F.col("centre.root") != F.col("member.root"))
        .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .where((100 + percent) * hamming_distance <= (100 - percent) * sum(sizes))
        .select(
            F.least(*endpoints),
            F.greatest(*endpoints),
            F.least(*roots),
            F.greatest(*roots),
        )
        .toDF("a", "b", "lesser_root", "greater_root")
        .distinct()
    )
    intersection_size = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    return (
        edges.join(sets.toDF("b", "of_b"), "b")
        .join(sets.toDF("a", "of_a"), "a")
        .where((100 + percent) * intersection_size >= percent * total_size)
        .select("lesser_root", "greater_root")
    )


def _multi_component_bucket_members(
    members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of buckets that span multiple components, with their bucket statistics."""
    members = stored(members.select(*_MEMBER_COLUMNS), scratch)
    return stored(
        members.join(_find_multi_component_buckets(members, scratch), "bucket"), scratch
    )


def _find_multi_component_buckets(
    members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the buckets that span multiple components.

    ``largest`` is the root of a bucket's largest component; ``n_outside`` counts members not in it.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            (F.sum("count") - F.max("count")).alias("n_outside"),
            F.max(F.struct("count", "root"))["root"].alias("largest"),
        )
        .where(F.col("n_outside") > 0)
    )
    return stored(unresolved_buckets, scratch)
