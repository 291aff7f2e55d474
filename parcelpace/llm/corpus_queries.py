"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.llm.byte_bpe import Vocabulary, round_trip
from parcelpace.llm.decontamination import find_contamination
from parcelpace.llm.html_extraction import extract_main_text
from parcelpace.llm.lexical_search import rank_documents
from parcelpace.llm.license_scan import CORE_PHRASES, scan_licenses
from parcelpace.llm.line_dedup import remove_repeated_lines
from parcelpace.llm.lm_scoring import score_documents
from parcelpace.llm.near_dedup import MinHash, find_near_duplicates
from parcelpace.llm.packing import pack_documents
from parcelpace.llm.quality_rules import evaluate_documents
from parcelpace.llm.secret_scan import CORE_RULES, scan_secrets
from parcelpace.llm.substring_dedup import remove_repeated_passages

# DuckDB equivalent of ``lexical_search``.
BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL
), totals AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, n_documents
), scores AS (
    SELECT id AS item_id, doc_id, sum(weight * (1000000000 * tf
        // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms))))::BIGINT AS score
    FROM terms JOIN weights USING (term) JOIN postings USING (term)
    JOIN lengths USING (doc_id), totals
    WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return counts and a cleaned-text digest."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log probability, holding out a seventh of the corpus from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, folder, "documents"), held_out)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    results = find_contamination(documents, benchmark)
    return results.select("doc_id", "contaminated", "item_ids", "overlap")


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity of three-word shingles."""
    clustered = find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(3, 85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of the three core phrases and all license labels for each document."""
    core_spans = F.filter("spans", lambda span: span["template"] < len(CORE_PHRASES))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(core_spans).cast("long").alias("n_base"),
        F.array_min(core_spans["start"]).alias("first_word"),
        F.array_max(core_spans["start"]).alias("last_word"),
        format_labels(core_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each chunk's id checksum and position."""
    return pack_documents(read_table(spark, folder, "documents"), capacity=2048).drop(
        "ids"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return evaluate_documents(
        read_table(spark, folder, "documents"), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_blocked",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's core-rule match counts and digest, and the spans of all secrets."""
    core_kinds = [rule.kind for rule in CORE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that are at least 80% similar to an earlier line."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"), percent=80)
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", n_removed, "removed_lines", "text")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    return round_trip(read_table(spark, folder, "documents"), Vocabulary.read()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return rank_documents(documents, benchmark, k=10)
