"""Document-level quality rules and host-level blocking.

Quality metrics are computed row by row. Failures are then aggregated per host, and each host's
failure rate is shrunk towards a beta prior fitted to all hosts, so that a few bad pages do not get
a small site blocked. Only built-in Spark expressions run on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.frames import ROW_KEY, join_results, let, stored, word_array

REPEAT_WINDOW = 5

_REPEAT_LOOKUP_THRESHOLD = 64
_PRIOR_STRENGTH_RANGE = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document or blocking an entire host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.5
    max_capital_share: float = 0.6
    max_host_failure_rate: float = 0.5
    min_host_documents: int = 10


def evaluate_documents(
    documents: DataFrame,
    host: str | Column = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and flags to every input row, replacing columns of the same name.

    Metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in five-word windows that
    occur at least twice in the text). Results: ``base_failed`` (too short or too repetitive),
    ``rule_failed`` (``base_failed``, or too many symbols or capitals), ``host_failure_rate``,
    ``host_blocked`` and ``kept`` (neither failed nor blocked).

    Null or empty text has no words and fails. A null host has no rate and is never blocked. Rows
    with null ids are evaluated normally, duplicate rows all count towards their host, and a rate
    exactly at the threshold passes. Texts are not truncated. Empty input returns an empty result.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    metrics_df = stored(
        documents.select(
            "doc_id",
            F.xxhash64("text").alias("version"),
            host.alias("host"),
            _compute_text_metrics(F.coalesce("text", F.lit(""))).alias("measures"),
        ).select(*ROW_KEY, "host", "measures.*")
    )
    metrics_df = _with_failure_flags(metrics_df, rules)
    host_results_df = stored(evaluate_hosts(metrics_df, rules)).select(
        F.col("host").alias("host_name"), "host_failure_rate", "host_blocked"
    )
    evaluated_df = join_results(
        documents, metrics_df.drop("host").dropDuplicates(ROW_KEY)
    )
    evaluated_df = evaluated_df.drop("host_failure_rate", "host_blocked").alias(
        "document"
    )
    return (
        evaluated_df.join(
            host_results_df.alias("verdict"), host == F.col("verdict.host_name"), "left"
        )
        .select("document.*", "verdict.host_failure_rate", "verdict.host_blocked")
        .withColumn("host_blocked", F.coalesce("host_blocked", F.lit(False)))
        .withColumn("kept", ~F.col("rule_failed") & ~F.col("host_blocked"))
    )


def evaluate_hosts(
    evaluated_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return document and ``rule_failed`` counts, smoothed rate and blocked flag per ``host``."""
    host_counts_df = (
        evaluated_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if("rule_failed").alias("n_failed"),
        )
    )
    mean, strength = _fit_beta_prior(host_counts_df)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    has_min_docs = F.col("n_documents") >= rules.min_host_documents
    return host_counts_df.withColumns(
        {
            "host_failure_rate": rate,
            "host_blocked": has_min_docs & (rate > rules.max_host_failure_rate),
        }
    )


def _fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (in documents) by the method of moments."""
    size = F.col("n_documents").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, total, failures, size_squares, failure_squares = host_counts_df.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if not n_hosts:
        return 0.0, min_strength
    mean = failures / total
    scale = total - size_squares / total - (n_hosts - 1)
    if mean in (0.0, 1.0) or scale <= 0:
        return mean, min_strength
    # Between-host variance in excess of sampling noise gives the within-host correlation.
    overdispersion = (failure_squares - total * mean * mean) / (mean * (1 - mean)) - (
        n_hosts - 1
    )
    strength = scale / overdispersion - 1 if overdispersion > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)


def _with_failure_flags(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    symbols_failed = F.col("n_symbols") > rules.max_symbols_per_word * n_words
    capitals_failed = F.col("n_capitals") > rules.max_capital_share * F.col(
        "word_chars"
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "rule_failed": base_failed | symbols_failed | capitals_failed,
        }
    )


def _compute_text_metrics(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(word_array(text), build_metrics)


def _window_hashes(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def count_covered(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    n_duplicates = F.size(windows) - F.size(F.array_distinct(windows))
    # Both strategies return the same start positions; lookup is faster with few duplicates.
    return let(
        n_duplicates,
        lambda n: F.when(n == 0, 0)
        .when(
            n <= _REPEAT_LOOKUP_THRESHOLD,
            let(_repeat_starts_by_lookup(windows), count_covered),
        )
        .otherwise(let(_repeat_starts_by_sorting(windows), count_covered)),
    )


def _repeat_starts_by_lookup(windows: Column) -> Column:
    duplicate_hashes = let(
        F.sort_array(windows),
        lambda arr: F.filter(arr, lambda h, i: h == F.get(arr, i - 1)),
    )
    return let(
        duplicate_hashes,
        lambda hashes: F.array_compact(
            F.transform(windows, lambda h, i: F.when(F.array_contains(hashes, h), i))
        ),
    )


def _repeat_starts_by_sorting(windows: Column) -> Column:
    indexed_windows = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (window["hash"] == F.get(sorted_windows, i - 1)["hash"])
            | (window["hash"] == F.get(sorted_windows, i + 1)["hash"]),
        )

    return F.sort_array(let(F.sort_array(indexed_windows), find_duplicates)["start"])
