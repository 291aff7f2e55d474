"""Convert raw documents to packed training sequences in five stages, each writing a table.

Each stage reads the previous stage's output, and all but the last preserve their input columns,
regardless of name. Duplicate rows get the same result as their first occurrence, except that the
near-duplicate stage keeps only one of them. Every stage processes the full text regardless of
length, and only packing splits it. All stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.llm.corpus_queries import read_table
from parcelpace.llm.decontamination import find_contamination
from parcelpace.llm.frames import stored
from parcelpace.llm.line_dedup import remove_repeated_lines
from parcelpace.llm.near_dedup import MinHash, find_near_duplicates
from parcelpace.llm.packing import assemble_sequences, pack_documents
from parcelpace.llm.quality_rules import QualityRules, evaluate_documents
from parcelpace.session import tune_shuffle_partitions, start_session
from parcelpace.storage.paths import SharedPath
from parcelpace.storage.scratch import ScratchSpace

_CORE_COLUMNS = ("doc_id", "text", "source", "n_chars")
_MIN_WORDS_PATTERN = rf"\A(\s*+\S++){{{QualityRules.min_words}}}"


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias the non-core columns so that operators cannot overwrite them."""
    return docs.toDF(*_aliased_column_names(docs))


def _aliased_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _CORE_COLUMNS else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_aliased_column_names(docs)).toDF(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a blocked source or fail a rule, including null and empty texts."""
    return _restore_column_names(
        evaluate_documents(_alias_extra_columns(docs), host="source").filter("kept"),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, and drop documents left with too few words.

    ``n_chars`` is recomputed for modified texts. Rows with a null text or id are unchanged.
    """
    cleaned_df = remove_repeated_lines(_alias_extra_columns(docs), percent=80)
    is_modified = F.size("removed_lines") > 0
    cleaned_df = cleaned_df.filter(
        ~is_modified | F.col("text").rlike(_MIN_WORDS_PATTERN)
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return _restore_column_names(cleaned_df, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Null texts, empty texts and null ids are not clustered, but exact duplicates are still dropped.
    """
    clustered_df = find_near_duplicates(
        _alias_extra_columns(docs), MinHash(shingle_words=5, percent=80)
    )
    retained_df = clustered_df.filter("kept").withColumn("version", F.xxhash64("text"))
    return _restore_column_names(
        retained_df.dropDuplicates(["doc_id", "version"]), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``; keep null and empty texts."""
    flagged_df = find_contamination(
        _alias_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with token ids and position in a sequence of up to 2,048 tokens.

    A null or empty text produces a chunk containing only the end token.
    """
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, retaining each stage's table until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = ScratchSpace(spark)
            docs = stored(stage(spark, docs, sf_dir), scratch)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed sequences to a new folder."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token sequences")
    args = parser.parse_args()
    spark = start_session("parcelpace corpus")
    tune_shuffle_partitions(
        spark, (SharedPath(spark, args.corpus) / "documents.parquet").size()
    )
    assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
