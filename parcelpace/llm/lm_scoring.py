"""Document scoring with a causal self-attention language model and a word unigram baseline.

The model (see ``language_model``) reads subword ids in overlapping windows. Each window scores only
the tokens that earlier windows did not cover.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.frames import stored
from parcelpace.llm.language_model import (
    TOKEN_ID_DTYPE,
    ModelSettings,
    score_texts,
    sum_counts_by_key,
    train_model,
)
from parcelpace.llm.subwords import (
    ENCODING_CHUNK_BYTES,
    read_tokenizer,
    vocabulary_size,
    worker_encoder,
)
from parcelpace.llm.words import (
    Words,
    binary_array,
    iter_chunks,
    list_array,
    lengths_to_offsets,
)
from parcelpace.storage.scratch import ScratchSpace

_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
    "rare_words array<long>, ids binary"
)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    settings: ModelSettings = ModelSettings(),
    tokenizer: str | None = None,
    max_broadcast_words: int = 1 << 22,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Returns ``doc_id``, ``held_out``, ``score`` (the model's log10 probability of the text),
    ``n_subwords``, and the baseline columns ``n_tokens``, ``n_known``, ``train_tokens`` and
    ``base_score``. The baseline uses add-one smoothing over words (A-Z lowercased) plus one end
    token. Counts for at most ``max_broadcast_words`` frequent words are broadcast and the rest are
    joined. Words are identified by 64-bit hashes.

    A null or empty text consists of just the end token. A null ``held_out`` marks a training row.
    Duplicate rows and rows with null ids are each counted and scored. Other columns are ignored,
    texts are never truncated, and empty input returns no rows.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_spec = read_tokenizer(tokenizer)
    end_id = vocabulary_size(tokenizer_spec)
    if end_id > np.iinfo(TOKEN_ID_DTYPE).max:
        raise ValueError("the tokenizer's ids must fit in 16 bits")
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text",
    )
    train_texts = texts.where(~F.col("held_out"))
    with ScratchSpace(documents.sparkSession) as scratch:
        counts = stored(
            sum_counts_by_key(train_texts.select("text"), _count_words), scratch
        )
        n_end_tokens = train_texts.count()
        n_words, n_distinct = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        is_frequent = F.col("n") > n_words // max_broadcast_words
        broadcast = sc.broadcast((tokenizer_spec, counts.where(is_frequent).toArrow()))
        encoded = texts.mapInArrow(
            lambda batches: _encode_batches(batches, *broadcast.value, end_id),
            _ENCODED_SCHEMA,
        )
        encoded = stored(
            encoded.withColumn("row", F.monotonically_increasing_id()), scratch
        )
        rare_word_stats = (
            encoded.select("row", F.explode("rare_words").alias("key"))
            .join(counts.where(~is_frequent), "key")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
            )
        )
        train_data = encoded.where(~F.col("held_out")).select("doc_id", "ids")
        scores = score_texts(
            encoded, *train_model(train_data, end_id, settings, scratch), scratch
        )
        n_train_tokens = n_words + n_end_tokens
        denominator = n_train_tokens + n_distinct + bool(n_end_tokens) + 1
        log_numerator = (
            F.col("log_counts")
            + F.coalesce("log_rare", F.lit(0.0))
            + math.log10(n_end_tokens + 1)
        )
        n_known = (
            F.col("n_known") + F.coalesce("n_rare", F.lit(0)) + min(n_end_tokens, 1)
        )
        return stored(
            encoded.join(scores, "row")
            .join(rare_word_stats, "row", "left")
            .select(
                *("doc_id", "held_out", "n_tokens"),
                n_known.alias("n_known"),
                F.lit(n_train_tokens).cast("long").alias("train_tokens"),
                (log_numerator - F.col("n_tokens") * math.log10(denominator)).alias(
                    "base_score"
                ),
                *("score", "n_subwords"),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            Words(chunk["text"], fold=True).hashes() for chunk in iter_chunks([batch])
        ]
        if hashes:
            keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts})


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer_spec: str,
    frequent_words: pa.Table,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    frequent_index = pd.Index(frequent_words["key"].to_numpy())
    log_counts = np.append(np.log10(frequent_words["n"].to_numpy() + 1), 0.0)
    for chunk in iter_chunks(batches, size=ENCODING_CHUNK_BYTES):
        token_ids, offsets = worker_encoder(tokenizer_spec).encode(
            chunk["text"], end_id
        )
        words = Words(chunk["text"], fold=True)
        hashes = words.hashes().view(np.int64)
        positions = frequent_index.get_indexer(hashes)
        rare_offsets = lengths_to_offsets(positions < 0)[words.offsets]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": words.counts + 1,
                "n_known": words.counts - np.diff(rare_offsets),
                "log_counts": np.bincount(
                    words.rows(), log_counts[positions], len(chunk)
                )
                * 1.0,
                "rare_words": list_array(hashes[positions < 0], rare_offsets),
                "ids": binary_array(token_ids.astype(TOKEN_ID_DTYPE), offsets),
            }
        )
