"""License statement detection by n-gram matching and diagonal voting.

Each word trigram in a document is hashed and joined to its occurrences in the templates. Each hit
votes for a diagonal (document position minus template position), so an exact copy concentrates its
votes on one diagonal and an edited copy on a few neighbouring ones. Merged diagonals with enough
votes are then verified against the actual words.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.llm.alignment import Pattern
from parcelpace.llm.frames import ROW_KEY, select_keyed_texts, stored
from parcelpace.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)

NGRAM_SIZE = 3
MAX_TEMPLATE_WORDS = 1_000_000

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "template": pa.int32(),
        "score": pa.float64(),
    }
)
_SCAN_SCHEMA = (
    "doc_id long, n_words long, "
    "spans array<struct<start:long,end:long,label:string,template:int,score:double>>"
)


class Template(NamedTuple):
    """A license statement and its label. Must match word for word unless ``min_score`` < 1."""

    label: str
    text: str
    min_score: float = 1.0


# Phrases that name a license, and the opening sentences of the licenses' standard notices.
CORE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)
TEMPLATES = (
    *CORE_PHRASES,
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License, v. 2.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        0.75,
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
        0.75,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.75,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.75,
    ),
    Template(
        "gpl",
        "free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        0.75,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.75,
    ),
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, max_shift: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` matching a template, per input row.

    Words are split on ASCII punctuation and whitespace, with A-Z lowercased. Each span has word
    positions ``start`` and ``end`` (exclusive), the ``label`` and index of its ``template``, and a
    ``score``: the fraction of the template's words matched in order. A fuzzy match may insert or
    delete up to ``max_shift`` words at a time. All overlapping spans are reported.

    A null or empty text has no words and no spans. Duplicate rows and null ids are scanned as
    usual. Other columns are ignored, texts are never truncated, and empty input returns no rows.
    """
    words = _tokenize(pa.array([template.text for template in templates], pa.string()))
    if len(words) > MAX_TEMPLATE_WORDS or (words.counts < NGRAM_SIZE).any():
        raise ValueError(
            f"templates need {NGRAM_SIZE} words each, {MAX_TEMPLATE_WORDS} at most"
        )
    texts = select_keyed_texts(documents)
    hits = (
        texts.mapInArrow(
            _document_ngrams, "doc_id long, version long, grams array<long>"
        )
        .select(*ROW_KEY, F.posexplode("grams").alias("position", "gram"))
        .join(
            F.broadcast(_template_ngrams(documents.sparkSession, templates, words)),
            "gram",
        )
    )
    candidates = stored(_merge_diagonals(hits, max_shift))
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("version") == F.col("hash")
    )
    return (
        texts.join(candidates.toDF("id", "hash", "candidates"), join_condition, "left")
        .select("doc_id", "text", "candidates")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, templates), _SCAN_SCHEMA
        )
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, fold=True)


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the word n-grams within each text, and the n-gram count per text."""
    counts = np.maximum(words.counts - NGRAM_SIZE + 1, 0)
    hashes = window_hashes(words.hashes(), NGRAM_SIZE)
    return hashes[concat_ranges(words.offsets[:-1], counts)].view(np.int64), counts


def _document_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngrams, counts = _hash_ngrams(_tokenize(chunk["text"]))
        yield chunk.select(ROW_KEY).append_column(
            "grams", list_array(ngrams, lengths_to_offsets(counts))
        )


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], words: Words
) -> DataFrame:
    ngrams, counts = _hash_ngrams(words)
    min_scores = np.array([template.min_score for template in templates])
    # A missing word removes at most one vote per n-gram that contains it.
    max_missing = np.floor((1 - min_scores) * words.counts).astype(np.int64)
    columns = {
        "gram": ngrams,
        "template": np.repeat(np.arange(len(templates)), counts),
        "place": concat_ranges(np.zeros_like(counts), counts),
        "exact": np.repeat(min_scores >= 1, counts),
        "min_votes": np.repeat(
            np.maximum(counts - NGRAM_SIZE * max_missing, 1), counts
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def _merge_diagonals(hits: DataFrame, max_shift: int) -> DataFrame:
    """Merge neighbouring diagonals into bands and collect those with enough votes per document."""
    group_keys = [*ROW_KEY, "template", "exact", "min_votes"]
    diagonals = hits.groupBy(
        *group_keys, (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(
        F.count("*").alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    extends_band = ~F.col("exact") & (gap <= max_shift)
    band = F.struct("template", "low", "high", "first", "last")
    return (
        diagonals.withColumn("opens", F.when(extends_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(F.col("votes") >= F.col("min_votes"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(band).alias("candidates"))
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], templates: Sequence[Template]
) -> Iterator[pa.RecordBatch]:
    template_words = _tokenize(
        pa.array([template.text for template in templates], pa.string())
    )
    patterns = [
        Pattern(template_words.between(*bounds))
        for bounds in zip(template_words.offsets, template_words.offsets[1:])
    ]
    for chunk in iter_chunks(batches):
        words = _tokenize(chunk["text"])
        spans = []
        for row, candidates in enumerate(chunk["candidates"].to_pylist()):
            doc_start, doc_end = words.offsets[row : row + 2]
            matches = []
            for band in candidates or ():
                template, pattern = (
                    templates[band["template"]],
                    patterns[band["template"]],
                )
                candidate_end = min(doc_start + band["high"] + pattern.length, doc_end)
                candidate_words = words.between(
                    doc_start + max(band["low"], 0), candidate_end
                )
                score = pattern.common_length(candidate_words) / pattern.length
                if score >= template.min_score:
                    end = band["last"] + NGRAM_SIZE
                    matches.append(
                        (band["first"], end, template.label, band["template"], score)
                    )
            spans.append(sorted(matches))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            }
        )
