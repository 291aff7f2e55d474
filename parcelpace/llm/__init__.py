"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Operators take DataFrames and read only the columns they specify, usually ``doc_id`` and ``text``.
Rows are keyed by id and text hash, so duplicate rows share one result, while different texts with
the same id get separate results. Intermediate tables are written to the cluster's shared
checkpoint directory. Nothing else in the library depends on this package.
"""
