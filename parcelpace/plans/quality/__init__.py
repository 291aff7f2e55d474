"""Data quality checks on raw exports: a pre-load gate and audits of keys, references and nulls."""
