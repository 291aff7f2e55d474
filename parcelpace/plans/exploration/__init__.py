"""Exploratory analyses of raw order timelines, producing the tables used for charts."""
