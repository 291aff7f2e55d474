"""Structured Streaming jobs that incrementally update tables from incoming change files.

An order can be corrected years after purchase, so no job uses a watermark or drops late data.
State is kept in Spark's state store or in tables alongside the output, and survives executor loss.
"""
