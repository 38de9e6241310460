"""Structured Streaming jobs that incrementally update stored tables.

Quotes arrive up to a year late and revisions can be arbitrarily late, so a watermark would drop data and a
state store would grow without bound. Instead, each job merges every micro-batch into partitioned Parquet
tables, rewriting only the affected partitions.
"""
