"""Prepare a text corpus for training: filtering, deduplication, decontamination, packing and search.

The rest of the library does not depend on this subpackage. Its operators share a few conventions:

- Null text is treated as an empty string, and text is always read in full.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
