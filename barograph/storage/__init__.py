"""Storage layer: CSV outputs of resumable runs, and updatable Parquet tables."""
