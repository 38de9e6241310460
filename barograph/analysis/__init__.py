"""Analyses of the sources, panel and index. All accept DataFrames, so they also work on persisted results."""
