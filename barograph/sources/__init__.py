"""Readers for raw tables, CSV files and landed downloads."""
