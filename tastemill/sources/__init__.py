"""Readers and writers for Parquet tables, raw text files and text reports."""
