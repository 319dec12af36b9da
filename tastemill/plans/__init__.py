"""Shared query plan helpers: materialization, skew handling, ordering and per-group execution."""
