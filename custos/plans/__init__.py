"""Composite jobs: ingest, per-file loads, merges, lookups and exports."""
