"""Structured Streaming jobs: restart-safe ingest, running shares, orphan watch and enrichment."""
