"""Warehouse lifecycle jobs: row deletion, reprocessing of rejects, comparison and compaction."""
