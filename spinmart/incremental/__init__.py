"""Incremental merges of daily batches into a loaded warehouse.

Every job processes any number of batches in one pass. Rows may be late or duplicated, and replaying
a batch is idempotent. Dimensions, summaries and backfills do not depend on batch boundaries. New
plays do, because they are matched against the songs staged at ingestion time.
"""
