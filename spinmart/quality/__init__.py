"""Data quality checks and diagnostics that report problems without modifying the data."""
