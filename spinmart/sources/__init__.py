"""Data sources and storage."""
