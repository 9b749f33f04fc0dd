"""Batch ETL: load JSON lines into staging tables, then staging tables into the star schema."""
