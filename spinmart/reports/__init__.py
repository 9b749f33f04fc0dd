"""Analytical reports on listening activity, the warehouse's primary use case."""
