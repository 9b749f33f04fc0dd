"""A star-schema warehouse for a music streaming app, built and queried with Spark."""

__version__ = "0.1.0"
