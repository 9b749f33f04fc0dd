"""Shared predicates that define which staged events count as song plays."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    DAY_SECONDS,
    UNSET_CLOCK_THRESHOLD_MS,
    fits_timestamp,
)

# The page that the app logs when a song starts.
PLAY_PAGE = "NextSong"

# Event columns that populate required columns of the fact table.
_FACT_REQUIRED_COLUMNS = ("ts", "userid", "useragent")


def all_not_null(*columns: str) -> Column:
    """Match rows where all `columns` are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def has_valid_timestamp() -> Column:
    """Match rows where `ts` is non-null and within the timestamp range."""
    return all_not_null("ts") & fits_timestamp()


def clock_is_set() -> Column:
    """Match rows where `ts` is valid and not from a device whose clock was reset to 1970."""
    return has_valid_timestamp() & (F.col("ts") > UNSET_CLOCK_THRESHOLD_MS)


def is_play(*required_columns: str) -> Column:
    """Match song plays where all `required_columns` are non-null."""
    return (F.col("page") == PLAY_PAGE) & all_not_null(*required_columns)


def is_complete_play() -> Column:
    """Match plays that have a valid timestamp and all values required by the fact table."""
    return is_play(*_FACT_REQUIRED_COLUMNS) & has_valid_timestamp()


def is_incomplete_play() -> Column:
    """Match plays that lack a valid timestamp or a value required by the fact table."""
    return is_play() & ~(all_not_null(*_FACT_REQUIRED_COLUMNS) & has_valid_timestamp())


def is_paid() -> Column:
    return F.col("level") == "paid"


def valid_duration_seconds(column: str) -> Column:
    """Return the track length if positive and at most a day, else null (a player placeholder)."""
    seconds = F.col(column)
    return F.when((seconds > 0) & (seconds <= DAY_SECONDS), seconds)


def batch_date(rows: DataFrame) -> Column:
    """Return each row's arrival date, or null for full-load rows, which have no batch."""
    day = (
        F.col("batch_date")
        if "batch_date" in rows.columns
        else F.lit(None).cast("date")
    )
    return day.alias("batch_date")


def source_file(rows: DataFrame) -> Column:
    """Return each row's source log file, or null for rows from typed input."""
    path = (
        F.col("file_path")
        if "file_path" in rows.columns
        else F.lit(None).cast("string")
    )
    return path.alias("file_path")
