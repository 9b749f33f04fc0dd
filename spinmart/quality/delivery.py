"""Checks for duplicate, late-arriving and missing events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import clock_is_set, all_not_null
from spinmart.operators.sequences import missing_runs
from spinmart.operators.skew import lookup
from spinmart.tables import BIGINT, EVENT_COLUMNS, STAGING_EVENTS, Table, required

DISTINCT_EVENTS = Table(
    "staging_events_distinct", (*STAGING_EVENTS.columns, required("copies", BIGINT))
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on all columns, since they have no ID, and count the copies of each."""
    return events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))


def summarize_late_arrivals(
    new_events: DataFrame, staged_events: DataFrame
) -> DataFrame:
    """Return the event count, already staged count and batch share by batch and days late."""
    event_struct = F.struct(*EVENT_COLUMNS).alias("event")
    row_hash = F.xxhash64(*EVENT_COLUMNS).alias("fingerprint")
    # Prefilter the large staged side cheaply by hash, then compare full rows to confirm matches.
    candidates = lookup(
        staged_events.select(event_struct, row_hash),
        new_events.select(row_hash).distinct(),
        ["fingerprint"],
        "left_semi",
    )
    staged = candidates.select("event", F.lit(True).alias("staged")).distinct()

    days_late = F.datediff("batch_date", clock.event_date("event.ts")).alias(
        "days_late"
    )
    counts = (
        new_events.groupBy("batch_date", event_struct)
        .count()
        .join(staged, "event", "left")
        .groupBy("batch_date", days_late)
        .agg(
            F.sum("count").alias("event_count"),
            F.sum(F.when(F.col("staged"), F.col("count")).otherwise(0)).alias(
                "already_staged"
            ),
        )
    )
    batch_size = F.sum("event_count").over(Window.partitionBy("batch_date"))
    return counts.withColumn("batch_share", F.col("event_count") / batch_size)


def check_daily_volume(
    events: DataFrame, last_day: date | None = None, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare each day's event count with the median for the same weekday in previous weeks.

    A day that deviates from this baseline by more than `factor` is flagged as a drop or a spike,
    which may indicate a missing or duplicate delivery. Days with no events are included if they
    have a baseline. Events logged with an unset clock have no usable date and are excluded.

    Args:
        last_day: The last day that should have been delivered. If omitted, the report ends at
            the latest event date and cannot detect missing days after it.
    """
    daily_counts = (
        events.filter(clock_is_set())
        .groupBy(clock.event_date().alias("event_date"))
        .count()
    )
    end_date = (
        F.lit(last_day) if last_day else daily_counts.agg(F.max("event_date")).scalar()
    )
    weeks_later = F.col("weeks_later")
    count = F.col("event_count")
    baseline = F.col("usual_count")
    status = (
        F.when(baseline.isNull(), "no_history")
        .when(count * factor < baseline, "drop")
        .when(count > baseline * factor, "spike")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn("weeks_later", F.explode(F.lit(list(range(weeks + 1)))))
        .groupBy(F.date_add("event_date", 7 * weeks_later).alias("event_date"))
        .agg(
            F.sum(F.when(weeks_later == 0, F.col("count")).otherwise(0)).alias(
                "event_count"
            ),
            F.median(F.when(weeks_later > 0, F.col("count"))).alias("usual_count"),
        )
        .filter(F.col("event_date") <= end_date)
        .withColumn("verdict", status)
    )


def lost_items(events: DataFrame) -> DataFrame:
    """Find gaps in each session's item sequence, which indicate missing events."""
    session_events = events.filter(all_not_null("sessionid")).withColumnRenamed(
        "sessionid", "session_id"
    )
    return missing_runs(session_events, ["session_id"], "iteminsession").withColumn(
        "missing_items", F.col("last_missing") - F.col("first_missing") + 1
    )
