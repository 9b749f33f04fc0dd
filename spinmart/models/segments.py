"""Segment listeners by their hourly listening patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import has_valid_timestamp, is_play
from spinmart.operators.clustering import assign_clusters


def segment_listeners(events: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each listener's share of plays per hour of the day and their k-means segment."""
    shares = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    hourly_profiles = (
        events.filter(is_play("userid") & has_valid_timestamp())
        .groupBy(
            F.col("userid").alias("user_id"), F.hour(clock.event_time()).alias("hour")
        )
        .count()
        .groupBy("user_id")
        .agg(F.expr(f"array({shares}) AS hour_shares"))
    )
    return assign_clusters(hourly_profiles, "hour_shares", num_segments, "segment")
