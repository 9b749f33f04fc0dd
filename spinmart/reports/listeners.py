"""Listener reports: profiles, active users, retention and the free-to-paid conversion funnel.

Events are aggregated to one row per user and day, week or artist before any window function runs,
so a shared account with a large share of all plays does not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import (
    has_valid_timestamp,
    is_paid,
    is_play,
    valid_duration_seconds,
    all_not_null,
)
from spinmart.operators.ranking import first_per_key
from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def profiles(events: DataFrame) -> DataFrame:
    """Return each user's play totals, distinct titles, active days and most played artist."""
    plays = events.filter(is_play("userid"))
    totals = plays.groupBy("userid").agg(
        F.count("*").alias("plays"),
        F.count_distinct("song").alias("titles"),
        F.count_distinct(clock.epoch_day()).alias("play_days"),
        (F.sum(valid_duration_seconds("length")) / clock.HOUR_SECONDS).alias(
            "song_hours"
        ),
    )
    per_artist = (
        plays.filter(all_not_null("artist"))
        .groupBy("userid", F.col("artist").alias("top_artist"))
        .agg(F.count("*").alias("top_artist_plays"))
    )
    top_artists = first_per_key(
        per_artist, ["userid"], [F.desc("top_artist_plays"), "top_artist"]
    )
    all_users = events.filter(all_not_null("userid")).select("userid").distinct()
    return (
        all_users.join(totals, "userid", "left")
        .join(top_artists, "userid", "left")
        .fillna(0)
        .withColumnRenamed("userid", "user_id")
    )


def rolling_active(events: DataFrame) -> DataFrame:
    """Return exact trailing 1-, 7- and 28-day listener counts for each day with plays.

    Each active day is forward-filled until the user's next one, for at most 28 days. Each user then
    counts once per day, so the rolling metrics are sums rather than distinct counts over a range.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    day = F.col("play_date")
    by_user = Window.partitionBy("userid").orderBy(day)
    days_to_fill = F.least(
        F.datediff(F.lead(day).over(by_user), day), F.lit(max_window_days)
    )
    filled_activity = (
        events.filter(is_play("userid") & has_valid_timestamp())
        .select("userid", clock.event_date().alias("play_date"))
        .distinct()
        .select(
            day,
            days_to_fill.alias("days"),
            F.lag(day).over(by_user).isNull().alias("first"),
        )
        .groupBy(day, "days", "first")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    )
    age = F.col("age")
    conditions = {"new_listeners": F.col("first") & (age == 0)}
    conditions |= {
        f"listeners_{window_days}d": age < window_days
        for window_days in ACTIVE_WINDOW_DAYS
    }
    sums = (
        F.sum(F.when(cond, F.col("count"))).alias(name)
        for name, cond in conditions.items()
    )
    daily_counts = filled_activity.groupBy(F.date_add(day, age).alias("play_date")).agg(
        *sums
    )
    return daily_counts.filter(all_not_null("listeners_1d")).fillna(0)


def retention(events: DataFrame) -> DataFrame:
    """Return the share of each weekly sign-up cohort with a play in each week since sign-up."""
    user_cohorts = (
        events.filter(all_not_null("userid", "registration"))
        .groupBy("userid")
        .agg(F.min("registration").alias("signed_up"))
        .select(
            "userid",
            clock.week_start(clock.event_date("signed_up")).alias("cohort_week"),
        )
    )
    active_weeks = (
        events.filter(is_play("userid") & has_valid_timestamp())
        .select("userid", clock.week_start(clock.event_date()).alias("week"))
        .distinct()
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        active_weeks.join(user_cohorts, "userid")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Return when each free listener first saw the offer, confirmed it and made a paid play.

    Each step must occur strictly after the previous one, in any session.
    """
    steps = {
        "free_play_ts": is_play() & (F.col("level") == "free"),
        "offer_ts": F.col("page") == "Upgrade",
        "confirm_ts": F.col("page") == "ConfirmUpgrade",
        "paid_play_ts": is_play() & is_paid(),
    }
    user_events = events.filter(all_not_null("userid", "ts")).withColumnRenamed(
        "userid", "user_id"
    )
    funnel = step_users = previous_step = None
    for step, condition in steps.items():
        matches = user_events.filter(condition).select("user_id", "ts")
        if previous_step:
            matches = lookup(matches, step_users, ["user_id"], "inner")
            matches = matches.filter(F.col("ts") > F.col(previous_step))
        step_users = materialize(
            matches.groupBy("user_id").agg(F.min("ts").alias(step)), "funnel"
        )
        funnel = (
            funnel.join(step_users, "user_id", "left") if previous_step else step_users
        )
        previous_step = step
    return funnel.withColumn(
        "steps_reached", F.array_size(F.array_compact(F.array(*steps)))
    )
