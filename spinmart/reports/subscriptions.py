"""Subscription reports: upgrades and downgrades, account sharing and royalty allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import clock_is_set, is_paid, is_play
from spinmart.operators.skew import lookup
from spinmart.reports.capacity import concurrency_deltas
from spinmart.sources.scratch import materialize
from spinmart.tables import EVENT_COLUMNS


def level_changes(history: DataFrame) -> DataFrame:
    """Count the level changes in a user level history, by day and direction.

    `mean_days_before` is the mean number of days users were observed on the previous level.
    """
    previous_periods = history.select(
        "user_id",
        (F.col("version") + 1).alias("version"),
        F.col("level").alias("from_level"),
        ((F.col("valid_to_ms") - F.col("valid_from_ms")) / clock.DAY_MS).alias("days"),
    )
    change_date = clock.event_date("valid_from_ms").alias("change_date")
    return (
        history.join(previous_periods, ["user_id", "version"])
        .groupBy(change_date, "from_level", F.col("level").alias("to_level"))
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("user_id").alias("users"),
            F.avg("days").alias("mean_days_before"),
        )
    )


def shared_accounts(events: DataFrame) -> DataFrame:
    """Find users who play in concurrent sessions, with their total overlap time.

    Each play is assumed to last its full track length. Switching devices causes occasional short
    overlaps, while account sharing causes many. Start and stop deltas are summed per second, so a
    window partition holds at most 3,601 rows for one user and hour.
    """

    def compute_concurrency(deltas: DataFrame, *keys: str) -> DataFrame:
        by_hour = Window.partitionBy(*keys, "hour").orderBy("second")
        net_deltas = deltas.groupBy(*keys, "hour", "second").agg(
            F.sum("change").alias("change")
        )
        duration = F.lead("second").over(by_hour) - F.col("second")
        return net_deltas.withColumns(
            {"open": F.sum("change").over(by_hour), "seconds": duration}
        )

    plays = events.filter(is_play("userid", "sessionid") & clock_is_set())
    play_concurrency = compute_concurrency(
        concurrency_deltas(plays, "userid", "sessionid"), "userid", "sessionid"
    )
    # Count each active session once, even if skipped songs make its plays appear to overlap.
    active = F.col("open")
    prev_active = F.col("open") - F.col("change")
    session_deltas = play_concurrency.withColumn(
        "change", (active > 0).cast("int") - (prev_active > 0).cast("int")
    )
    return (
        compute_concurrency(session_deltas.filter(F.col("change") != 0), "userid")
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            F.sum(F.when(active > 0, F.col("seconds"))).alias("listening_seconds"),
            F.sum(F.when(active > 1, F.col("seconds"))).alias("shared_seconds"),
            F.max(active).alias("most_sessions"),
        )
        .filter(F.col("most_sessions") > 1)
    )


def royalty_shares(events: DataFrame) -> DataFrame:
    """Return each artist's share of monthly paid listening under two common payout models.

    Pro rata weights every paid play equally, so a heavy user affects how all fees are allocated.
    User-centric weights every paying listener equally and splits their fee across their own plays.
    Redelivered plays are deduplicated. Plays with an unset clock have no month and are excluded.
    """
    month = F.trunc(clock.event_date(), "month").alias("month_start")
    paid_plays = events.filter(is_play("userid", "artist") & clock_is_set() & is_paid())
    paid_plays = paid_plays.select(EVENT_COLUMNS).distinct()
    play_counts = materialize(
        paid_plays.groupBy(month, "userid", "artist").count(), "paid-plays"
    )
    user_totals = play_counts.groupBy("month_start", "userid").agg(
        F.sum("count").alias("own_plays")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("own_plays").alias("all_plays"), F.count("*").alias("subscribers")
    )
    artist_totals = (
        lookup(play_counts, user_totals, ["month_start", "userid"], "inner")
        .groupBy("month_start", "artist")
        .agg(
            F.sum("count").alias("paid_plays"),
            F.sum(F.col("count") / F.col("own_plays")).alias("fees"),
        )
    )
    return lookup(
        artist_totals, materialize(monthly_totals, "months"), ["month_start"], "inner"
    ).select(
        "month_start",
        "artist",
        "paid_plays",
        (F.col("paid_plays") / F.col("all_plays")).alias("pro_rata_share"),
        (F.col("fees") / F.col("subscribers")).alias("user_centric_share"),
    )
