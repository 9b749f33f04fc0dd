"""Sketches and other summaries whose size is bounded regardless of the number of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import (
    has_valid_timestamp,
    is_play,
    valid_duration_seconds,
)
from spinmart.tables import BIGINT, BINARY, DATE, TEXT, Table, required

# 2^14 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
# The rank error of a quantile is at most 1/2000 of the day's plays.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

ARTIST_WEEKS = Table(
    "artist_week_sketches",
    (
        required("artist", TEXT),
        required("week_start", DATE),
        required("plays", BIGINT),
        required("listener_sketch", BINARY),
    ),
)


def sketch_artist_weeks(events: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of listeners per artist and week."""
    return (
        events.filter(is_play("artist", "userid") & has_valid_timestamp())
        .groupBy("artist", clock.week_start(clock.event_date()).alias("week_start"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("userid", SKETCH_LG_CONFIG_K).alias("listener_sketch"),
        )
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate listeners per artist and week, plus a per-artist total with a null `week_start`.

    Sketches for the same week are merged, so later batches can simply be appended.
    """
    weekly_keys = ["artist", "week_start"]
    return sketches.groupingSets([weekly_keys, ["artist"]], *weekly_keys).agg(
        F.sum("plays").alias("plays"),
        F.hll_sketch_estimate(F.hll_union_agg("listener_sketch")).alias("listeners"),
    )


def length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of played track length per day."""
    quantiles = F.percentile_approx(
        "length", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(
            is_play()
            & has_valid_timestamp()
            & valid_duration_seconds("length").isNotNull()
        )
        .groupBy(clock.event_date().alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_titles(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the titles with at least `min_share` of all plays.

    Counts are exact: map-side partial aggregation makes a sketch unnecessary.
    """
    plays = events.filter(is_play("song"))
    counts = plays.groupBy("song").agg(F.count("*").alias("estimated_plays"))
    return counts.withColumn(
        "total_plays", counts.agg(F.sum("estimated_plays")).scalar()
    ).filter(F.col("estimated_plays") / F.col("total_plays") >= min_share)
