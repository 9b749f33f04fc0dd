"""Validation rules for values that have the correct type but are implausible."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.functions.clock import DAY_SECONDS, UNSET_CLOCK_THRESHOLD_MS
from spinmart.functions.events import PLAY_PAGE
from spinmart.operators.frames import union_by_name
from spinmart.quality.constraints import compute_metrics
from spinmart.tables import STAGING_EVENTS, STAGING_SONGS, Table

# Each rule is a SQL predicate that valid rows satisfy. A null result means the rule does not apply.
RULES: Mapping[Table, Mapping[str, str]] = {
    STAGING_EVENTS: {
        "clock_is_set": f"ts > {UNSET_CLOCK_THRESHOLD_MS}",
        "event_follows_registration": "ts >= registration",
        "level_is_known": "level IN ('free', 'paid')",
        "length_is_plausible": f"length > 0 AND length <= {DAY_SECONDS}",
        "song_is_on_play_page": f"if(song IS NULL, NULL, page <=> '{PLAY_PAGE}')",
        "play_names_a_song": f"if(page = '{PLAY_PAGE}', coalesce(song, '') <> '', NULL)",
        "user_matches_login": "(auth = 'Logged In') = (userid IS NOT NULL)",
    },
    STAGING_SONGS: {
        "duration_is_plausible": f"duration > 0 AND duration <= {DAY_SECONDS}",
        "latitude_is_in_range": "abs(artist_latitude) <= 90",
        "longitude_is_in_range": "abs(artist_longitude) <= 180",
        "position_is_whole": "(artist_latitude IS NULL) = (artist_longitude IS NULL)",
        "year_is_plausible": "nullif(year, 0) BETWEEN 1860 AND 2100",
    },
}


def count_rule_violations(
    tables: Mapping[Table, DataFrame], rules: Mapping[Table, Mapping[str, str]] = RULES
) -> DataFrame:
    """Count the checked and failing rows for each rule, scanning each table once."""

    def build_metric(rule_name: str, condition: str) -> Column:
        is_valid = F.expr(condition)
        return F.struct(
            F.lit(rule_name).alias("rule"),
            F.count(is_valid).alias("checked_rows"),
            F.count_if(~is_valid).alias("failing_rows"),
        )

    return union_by_name(
        compute_metrics(
            table, rows, [build_metric(*rule) for rule in rules[table].items()]
        )
        for table, rows in tables.items()
    )
