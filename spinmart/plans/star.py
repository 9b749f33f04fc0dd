"""The five transformations from staged events and songs to the star schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.errors import LoadRejectedError
from spinmart.functions import clock
from spinmart.functions.events import (
    batch_date,
    has_valid_timestamp,
    is_incomplete_play,
    is_play,
    all_not_null,
    source_file,
)
from spinmart.operators import skew
from spinmart.operators.frames import prepend_literal_columns
from spinmart.operators.ranking import first_per_key, nulls_last
from spinmart.operators.shorthand import DictionaryEncoder
from spinmart.operators.skew import Sample, is_broadcastable, skew_join
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Transaction
from spinmart.tables import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAY,
    QUARANTINED_EVENTS,
    REPEATED_PLAY_TEXTS,
    Table,
)


def user_versions(events: DataFrame) -> DataFrame:
    """Extract the user attributes from every event of a signed-in user, regardless of page."""
    return events.filter(all_not_null("userid")).select(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
        F.col("ts").alias("as_of_ts"),
    )


def latest_users(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user.

    A null timestamp counts as the latest. Ties are broken by attribute values.
    """
    tiebreakers = nulls_last("level", "first_name", "last_name", "gender")
    return first_per_key(
        versions, ["user_id"], [F.desc_nulls_first("as_of_ts"), *tiebreakers]
    )


def users(events: DataFrame) -> DataFrame:
    """Build the user dimension from each user's latest event."""
    return latest_users(user_versions(events))


def songs(staged_songs: DataFrame) -> DataFrame:
    """Build the song dimension, keeping duplicate IDs so the primary key check can report them."""
    return staged_songs.filter(all_not_null("song_id")).select(DIM_SONG.names)


ARTIST_VALUES = ("name", "location", "latitude", "longitude")


def artist_versions(staged_songs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Extract the artist attributes from every song row that has an artist ID."""
    attributes = (F.col(f"artist_{name}").alias(name) for name in ARTIST_VALUES)
    return staged_songs.filter(all_not_null("artist_id")).select(
        "artist_id", *attributes, *extra_columns
    )


def artists(staged_songs: DataFrame) -> DataFrame:
    """Deduplicate artists, keeping the first row in sort order so reloads are deterministic."""
    return first_per_key(
        artist_versions(staged_songs), ["artist_id"], nulls_last(*ARTIST_VALUES)
    )


def with_calendar_fields(rows: DataFrame) -> DataFrame:
    return rows.withColumns(clock.calendar_fields(F.col("start_time")))


def times(events: DataFrame) -> DataFrame:
    """Build the time dimension with one row per distinct event second, regardless of page.

    Calendar fields are added after deduplication, so only the timestamps are shuffled.
    """
    return with_calendar_fields(
        events.select(clock.event_time().alias("start_time")).distinct()
    )


def match_titles(
    rows: DataFrame, catalogue: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Left join the rows to the catalogue on `song` = `title`. Duplicate titles fan out."""
    renamed_catalogue = catalogue.withColumnRenamed("title", "song")
    return skew_join(rows, renamed_catalogue, ["song"], "left", skewed_like=sample)


def _select_plays(events: DataFrame) -> DataFrame:
    return events.filter(is_play()).select(
        clock.event_time().alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        "song",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
        batch_date(events),
        source_file(events),
    )


def songplays(
    events: DataFrame,
    staged_songs: DataFrame,
    sample: Sample | None = None,
    shorthand: DictionaryEncoder | None = None,
) -> DataFrame:
    """Build fact rows, without the surrogate key, by left joining plays to songs.

    Title is the only join key, so a play yields one row per song row with that title, or a single
    row if unmatched. `level` is the value at the time of the play. If `shorthand` is given, rows
    are dictionary-encoded before the join and returned encoded.
    """
    catalogue = staged_songs.select("title", "song_id", "artist_id")
    unmatched_title = F.when(F.isnull("song_id"), F.col("song")).alias(
        "unmatched_title"
    )
    plays = (
        shorthand.shorten(_select_plays(events)) if shorthand else _select_plays(events)
    )
    joined = match_titles(plays, catalogue, sample)
    return joined.select(
        *FACT_SONGPLAY.names[1:], unmatched_title, "batch_date", "file_path"
    )


def validate_and_sample(events: DataFrame) -> DataFrame:
    """Materialize, in one pass, the events invalid for any table and a random sample of plays."""
    flagged = events.withColumn(
        "drawn", F.when(is_play(), F.rand(1) < skew.SAMPLED_SHARE)
    )
    is_sampled_or_invalid = (
        F.col("drawn") | INSERT_TIMES.is_unfit() | INSERT_SONGPLAYS.is_unfit()
    )
    return materialize(flagged.filter(is_sampled_or_invalid), "screened-events")


@dataclass(frozen=True)
class StarInsert:
    """The load step for one star schema table.

    Attributes:
        build: Builds the table's rows from events and songs.
        is_unfit: Returns a predicate matching invalid events, which would put a null into a
            required column.
    """

    table: Table
    build: Callable[[DataFrame, DataFrame], DataFrame]
    is_unfit: Callable[[], Column] | None = None

    def unfit_events(self, events: DataFrame) -> DataFrame:
        return events.filter(self.is_unfit() if self.is_unfit else F.lit(False))

    def fit_rows(self, events: DataFrame, songs: DataFrame) -> DataFrame:
        """Build the table's rows, excluding invalid events."""
        return self.build(
            events.filter(~self.is_unfit()) if self.is_unfit else events, songs
        )

    def write(
        self,
        transaction: Transaction,
        events: DataFrame,
        songs: DataFrame,
        *,
        strict: bool = False,
        screened: DataFrame | None = None,
    ) -> None:
        """Append the table's rows and quarantine invalid events.

        Args:
            screened: The result of `validate_and_sample(events)`, used to avoid rescanning
                `events` for invalid rows.

        Raises:
            LoadRejectedError: In strict mode, if any event is invalid.
        """
        if self.is_unfit:
            candidates = events if screened is None else screened
            self._set_aside(transaction, self.unfit_events(candidates), strict)
        transaction.append(self.table, self.fit_rows(events, songs))

    def _set_aside(
        self, transaction: Transaction, invalid_events: DataFrame, strict: bool
    ) -> None:
        if not strict:
            transaction.append(
                QUARANTINED_EVENTS,
                prepend_literal_columns(invalid_events, target_table=self.table.name),
            )
        elif not invalid_events.isEmpty():
            raise LoadRejectedError(
                f"{self.table.name}: events lack values for required columns"
            )


class FactInsert(StarInsert):
    """The load step for the fact table, which scans the events twice and joins on title once.

    The first pass materializes the invalid plays and a sample of all plays. The sample determines
    the hot join keys, the range boundaries for the sort, and the frequent strings to
    dictionary-encode during both. This pass is skipped if the events are small enough to broadcast
    or if `screened` already provides its result.
    """

    def write(
        self,
        transaction: Transaction,
        events: DataFrame,
        songs: DataFrame,
        *,
        strict: bool = False,
        screened: DataFrame | None = None,
    ) -> None:
        if is_broadcastable(events):
            super().write(transaction, events, songs, strict=strict, screened=screened)
            return
        sampled_or_invalid = (
            validate_and_sample(events.filter(is_play()))
            if screened is None
            else screened
        )
        self._set_aside(transaction, self.unfit_events(sampled_or_invalid), strict)
        sample = Sample(_select_plays(sampled_or_invalid.filter(~self.is_unfit())))
        encoder = DictionaryEncoder(sample.rows, REPEATED_PLAY_TEXTS)
        fact_rows = songplays(events.filter(~self.is_unfit()), songs, sample, encoder)
        transaction.append(self.table, fact_rows, sample, shorthand=encoder)


INSERT_USERS = StarInsert(DIM_USER, lambda events, _: users(events))
INSERT_SONGS = StarInsert(DIM_SONG, lambda _, staged_songs: songs(staged_songs))
INSERT_ARTISTS = StarInsert(DIM_ARTIST, lambda _, staged_songs: artists(staged_songs))
INSERT_TIMES = StarInsert(
    DIM_TIME, lambda events, _: times(events), lambda: ~has_valid_timestamp()
)
INSERT_SONGPLAYS = FactInsert(FACT_SONGPLAY, songplays, is_incomplete_play)

# Load the fact table last so readers never see a fact row before the dimension rows it references.
INSERTS = (INSERT_USERS, INSERT_SONGS, INSERT_ARTISTS, INSERT_TIMES, INSERT_SONGPLAYS)
