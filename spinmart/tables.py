"""Declared schemas, keys and physical layout of the staging and star schema tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN, BINARY = BooleanType(), BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True)
class Table:
    """The schema and physical layout of a stored table.

    Attributes:
        columns: The columns visible to readers.
        key: The declared primary key. It is checked and reported, not enforced.
        identity: A bigint column that is assigned a unique value on write if null or missing.
        sort_key: Every write is sorted by these columns, so filters on them skip most files.
        partition: A SQL expression that determines a row's partition folder. Jobs can read and
            overwrite individual partitions.
        tracking: Metadata columns needed by later merges; excluded from reads by default.
        hot_keys: Whether the sort key may be so skewed that one value must span several files.
        revised_by: The merge key for upserts, which replace rows without rewriting the others.
    """

    name: str
    columns: tuple[StructField, ...]
    key: str | None = None
    identity: str | None = None
    sort_key: tuple[str, ...] = ()
    partition: str | None = None
    tracking: tuple[StructField, ...] = ()
    hot_keys: bool = True
    revised_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.columns))

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required_names(self) -> list[str]:
        return [column.name for column in self.columns if not column.nullable]


def date_partition_expr(date_expr: str) -> str:
    """Return a date partition expression that clamps null and out-of-range dates to the bounds."""
    return f"least(greatest({date_expr}, DATE'1969-01-01'), DATE'2100-01-01')"


_SOURCE_FILE = optional("file_path", TEXT)
_SOURCE_LINE = (optional("line_id", BIGINT), _SOURCE_FILE)

# The fields of an activity log record, ordered by their position in the key mapping.
STAGING_EVENTS = Table(
    "staging_events",
    (
        optional("artist", TEXT),
        optional("auth", TEXT),
        optional("firstname", TEXT),
        optional("gender", TEXT),
        optional("iteminsession", INT),
        optional("lastname", TEXT),
        optional("length", DOUBLE),
        optional("level", TEXT),
        optional("location", TEXT),
        optional("method", TEXT),
        optional("page", TEXT),
        optional("registration", BIGINT),
        optional("sessionid", BIGINT),
        optional("song", TEXT),
        optional("status", INT),
        optional("ts", BIGINT),
        optional("useragent", TEXT),
        optional("userid", BIGINT),
    ),
    tracking=_SOURCE_LINE,
)

# The fields of a song metadata record; each is loaded from the JSON key of the same name.
STAGING_SONGS = Table(
    "staging_songs",
    (
        required("artist_id", TEXT),
        optional("artist_latitude", DOUBLE),
        optional("artist_location", TEXT),
        optional("artist_longitude", DOUBLE),
        required("artist_name", TEXT),
        optional("duration", DOUBLE),
        optional("num_songs", INT),
        required("song_id", TEXT),
        required("title", TEXT),
        optional("year", INT),
    ),
    tracking=_SOURCE_LINE,
)

DIM_USER = Table(
    "dim_user",
    (
        required("user_id", BIGINT),
        optional("first_name", TEXT),
        optional("last_name", TEXT),
        optional("gender", TEXT),
        optional("level", TEXT),
    ),
    key="user_id",
    sort_key=("user_id",),
    tracking=(optional("as_of_ts", BIGINT),),
    hot_keys=False,
    revised_by="user_id",
)

DIM_SONG = Table(
    "dim_song",
    (
        required("song_id", TEXT),
        required("title", TEXT),
        required("artist_id", TEXT),
        optional("year", INT),
        optional("duration", DOUBLE),
    ),
    key="song_id",
    sort_key=("song_id",),
    tracking=(optional("last_batch", DATE),),
    revised_by="song_id",
)

DIM_ARTIST = Table(
    "dim_artist",
    (
        required("artist_id", TEXT),
        required("name", TEXT),
        optional("location", TEXT),
        optional("latitude", DOUBLE),
        optional("longitude", DOUBLE),
    ),
    key="artist_id",
    sort_key=("artist_id",),
    tracking=(optional("last_batch", DATE),),
    hot_keys=False,
    revised_by="artist_id",
)

DIM_TIME = Table(
    "dim_time",
    (
        required("start_time", TIMESTAMP),
        required("hour", INT),
        required("day", INT),
        required("week", INT),
        required("month", INT),
        required("year", INT),
        required("weekday", INT),
    ),
    key="start_time",
    sort_key=("start_time",),
    partition=date_partition_expr("trunc(start_time, 'month')"),
    tracking=(optional("first_batch", DATE),),
    hot_keys=False,
)

# Unmatched plays are stored with their title in a separate partition, so they can be backfilled
# from late-arriving song metadata without reading or rewriting the rest of the table.
UNMATCHED = "unmatched"

FACT_SONGPLAY = Table(
    "fact_songplay",
    (
        required("songplay_id", BIGINT),
        required("start_time", TIMESTAMP),
        required("user_id", BIGINT),
        optional("level", TEXT),
        optional("song_id", TEXT),
        optional("artist_id", TEXT),
        optional("session_id", BIGINT),
        optional("location", TEXT),
        required("user_agent", TEXT),
    ),
    key="songplay_id",
    identity="songplay_id",
    sort_key=("user_id", "start_time"),
    partition=f"if(song_id IS NULL, '{UNMATCHED}', 'matched')",
    tracking=(
        optional("unmatched_title", TEXT),
        optional("batch_date", DATE),
        optional("resolved_on", DATE),
        optional("replaces_id", BIGINT),
        _SOURCE_FILE,
    ),
)

# Long, low-cardinality string columns of the fact table.
REPEATED_PLAY_TEXTS = ("location", "user_agent")

LOAD_ERRORS = Table(
    "load_errors",
    (
        required("source", TEXT),
        required("line_id", BIGINT),
        required("file_path", TEXT),
        required("reason", TEXT),
        optional("column_name", TEXT),
        required("raw_line", TEXT),
    ),
)

QUARANTINED_EVENTS = Table(
    "quarantined_events",
    (required("target_table", TEXT), *STAGING_EVENTS.columns),
    tracking=(optional("batch_date", DATE), _SOURCE_FILE),
)

EVENT_COLUMNS = STAGING_EVENTS.names
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (DIM_USER, DIM_SONG, DIM_ARTIST, DIM_TIME)
STAR_TABLES = (*DIMENSIONS, FACT_SONGPLAY)
CORE_TABLES = (*STAGING_TABLES, *STAR_TABLES)
