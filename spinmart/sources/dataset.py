"""A folder of input tables, each stored as `<name>.parquet` and read with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinmart.errors import TableNotFoundError
from spinmart.sources import files
from spinmart.sources.json_lines import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    LINES,
    REPAIRS,
    JsonSources,
)
from spinmart.sources.warehouse import Snapshot, Warehouse
from spinmart.tables import (
    BIGINT,
    DATE,
    STAGING_EVENTS,
    STAGING_SONGS,
    optional,
    required,
)

_BATCH_DATE = required("batch_date", DATE)

SCHEMAS = {
    "staging_events": STAGING_EVENTS.schema,
    "staging_songs": STAGING_SONGS.schema,
    "new_events": StructType([*STAGING_EVENTS.columns, _BATCH_DATE]),
    "new_songs": StructType([*STAGING_SONGS.columns, _BATCH_DATE]),
    "log_lines": LINES,
    "song_lines": LINES,
    "log_repairs": REPAIRS,
    "song_repairs": REPAIRS,
    "erasure_requests": StructType(
        [optional("userid", BIGINT), required("requested_on", DATE)]
    ),
}


@dataclass(frozen=True)
class Dataset:
    """Reader for staged events and songs, their daily incremental batches, and raw JSON lines.

    If the folder is a warehouse, its current staging tables are read.
    """

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def _stored(self) -> Snapshot:
        return Warehouse(self.spark, self.folder).snapshot()

    def read(self, name: str) -> DataFrame:
        if name in self._stored.table_names:
            return self._stored.read(self._stored.definition(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table as a file stream; `options` such as maxFilesPerTrigger limit its rate."""
        if not files.exists(self.spark, self.location(name)):
            raise TableNotFoundError(f"nothing to follow at {self.location(name)}")
        # File streams require a directory or a glob. Using a glob also supports single-file tables.
        escaped_folder = files.escape_glob(self.folder)
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **(NO_FILE_AGE_LIMIT_OPTIONS | options)
        )
        return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")

    @property
    def events(self) -> DataFrame:
        return self.read("staging_events")

    @property
    def songs(self) -> DataFrame:
        return self.read("staging_songs")

    @property
    def new_events(self) -> DataFrame:
        return self.read("new_events")

    @property
    def new_songs(self) -> DataFrame:
        return self.read("new_songs")

    @property
    def json_sources(self) -> JsonSources:
        return JsonSources(
            logs=self.location("log_lines"),
            mapping=self.location("log_paths"),
            songs=self.location("song_lines"),
        )
