"""The song catalogue, cached for reuse across the micro-batches of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions.events import is_play
from spinmart.operators.skew import is_broadcastable
from spinmart.sources.scratch import materialize


class Catalogue:
    """An executor-side cache, partitioned by title, of a catalogue too large to broadcast.

    Each batch shuffles only its distinct titles, so the catalogue is never reshuffled. If an
    executor is lost, its partitions are recomputed from the stored songs.
    """

    def __init__(self) -> None:
        self._version: object = None
        self._by_title: DataFrame | None = None

    def __enter__(self) -> Catalogue:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    def songs_of(
        self, events: DataFrame, songs: DataFrame, version: object = None
    ) -> DataFrame:
        """Return at least the `songs` played in `events`. A new `version` rebuilds the cache."""
        if is_broadcastable(songs):
            return songs
        if self._by_title is None or version != self._version:
            self._release()
            num_partitions = int(
                songs.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            lookup_df = songs.select("title", "song_id", "artist_id")
            self._version, self._by_title = (
                version,
                lookup_df.repartition(num_partitions, "title").persist(),
            )
        titles = (
            events.filter(is_play("song"))
            .select(F.col("song").alias("title"))
            .distinct()
        )
        played_songs = self._by_title.join(
            titles.hint("shuffle_hash"), "title", "left_semi"
        )
        return materialize(played_songs, "played-songs")

    def _release(self) -> None:
        if self._by_title is not None:
            self._by_title.unpersist()
            self._by_title = None
