"""Run models on a dataset directory, training on staged events and evaluating on new ones."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spinmart.models import forecast, lapse, segments
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse

# The boundary between the staged history and the daily batches.
CUTOFF_MS = 1000 * int(datetime(2021, 1, 25, tzinfo=UTC).timestamp())


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments by their distribution of plays over the hours of the day.

    Play counts are normalized per listener, so light and heavy morning listeners share a segment.
    Hours are in UTC.
    """
    return segments.segment_listeners(Dataset(spark, data_dir).events)
