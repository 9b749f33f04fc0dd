"""Apply each micro-batch of a stream to the warehouse exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spinmart.errors import CommitConflictError
from spinmart.sources.scratch import temporary_intermediates
from spinmart.sources.warehouse import Transaction, Warehouse

BatchJob = Callable[[Transaction, DataFrame], None]


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    job: BatchJob,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the stream called `name`, or resume it from its checkpoint.

    The batch id is committed atomically with the batch's rows. When Spark replays a batch after a
    failure, the id shows whether it was already committed, so no rows are lost or duplicated.

    Args:
        trigger_interval: The processing-time interval, such as "5 minutes". If omitted, the
            stream processes all available data and stops.
    """
    progress_key = f"stream/{name}"
    if warehouse.snapshot().progress(progress_key) is None:
        # A reset clears this marker along with the tables, so the stream gets a new checkpoint.
        with warehouse.transaction() as txn:
            txn.note_progress(
                progress_key, {"offsets": f"{name}-{uuid.uuid4().hex}", "batch": -1}
            )
    checkpoint_name = warehouse.snapshot().progress(progress_key)["offsets"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_intermediates(warehouse.spark), warehouse.transaction() as txn:
            progress = txn.progress(progress_key, {})
            if progress.get("offsets") != checkpoint_name:
                raise CommitConflictError(
                    f"the warehouse was reset while stream {name} was running"
                )
            if batch_id > progress["batch"]:
                job(txn, batch_df)
                txn.note_progress(
                    progress_key, {"offsets": checkpoint_name, "batch": batch_id}
                )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )


def catch_up(warehouse: Warehouse, name: str, stream: DataFrame, job: BatchJob) -> None:
    """Process all pending data in the stream, blocking until it is done."""
    start(warehouse, name, stream, job).awaitTermination()
