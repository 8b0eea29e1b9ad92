"""Start streaming queries with exactly-once writes across restarts.

On restart, Spark replays the unfinished micro-batch with the same batch ID. Each table commits its
latest batch marker atomically with that batch's rows, which makes the writes idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackatlas.session import SHUFFLE_PARTITIONS, get_task_count
from trackatlas.sources.keyed_table import BatchMarker, KeyedTable

# Streaming defaults, applied unless already set on the session. They keep state off-heap, enable
# changelog checkpointing, and disable row count tracking to avoid a lookup on every write.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it
    processes all available data and terminates, and can be restarted later.
    """

    checkpoint_path: str
    interval: str | None = None


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults to any settings that are unset.

    A query copies the session config when it starts, so it is safe to restore it afterwards.
    """
    defaults = {**STREAM_SETTINGS, SHUFFLE_PARTITIONS: get_task_count(spark)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_batches(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, BatchMarker], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` with each micro-batch and its commit marker."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(
            batch_df, BatchMarker(query_id or schedule.checkpoint_path, batch_id)
        )

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with _stream_settings(stream_df.sparkSession):
        return writer.start(checkpointLocation=schedule.checkpoint_path)


def start_upserts(
    stream_df: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        if table.has_batch(marker):
            # Force evaluation: Spark only commits a batch's state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch=marker)

    return start_batches(stream_df, upsert_batch, schedule, "update")
