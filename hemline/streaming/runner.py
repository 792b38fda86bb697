"""Helpers for running checkpointed streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hemline.operators.relational import empty_dataframe
from hemline.sources.files import Location
from hemline.sources.merged import MergedTable
from hemline.sources.workspace import is_local

Transform = Callable[[DataFrame], DataFrame]

# Late moves are always counted, so state never expires. Use RocksDB to keep it on disk rather than
# on the heap, and changelog checkpointing to upload only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config on startup, so queries must start one at a time.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a streaming query.

    Without an ``interval`` (e.g. ``"1 minute"``), the query processes all available data and stops.
    ``max_files`` caps the batch size, which also limits the load a hot key can put on one task.
    """

    interval: str | None = None
    max_files: int = 1000


AVAILABLE_NOW = Pace()


def run_stream(
    writer: DataStreamWriter, folder: Location, trigger_config: Pace
) -> None:
    """Run a streaming query until it terminates, checkpointing to and resuming from ``folder``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    with _STREAM_START_LOCK, _apply_conf_defaults(
        folder.spark, _get_stream_conf(folder.spark)
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream_into_table(
    stream_df: DataFrame,
    aggregate_fn: Transform,
    merge_fn: Transform,
    folder: Location,
    trigger_config: Pace,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate each micro-batch, merge it exactly once, and return the table stored in ``folder``.

    ``settings`` apply to the per-batch aggregation, not to the upstream streaming query.
    """
    schema = aggregate_fn(empty_dataframe(folder.spark, stream_df.schema)).schema
    table = MergedTable(folder / "table", schema, merge_fn)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _override_conf(batch_df.sparkSession, settings or {}):
            table.add(aggregate_fn(batch_df), version=batch_id)

    run_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        folder,
        trigger_config,
    )
    return table.read()


def get_adaptive_join_conf(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for skewed joins in the micro-batches of a stateful stream.

    Stateful streams disable adaptive query execution (AQE), although only their state needs fixed
    partitioning. With AQE, a hot key is split across tasks, and sorting is avoided if every lookup
    partition is small enough for a hash join. Coalescing is disabled, as it would enlarge tasks.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
        # Skew detection uses compressed size, and rows sharing a key compress better than the rest.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": advisory_size,
    }


def _get_stream_conf(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings.

    Each shuffle partition opens its own state stores, so local mode uses one partition per core.
    """
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_STORE_CONF | (local_conf if is_local(spark) else {})


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the session's previous values on exit."""
    previous_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)
