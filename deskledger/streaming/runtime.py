"""Shared utilities for streaming jobs: the file source, trigger and exactly-once sink.

Every job accepts an `interval`, such as "1 minute", to run continuously. Without one, it processes all
available files and then stops. On restart, it resumes from its checkpoint.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deskledger.schemas import to_ddl
from deskledger.sinks.stored_table import StoredTable, with_version

# State grows with id cardinality, so keep it on disk and upload only the changelog for each batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric requires an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and the stored table it maintains."""

    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    columns: Mapping[str, str],
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Read the Parquet files arriving in `source_dir` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(source_dir)
    )


def build_stream_writer(
    df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every `interval`, or uses `availableNow` if it is not set."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_merging(
    df: DataFrame,
    table: StoredTable,
    merge_fn: Callable[[DataFrame, dict], None],
    interval: str | None,
) -> LiveTable:
    """Start a query that calls `merge_fn(batch_df, metadata)` for each micro-batch not yet committed to `table`.

    `merge_fn` must commit the metadata, which holds the batch id, atomically with its changes so that
    batches replayed after a restart can be detected. The checkpoint is stored in the table's directory
    to keep their batch ids in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("batch", -1):
            merge_fn(batch_df, {"batch": batch_id})
        else:
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()

    writer = build_stream_writer(df, f"{table.path}/checkpoint", interval).outputMode(
        "update"
    )
    with _settings_lock, _use_default_settings(
        df.sparkSession, _ROCKSDB_STATE_SETTINGS
    ):
        return LiveTable(writer.foreachBatch(process_batch).start(), table)


def start_upserting(
    aggregated_df: DataFrame,
    table: StoredTable,
    interval: str | None,
    transform_fn: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> LiveTable:
    """Start a query that upserts the updated rows of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame, metadata: dict) -> None:
        updates_df = transform_fn(batch_df)
        version = metadata["batch"]
        if table.exists():
            table.merge(with_version(updates_df, version), metadata)
        else:
            table.create(updates_df, version, metadata)

    return start_merging(aggregated_df, table, upsert_batch, interval)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
