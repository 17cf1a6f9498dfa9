"""Streaming ingestion of interaction delta rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from deskledger.functions.text import normalize_action
from deskledger.functions.times import EASTERN
from deskledger.operators.changes import SNAPSHOT_NUMBER, filter_valid_changes
from deskledger.operators.cleaning import clean_interactions
from deskledger.plans.incremental import as_versioned_changes
from deskledger.schemas import ACTION
from deskledger.sinks.stored_table import StoredTable
from deskledger.streaming.runtime import LiveTable, start_merging, build_stream_writer


def start_change_log(
    changes: DataFrame,
    log_folder: str,
    reject_folder: str,
    zone: str = EASTERN,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append cleaned valid changes to a Parquet log, and raw rows with unknown actions to a reject log.

    Spark's file sink tracks the files of each batch, so a restart neither loses nor duplicates rows.
    """
    outputs = {
        log_folder: clean_interactions(filter_valid_changes(changes), zone),
        reject_folder: changes.filter(isnull(normalize_action(ACTION))),
    }
    return [
        build_stream_writer(df, f"{folder}/_checkpoint", interval)
        .format("parquet")
        .start(folder)
        for folder, df in outputs.items()
    ]


def start_applying_deltas(
    snapshot: DataFrame,
    changes: DataFrame,
    path: str,
    zone: str = EASTERN,
    interval: str | None = None,
) -> LiveTable:
    """Merge streaming changes into the cleaned interactions at `path`. The snapshot is written only on the first run.

    Changes are versioned by batch month, not arrival order, so a month may arrive late or span micro-batches.
    Rows are cleaned once, on ingestion.
    """
    table = StoredTable(snapshot.sparkSession, path, snapshot.columns[:1])
    table.create(clean_interactions(snapshot, zone), SNAPSHOT_NUMBER)
    return start_merging(
        clean_interactions(as_versioned_changes(changes), zone),
        table,
        table.merge,
        interval,
    )
