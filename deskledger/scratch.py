"""Intermediate tables in shared storage, where they survive the loss of any executor."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deskledger.concurrency import run_concurrently
from deskledger.folders import TemporaryFolder, escape_glob
from deskledger.session import default_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


class ScratchSpace:
    """Context manager for a job's intermediate tables. They are deleted on exit, even after a failure.

    Results read after the `with` block must not depend on these tables; persist such results with `materialize`.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folders: list[TemporaryFolder] = []
        self._tables: list[tuple[DataFrame, TemporaryFolder]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.remove()

    def folder(self) -> TemporaryFolder:
        """Create an empty scratch folder."""
        folder = TemporaryFolder(
            self._spark, get_shared_folder(self._spark), f"deskledger-{self._label}"
        )
        self._folders.append(folder)
        return folder

    def table(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `rows` as a Parquet table and return that table.

        This truncates the lineage and gives the planner accurate size statistics, so a later join broadcasts
        the table if it is below Spark's broadcast threshold and shuffles it otherwise.
        """
        folder = self.folder()
        # Clean up shuffle files eagerly; waiting for garbage collection lets them accumulate across a job's steps.
        with default_setting(self._spark, SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.partitionBy(*partition_by).parquet(folder / "rows")
        table = self._spark.read.schema(rows.schema).parquet(
            escape_glob(folder / "rows")
        )
        self._tables.append((table, folder))
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a scratch table early. Does nothing if the DataFrame wasn't returned by `self.table`."""
        for scratch_table, folder in self._tables:
            if scratch_table is table:
                folder.remove()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is retained until the application ends."""
    return ScratchSpace(spark, label).folder().path


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a scratch table that is retained until the application ends, so callers can read it lazily."""
    return ScratchSpace(rows.sparkSession, label).table(rows, partition_by)


def materialize_all(tables: Sequence[DataFrame], label: str) -> list[DataFrame]:
    """Materialize several tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, df, label) for df in tables]
    )
