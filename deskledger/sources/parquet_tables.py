"""Read the contact-centre tables from `TABLE.parquet` and `TABLE_delta.parquet` in a single folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskledger.operators.changes import TrackedTable
from deskledger.schemas import (
    DELTA_COLUMNS,
    FEED_FILE_COLUMNS,
    SNAPSHOT_COLUMNS,
    to_ddl,
)


@dataclass(frozen=True)
class ParquetTables:
    """Lazy access to the tables in `folder`. Schemas are explicit, so opening a table doesn't trigger a Spark job."""

    spark: SparkSession
    folder: str

    def snapshot(self, name: str) -> DataFrame:
        return self._read(name, SNAPSHOT_COLUMNS[name])

    def delta(self, name: str) -> DataFrame:
        return self._read(f"{name}_delta", DELTA_COLUMNS[name])

    def tracked(self, name: str) -> TrackedTable:
        return TrackedTable(self.snapshot(name), self.delta(name))

    def current(self, name: str) -> DataFrame:
        """Return the snapshot with all its deltas applied."""
        return self.tracked(name).current()

    def all_tracked(self) -> dict[str, TrackedTable]:
        return {name: self.tracked(name) for name in SNAPSHOT_COLUMNS}

    def feed_files(self) -> DataFrame:
        """Return the raw feed files, one row per file, as `file_path` and `file_text`."""
        return self._read("feed_files", FEED_FILE_COLUMNS)

    def _read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )
