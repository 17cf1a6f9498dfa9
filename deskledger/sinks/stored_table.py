"""A crash-safe, merge-on-read Parquet table that supports out-of-order upserts and deletes.

    TABLE/data/<unique name>/     immutable Parquet folders
    TABLE/commits/<number>.json   manifest of the table's data folders, plus job metadata

Data is visible only once a commit file references it, so an interrupted merge can simply be rerun. Each row
stores the `VERSION` of its change, and deletes are retained as `DELETED` tombstones. This prevents a
late-arriving older change from overwriting a newer one. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from deskledger.folders import Folder, escape_glob
from deskledger.operators.changes import drop_superseded

VERSION = "_version"
DELETED = "_deleted"

# Rewriting a large table for every small batch causes write amplification, so changes are stored separately and
# merged on read. Compaction runs once multiple pending parts exceed this fraction of the base size or reach this count.
_MAX_PENDING_RATIO = 0.5
_MAX_PENDING_PARTS = 64


def with_version(
    df: DataFrame, version: int | str, deleted: str = "false"
) -> DataFrame:
    """Add the version and tombstone columns required by `StoredTable.merge`, given as SQL expressions."""
    return df.selectExpr(
        "*", f"bigint({version}) AS {VERSION}", f"{deleted} AS {DELETED}"
    )


def resolve_current_rows(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with the latest version for each key, excluding tombstones."""
    return drop_superseded(
        versions.filter(f"NOT {DELETED}"), versions, keys, VERSION
    ).drop(VERSION, DELETED)


def _evolve_schema(stored: StructType, incoming: StructType) -> StructType:
    """Merge schemas, allowing new or missing columns. Reject type changes, which would make stored files unreadable."""
    for column in stored:
        if (
            column.name in incoming.names
            and incoming[column.name].dataType != column.dataType
        ):
            raise TypeError(
                f"{column.name} is stored as {column.dataType.simpleString()} and can't change its type"
            )
    return StructType(
        [*stored, *(column for column in incoming if column.name not in stored.names)]
    ).toNullable()


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table snapshot.

    `settled` is the compacted base folder, in which no row supersedes another. `pending` maps each
    change folder written since then to its minimum and maximum version.
    """

    number: int
    schema: str
    settled: str
    newest_settled: int
    notes: dict
    pending: dict[str, list[int]] = field(default_factory=dict)


class StoredTable:
    """A versioned table at `path` that exposes the rows with the latest version for each value of `keys`."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")

    def exists(self) -> bool:
        return self._commits.last_name("*.json") is not None

    def notes(self) -> dict:
        """Return the job metadata from the latest commit, such as the months applied so far."""
        return self._latest().notes if self.exists() else {}

    def read(self, version_as: str | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later merges. `version_as` names an optional row version column."""
        df = self._resolve(self._latest()).filter(f"NOT {DELETED}").drop(DELETED)
        return (df.withColumn(version_as, col(VERSION)) if version_as else df).drop(
            VERSION
        )

    def versions(self) -> DataFrame:
        """Scan all stored row versions, including tombstones and rows superseded by pending changes."""
        commit = self._latest()
        return self._scan(commit, commit.settled, *commit.pending)

    def create(self, df: DataFrame, version: int, notes: Mapping | None = None) -> None:
        """Create the table from `df`, giving every row the same version. Does nothing if the table exists."""
        if not self.exists():
            df = with_version(df, version)
            self._commit(
                _Commit(
                    1,
                    df.schema.toNullable().toDDL(),
                    self._write(df),
                    version,
                    dict(notes or {}),
                )
            )

    def merge(self, changes: DataFrame, notes: Mapping | None = None) -> None:
        """Merge upserts and deletes prepared by `with_version`. `changes` is evaluated only once."""
        commit = self._latest()
        schema = _evolve_schema(
            StructType.fromDDL(commit.schema), changes.schema
        ).toDDL()
        part = self._write(changes)
        min_version, max_version = (
            self._scan(commit, part)
            .selectExpr(f"min({VERSION})", f"max({VERSION})")
            .first()
        )
        pending = (
            commit.pending
            if min_version is None
            else commit.pending | {part: [min_version, max_version]}
        )
        self._commit(
            replace(
                commit,
                number=commit.number + 1,
                schema=schema,
                notes=dict(notes or {}),
                pending=pending,
            )
        )
        pending_ratio = sum(map(self._data.size_of, pending)) / self._data.size_of(
            commit.settled
        )
        if len(pending) >= _MAX_PENDING_PARTS or (
            len(pending) > 1 and pending_ratio > _MAX_PENDING_RATIO
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table with its pending changes applied, so that reads no longer need to merge them."""
        commit = self._latest()
        if commit.pending:
            latest_version = max(
                commit.newest_settled,
                *(max_version for _, max_version in commit.pending.values()),
            )
            base_part = self._write(self._resolve(commit, wide=True))
            self._commit(
                _Commit(
                    commit.number + 1,
                    commit.schema,
                    base_part,
                    latest_version,
                    commit.notes,
                )
            )

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest commit doesn't reference.

        This class never deletes data, since readers may still be using it. A retention job can expire these
        folders, and all but the latest commit file, while no merge is running.
        """
        commit = self._latest()
        return [
            self._data / name
            for name in self._data.names()
            if name not in (commit.settled, *commit.pending)
        ]

    def _resolve(self, commit: _Commit, wide: bool = False) -> DataFrame:
        base_df = self._scan(commit, commit.settled)
        if not commit.pending:
            return base_df
        superseding_df = self._scan(commit, *commit.pending)
        min_pending_version = min(
            min_version for min_version, _ in commit.pending.values()
        )
        if min_pending_version < commit.newest_settled:
            superseding_df = superseding_df.union(
                base_df.filter(f"{VERSION} > {min_pending_version}")
            )
        versions = self._scan(commit, commit.settled, *commit.pending)
        return drop_superseded(versions, superseding_df, self.keys, VERSION, wide=wide)

    def _scan(self, commit: _Commit, *parts: str) -> DataFrame:
        return self.spark.read.schema(commit.schema).parquet(
            *(escape_glob(self._data / part) for part in parts)
        )

    def _write(self, df: DataFrame) -> str:
        part = uuid.uuid4().hex
        df.write.parquet(self._data / part)
        return part

    def _latest(self) -> _Commit:
        name = self._commits.last_name("*.json")
        if name is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return _Commit(**json.loads(self._commits.read_text(name)))

    def _commit(self, commit: _Commit) -> None:
        self._commits.create_text(
            f"{commit.number:012d}.json", json.dumps(asdict(commit))
        )
