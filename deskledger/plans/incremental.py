"""Incrementally update a stored table from monthly deltas."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from deskledger.functions.names import make_unique_names
from deskledger.operators.changes import (
    BATCH_NUMBER,
    IS_UPSERT,
    SNAPSHOT_NUMBER,
    require_columns,
    filter_valid_changes,
)
from deskledger.operators.diffs import diff_rows, filter_affected_rows
from deskledger.operators.key_checks import compute_key_metrics, log_key_checks
from deskledger.operators.months import filter_by_months
from deskledger.operators.relational import flag_possible_matches
from deskledger.schemas import ACTION, BATCH_MONTH
from deskledger.scratch import materialize
from deskledger.sinks.stored_table import (
    StoredTable,
    resolve_current_rows,
    with_version,
)

log = logging.getLogger(__name__)


def as_versioned_changes(delta: DataFrame) -> DataFrame:
    """Convert a delta's valid rows to the `StoredTable` merge format, using the batch month as the version."""
    return with_version(
        filter_valid_changes(delta), BATCH_NUMBER, f"NOT {IS_UPSERT}"
    ).drop(ACTION, BATCH_MONTH)


class MonthlyTable:
    """A stored table whose data and list of applied months are committed atomically.

    Months may arrive out of order. The table always matches a full replay of the months applied so far.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        self.stored = StoredTable(spark, path, [key])

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Initialize the table from a snapshot if it does not already exist."""
        self.stored.create(snapshot, SNAPSHOT_NUMBER)

    def applied_months(self) -> list[str]:
        return self.stored.notes().get("months", [])

    def read(self) -> DataFrame:
        """Return the current rows with `loaded_in`: the month that inserted the row, or null for snapshot rows."""
        df = self.stored.read(version_as="loaded_in")
        return df.withColumn(
            "loaded_in", expr(f"lpad(nullif(loaded_in, {SNAPSHOT_NUMBER}), 6, '0')")
        )

    def merge(self, delta: DataFrame, months: Iterable[str]) -> list[str]:
        """Merge the given months of a multi-month delta, log key checks, and return the newly applied months."""
        require_columns(delta, [ACTION, BATCH_MONTH, self.key])
        applied = set(self.applied_months())
        requested = set(months)
        for month in sorted(requested & applied):
            log.info("Month %s is already applied to %s", month, self.stored.path)
        new_months = sorted(requested - applied)
        if new_months:
            changes = as_versioned_changes(filter_by_months(delta, new_months))
            self.stored.merge(changes, {"months": sorted(applied | requested)})
            labels = {
                "table_name": lit(self.stored.path),
                "month": lit(", ".join(new_months)),
            }
            log_key_checks(
                compute_key_metrics(self.stored.read(), self.key).withColumns(labels)
            )
        return new_months

    def backfill(self, delta: DataFrame, month: str) -> DataFrame:
        """Merge a late-arriving month and return the rows it adds or removes."""
        late_delta = filter_by_months(
            delta, [] if month in self.applied_months() else [month]
        )
        versions = self.stored.versions()
        [flag_col] = make_unique_names(["_at_risk"], reserved=versions.columns).values()
        candidates = (
            flag_possible_matches(versions, late_delta, [self.key], flag_col)
            .filter(flag_col)
            .drop(flag_col)
        )
        before_df = materialize(
            filter_affected_rows(candidates, late_delta, self.key), "touched-rows"
        )
        after_df = before_df.unionByName(
            as_versioned_changes(late_delta), allowMissingColumns=True
        )
        self.merge(delta, [month])
        return diff_rows(
            resolve_current_rows(before_df, [self.key]),
            resolve_current_rows(after_df, [self.key]),
        )
