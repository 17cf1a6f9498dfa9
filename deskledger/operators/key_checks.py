"""Check for null and duplicate keys after every month, without materializing each month's table.

Rows are reduced to *key events* with the columns `key`, `month` (null for the snapshot) and `copies`:
1 for a loaded or upserted row, 0 for a delete, and null for a no-op record. Cumulative sums of the
monthly changes to each key then give the metrics for all intermediate states in one pass.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when, zeroifnull

from deskledger.functions.names import quoted
from deskledger.operators.changes import (
    IS_UPSERT,
    SNAPSHOT_MONTH,
    SNAPSHOT_NUMBER,
    TrackedTable,
    with_normalized_actions,
)
from deskledger.operators.relational import window_per_key
from deskledger.schemas import BATCH_MONTH
from deskledger.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)

KEY_METRICS = ("row_count", "null_key_rows", "duplicate_keys")

# A batch's record count, followed by the four mutually exclusive outcomes that sum to it.
LEDGER_METRICS = (
    "rows_loaded",
    "rows_ignored",
    "delete_rows",
    "rows_superseded",
    "rows_written",
)

# Key types for which casting to string preserves equality. Doubles are excluded: 0.0 and -0.0 are the same key.
_COMPARABLE_AS_TEXT = ("string", "boolean", "tinyint", "smallint", "int", "bigint")


def key_events(table: TrackedTable) -> DataFrame:
    """Return the key events for a snapshot and its deltas."""
    key_expr = f"string({quoted(table.key)}) AS key"
    initial_df = table.snapshot.selectExpr(
        key_expr, "string(NULL) AS month", "1 AS copies"
    )
    return initial_df.union(
        with_normalized_actions(table.delta).selectExpr(
            key_expr, BATCH_MONTH, f"int({IS_UPSERT})"
        )
    )


def key_timeline(
    events_df: DataFrame, scope: Sequence[str] = (), **running_aggs: Column
) -> DataFrame:
    """Aggregate events by key and month into `records`, `idle_records`, `rows_before` and `rows_after`.

    `rows_after` is null if the month does not change the key, and `is_last` is true if no later month changes it.
    `scope` lists the columns that identify a table. Each of `running_aggs` is accumulated over the key's months.
    """
    monthly_df = events_df.groupBy(*scope, "key", "month").agg(
        expr("count(*) AS records"),
        expr("count_if(copies IS NULL) AS idle_records"),
        expr("sum(copies) AS rows_after"),
    )
    key_window = window_per_key(*scope, "key").orderBy("month")
    prev_count, next_count = (
        expr(f"{func}(rows_after) IGNORE NULLS").over(key_window)
        for func in ("lag", "lead")
    )
    running_columns = {
        name: aggregate.over(key_window) for name, aggregate in running_aggs.items()
    }
    # Repartition explicitly: the window's own shuffle would include each key's hash, which doesn't compress.
    partitioned_df = monthly_df.repartition(*scope, "key")
    return partitioned_df.withColumns(
        {
            "rows_before": zeroifnull(prev_count),
            "is_last": isnull(next_count),
            **running_columns,
        }
    )


def check_events(
    events_df: DataFrame, scope: Sequence[str], superseded: SupersededKeys | None = None
) -> DataFrame:
    """Compute `KEY_METRICS` for each table in `scope`, at the initial load and after each month."""
    return _compute_cumulative_metrics(events_df, scope, superseded).drop(
        *LEDGER_METRICS
    )


def _compute_cumulative_metrics(
    events_df: DataFrame, scope: Sequence[str], superseded: SupersededKeys | None = None
) -> DataFrame:
    changes_df = (
        superseded.watch(events_df, scope)
        if superseded
        else _aggregate_monthly_changes(key_timeline(events_df, scope), scope)
    )
    running_window = Window.partitionBy(*scope).orderBy("month")
    return changes_df.withColumns(
        {
            metric: zeroifnull(F.sum(metric).over(running_window))
            for metric in KEY_METRICS
        }
    )


def _aggregate_monthly_changes(
    timeline_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute `LEDGER_METRICS` and the change in `KEY_METRICS` per group and month. All are additive across groups."""
    # Snapshot records are never ignored, so a no-op event there is only a placeholder for an empty file.
    ignored_count = "IF(month IS NULL, 0, sum(idle_records))"
    return timeline_df.groupBy(*group_columns, "month").agg(
        expr("sum(rows_after - rows_before) AS row_count"),
        expr("sum(IF(key IS NULL, rows_after - rows_before, 0)) AS null_key_rows"),
        expr("sum(int(rows_after > 1) - int(rows_before > 1)) AS duplicate_keys"),
        expr(f"sum(records - idle_records) + {ignored_count} AS rows_loaded"),
        expr(f"{ignored_count} AS rows_ignored"),
        expr("sum(records - idle_records - zeroifnull(rows_after)) AS delete_rows"),
        expr("sum(IF(is_last, 0, zeroifnull(rows_after))) AS rows_superseded"),
        expr("sum(IF(is_last, zeroifnull(rows_after), 0)) AS rows_written"),
    )


class SupersededKeys:
    """Records keys with superseded rows during `validate_keys`, so a replay can skip its own scan for them."""

    def __init__(self, scratch: ScratchSpace):
        self._scratch = scratch
        self._subtotals: DataFrame | None = None

    def watch(self, events_df: DataFrame, scope: Sequence[str]) -> DataFrame:
        """Materialize subtotals with a row per superseded key, and roll them up by table and month.

        The result matches `_aggregate_monthly_changes` grouped by `scope`.
        """
        batch_number = (
            f"IF(month = '{SNAPSHOT_MONTH}', {SNAPSHOT_NUMBER}, bigint(month))"
        )
        timeline_df = key_timeline(
            events_df,
            scope,
            oldest_row=expr(
                f"min(IF(rows_after > 0, coalesce({batch_number}, {SNAPSHOT_NUMBER}), NULL))"
            ),
            latest_change=expr(
                f"max(IF(rows_after IS NOT NULL, {batch_number}, NULL))"
            ),
        )
        has_superseded = expr(
            "is_last AND rows_after IS NOT NULL AND oldest_row < latest_change"
        )
        tracking_columns = {
            "losing_key": when(has_superseded, col("key")),
            "_latest": when(has_superseded, col("latest_change")),
        }
        self._subtotals = self._scratch.table(
            _aggregate_monthly_changes(
                timeline_df.withColumns(tracking_columns), [*scope, *tracking_columns]
            ),
            scope,
        )
        totals = (
            F.sum(metric).alias(metric) for metric in KEY_METRICS + LEDGER_METRICS
        )
        return self._subtotals.groupBy(*scope, "month").agg(*totals)

    def of(self, table_name: str, table: TrackedTable) -> DataFrame | None:
        """Return a validated table's keys for `drop_superseded`, or None if comparing them as strings is unsafe."""
        key = quoted(table.key)
        [(_, key_type)], [(_, delta_type)] = (
            df.select(key).dtypes for df in (table.snapshot, table.delta)
        )
        if key_type != delta_type or key_type not in _COMPARABLE_AS_TEXT:
            return None
        superseded_df = self._subtotals.filter(
            (col("table_name") == table_name) & isnotnull("_latest")
        )
        return superseded_df.selectExpr(
            f"CAST(losing_key AS {key_type}) AS {key}", "_latest"
        )


def validate_keys(
    tables: Mapping[str, TrackedTable],
    with_ledger: bool = False,
    superseded: SupersededKeys | None = None,
) -> DataFrame:
    """Count rows, null keys and duplicate keys per table at the initial load (null month) and after each month.

    Violations are logged as warnings and returned; they never drop rows or fail the job. `with_ledger` adds
    the `LEDGER_METRICS` for each batch from the same pass over the keys. That pass also populates `superseded`.
    """
    event_dfs = []
    for name, table in tables.items():
        # Add a no-op event so that an empty snapshot still produces a result row.
        placeholder_df = table.snapshot.sparkSession.sql(
            "SELECT string(NULL), string(NULL), int(NULL)"
        )
        event_dfs.append(
            key_events(table).union(placeholder_df).withColumn("table_name", lit(name))
        )
    compute_metrics = _compute_cumulative_metrics if with_ledger else check_events
    checks_df = materialize(
        compute_metrics(reduce(DataFrame.union, event_dfs), ["table_name"], superseded),
        "key-checks",
    )
    log_key_checks(checks_df)
    return checks_df


def compute_key_metrics(df: DataFrame, key: str) -> DataFrame:
    """Return the `KEY_METRICS` of a DataFrame as a single row."""
    key_counts_df = df.groupBy(expr(f"{quoted(key)} AS key")).agg(
        expr("count(*) AS copies")
    )
    return key_counts_df.selectExpr(
        "zeroifnull(sum(copies)) AS row_count",
        "zeroifnull(sum(IF(key IS NULL, copies, 0))) AS null_key_rows",
        "count_if(copies > 1) AS duplicate_keys",
    )


def count_rows_per_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and key, with keys cast to string."""
    key_dfs = (
        df.select(
            lit(name).alias("table_name"),
            expr(f"string({quoted(df.columns[0])}) AS key_value"),
        )
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "key_value")
        .agg(expr("count(*) AS row_count"))
    )


def log_key_checks(checks_df: DataFrame) -> None:
    """Log the metrics for each `table_name` and `month`, as a warning if there are null or duplicate keys."""
    for row in sorted(
        checks_df.collect(), key=lambda row: (row.table_name, row.month or "")
    ):
        log.log(
            (
                logging.WARNING
                if row.null_key_rows or row.duplicate_keys
                else logging.INFO
            ),
            "%s %s: %d rows, %d with a null key, %d repeated keys",
            row.table_name,
            f"after {row.month}" if row.month else "as loaded",
            *(row[metric] for metric in KEY_METRICS),
        )
