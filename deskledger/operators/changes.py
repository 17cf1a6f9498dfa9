"""Apply monthly add, update and delete records to a snapshot.

For each month, from oldest to newest: delete all rows for every key with a valid change in that month,
using null-safe matching, then insert all of the month's upserts as full rows. An upsert therefore takes
precedence over a delete in the same month, multiple upserts of a key are all kept, and a deleted key can
be reinserted.

Equivalently, a row is kept if and only if no later month changes its key, so applying any number of months
takes one aggregation over the delta's keys and one anti join.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lag, lit

from deskledger.functions.names import make_unique_names, quoted
from deskledger.functions.text import normalize_action
from deskledger.operators.relational import (
    with_columns_no_pushdown,
    flag_possible_matches,
    join_on_keys,
    window_per_key,
)
from deskledger.schemas import ACTION, BATCH_MONTH

IS_UPSERT = f"{ACTION} != 'delete'"

# Sentinel batch month for the snapshot. The empty string sorts before every YYYYMM value.
SNAPSHOT_MONTH = ""

# Numeric equivalent of the batch order, which Spark can aggregate without sorting.
SNAPSHOT_NUMBER = -1
BATCH_NUMBER = (
    f"IF({BATCH_MONTH} = '{SNAPSHOT_MONTH}', {SNAPSHOT_NUMBER}, bigint({BATCH_MONTH}))"
)


@dataclass(frozen=True)
class TrackedTable:
    """A snapshot and the union of its monthly deltas. The snapshot's first column is the key.

    `published_names` renames columns in the current table, e.g. to restore a source column named `batch_month`.
    """

    snapshot: DataFrame
    delta: DataFrame
    published_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.snapshot.columns[0]

    def only(self, months: Collection[str]) -> TrackedTable:
        """Return a copy with the delta filtered to `months`."""
        return replace(
            self, delta=self.delta.filter(col(BATCH_MONTH).isin(list(months)))
        )

    def current(
        self, *, wide: bool = False, superseded: DataFrame | None = None
    ) -> DataFrame:
        current_df = replay_changes(
            self.snapshot, self.delta, wide=wide, superseded=superseded
        )
        return current_df.withColumnsRenamed(dict(self.published_names))


def require_columns(
    delta: DataFrame, columns: Sequence[str], description: str = "The delta"
) -> None:
    """Fail fast with a `ValueError` if the delta is missing any of `columns`."""
    existing_columns = delta.columns
    for column in columns:
        if column not in existing_columns:
            raise ValueError(f"{description} has no {column!r} column")


def with_normalized_actions(delta: DataFrame) -> DataFrame:
    """Normalize each action to `add`, `update` or `delete`, or to null if it is unrecognized."""
    require_columns(delta, [ACTION])
    return delta.withColumn(ACTION, normalize_action(ACTION))


def filter_valid_changes(delta: DataFrame) -> DataFrame:
    """Normalize actions and return the rows with a recognized action."""
    return with_normalized_actions(delta).filter(f"{ACTION} IS NOT NULL")


def filter_upserts(delta: DataFrame) -> DataFrame:
    """Normalize actions and return the `add` and `update` rows."""
    return with_normalized_actions(delta).filter(IS_UPSERT)


def all_versions(snapshot: DataFrame, delta: DataFrame) -> DataFrame:
    """Return every row version in the table's history, with the `batch_month` that loaded it."""
    if BATCH_MONTH in snapshot.columns:
        raise ValueError(
            f"A snapshot can't have a column {BATCH_MONTH!r}, which orders the deltas"
        )
    initial_df = snapshot.withColumn(BATCH_MONTH, lit(SNAPSHOT_MONTH))
    return initial_df.unionByName(
        filter_upserts(delta).drop(ACTION), allowMissingColumns=True
    )


def drop_superseded(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version: str = BATCH_NUMBER,
    *,
    wide: bool = False,
    superseded: DataFrame | None = None,
) -> DataFrame:
    """Drop rows whose key has a higher `version` in `changes_df`. `version` is a SQL expression valid on both inputs.

    `wide` returns the same rows and is intended for callers that read many columns. A key-only scan first finds
    the keys with superseded rows, so other rows avoid the shuffle at the cost of an extra scan of `df`.
    To skip the key-only scan, pass those keys with their `_latest` version as `superseded`.
    """
    key_columns = list(map(quoted, keys))
    if not wide:
        return _drop_older_versions(
            df,
            changes_df.groupBy(*key_columns).agg(expr(f"max({version}) AS _latest")),
            keys,
            version,
        )
    if superseded is None:
        versions_df = df.selectExpr(*key_columns, f"{version} AS _own").unionByName(
            changes_df.selectExpr(*key_columns, f"{version} AS _latest"),
            allowMissingColumns=True,
        )
        bounds_df = versions_df.groupBy(*key_columns).agg(
            expr("min(_own) AS _oldest"), expr("max(_latest) AS _latest")
        )
        latest_df = superseded = bounds_df.filter("_oldest < _latest").drop("_oldest")
    else:
        # Force a sort-merge join: Spark estimates stored keys at a fraction of their compressed size
        # and would otherwise broadcast millions of them.
        latest_df = superseded.hint("merge")
    [flag_column] = make_unique_names(["_at_risk"], reserved=df.columns).values()
    flagged_df = flag_possible_matches(df, superseded, keys, flag_column)
    retained_df = _drop_older_versions(
        flagged_df.filter(flag_column), latest_df, keys, version
    )
    return flagged_df.filter(f"NOT {flag_column}").union(retained_df).drop(flag_column)


def _drop_older_versions(
    df: DataFrame, latest_df: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    # The generator blocks join pushdown through a union, which would shuffle `latest_df` once per branch.
    versioned_df = with_columns_no_pushdown(df, _own=expr(version))
    return join_on_keys(
        versioned_df, latest_df, keys, "left_anti", "_own < _latest"
    ).drop("_own")


def replay_changes(
    snapshot: DataFrame,
    delta: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    wide: bool = False,
    superseded: DataFrame | None = None,
) -> DataFrame:
    """Apply every `batch_month` of `delta` to the snapshot. `keys` defaults to the snapshot's first column.

    Columns are matched by name. Delta-only columns are appended after the snapshot's, and columns missing
    from either side are filled with nulls. See `drop_superseded` for `wide` and `superseded`.
    """
    keys = keys or snapshot.columns[:1]
    require_columns(delta, [ACTION, BATCH_MONTH, *keys])
    versions_df = all_versions(snapshot, delta)
    return drop_superseded(
        versions_df, filter_valid_changes(delta), keys, wide=wide, superseded=superseded
    ).drop(BATCH_MONTH)


def apply_changes(
    table: DataFrame, delta: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Apply a single delta to the table: deletes first, then full-row upserts."""
    keys = keys or table.columns[:1]
    require_columns(delta, [ACTION, *keys])
    changed_keys_df = filter_valid_changes(delta).select(*map(quoted, keys)).distinct()
    upserts_df = filter_upserts(_drop_unused_new_columns(delta, table.columns)).drop(
        ACTION
    )
    return join_on_keys(table, changed_keys_df, keys, "left_anti").unionByName(
        upserts_df, allowMissingColumns=True
    )


def stack_deltas(snapshot: DataFrame, deltas: Mapping[str, DataFrame]) -> DataFrame:
    """Union the monthly deltas into the single DataFrame that `replay_changes` expects."""
    known_columns = snapshot.columns
    dfs = [
        snapshot.limit(0).withColumns(
            dict.fromkeys([ACTION, BATCH_MONTH], expr("string(NULL)"))
        )
    ]
    for month in sorted(deltas):
        if BATCH_MONTH in map(str.lower, deltas[month].columns):
            raise ValueError(
                f"The delta of {month} has a column {BATCH_MONTH!r} of its own, which must be renamed"
            )
        delta = _drop_unused_new_columns(deltas[month], known_columns)
        known_columns = known_columns + delta.columns
        dfs.append(delta.withColumn(BATCH_MONTH, lit(month)))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _drop_unused_new_columns(
    delta: DataFrame, known_columns: Sequence[str]
) -> DataFrame:
    """Drop new columns from a delta with no upserts. The delta is scanned only if it has new columns."""
    new_columns = [
        column
        for column in delta.columns
        if column != ACTION and column not in known_columns
    ]
    return (
        delta.drop(*new_columns)
        if new_columns and filter_upserts(delta).isEmpty()
        else delta
    )


def compact_deltas(delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact all months into one net delta that has the same effect on any snapshot.

    Only the latest month is kept for each key: its upserts as `update` rows, or else a single key-only `delete`.
    """
    changes_df = filter_valid_changes(delta)
    updates_df = changes_df.filter(IS_UPSERT).withColumn(ACTION, lit("update"))
    deletes_df = (
        changes_df.filter(f"NOT {IS_UPSERT}")
        .select(*map(quoted, keys), ACTION, BATCH_MONTH)
        .distinct()
    )
    precedence = f"{BATCH_NUMBER} * 2 + int({IS_UPSERT})"
    return drop_superseded(
        updates_df.unionByName(deletes_df, allowMissingColumns=True),
        changes_df,
        keys,
        precedence,
    )


def change_history(table: TrackedTable) -> DataFrame:
    """Build an SCD Type 2 history containing every row version and its validity range.

    `valid_from` is the month that loaded the version (null for the snapshot), `valid_to` is the next month that
    changed its key (null while current), and `ended_by` records whether that change was an `upsert` or a
    `delete`. The window runs over one row per key and month, regardless of how many duplicates a key has.
    """
    key = quoted(table.key)
    grouped_changes = filter_valid_changes(table.delta).groupBy(
        key, expr(f"{BATCH_MONTH} AS valid_to")
    )
    end_events_df = grouped_changes.agg(
        expr(f"IF(bool_or({IS_UPSERT}), 'upsert', 'delete') AS ended_by")
    )
    previous_change_month = lag("valid_to", 1, SNAPSHOT_MONTH).over(
        window_per_key(key).orderBy("valid_to")
    )
    versions_df = all_versions(table.snapshot, table.delta)
    history_df = join_on_keys(
        versions_df.withColumn(
            "valid_from", expr(f"nullif({BATCH_MONTH}, '{SNAPSHOT_MONTH}')")
        ),
        end_events_df.withColumn(BATCH_MONTH, previous_change_month),
        [table.key, BATCH_MONTH],
        "left",
    )
    return history_df.drop(BATCH_MONTH)


def valid_as_of_sql(month: str) -> str:
    """Build a SQL predicate selecting the `change_history` rows valid after applying all batches through `month`.

    `month` is a SQL expression. When it is null, the predicate selects the snapshot.
    """
    return f"(valid_from IS NULL OR valid_from <= {month}) AND (valid_to <= {month}) IS NOT TRUE"
