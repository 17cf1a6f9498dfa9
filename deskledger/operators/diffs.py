"""Diff two states of a table. Comparisons are exact and null-safe, and duplicate rows are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, when

from deskledger.functions.names import quoted
from deskledger.operators.changes import (
    TrackedTable,
    drop_superseded,
    filter_upserts,
    filter_valid_changes,
)
from deskledger.operators.relational import group_per_key, join_on_keys
from deskledger.schemas import ACTION, BATCH_MONTH


def filter_affected_rows(df: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key has a valid change in the delta. Applying the delta cannot affect other rows."""
    return join_on_keys(
        df,
        filter_valid_changes(delta).select(quoted(key)).distinct(),
        [key],
        "left_semi",
    )


def _count_copies(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = before_df.withColumn("_is_before", lit(True)).unionByName(
        after_df.withColumn("_is_before", lit(False)), allowMissingColumns=True
    )
    return combined_df.groupBy(
        *(quoted(name) for name in combined_df.columns if name != "_is_before")
    ).agg(
        expr("count_if(_is_before) AS copies_before"),
        expr("count_if(NOT _is_before) AS copies_after"),
    )


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count differs, with `copies_before` and `copies_after`."""
    return _count_copies(before_df, after_df).filter("copies_before != copies_after")


def diff_keys(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return each key whose rows differ, classified as `added`, `removed` or `changed`.

    `changed_columns` lists the differing columns when the key has exactly one row on each side.
    """
    counts_df = _count_copies(before_df, after_df)
    columns = counts_df.columns[:-2]
    row_struct = f"struct({', '.join(map(quoted, columns))})"
    key_summary_df = group_per_key(counts_df, quoted(key)).agg(
        expr("bool_or(copies_before != copies_after) AS _differs"),
        expr("sum(copies_before) AS rows_before"),
        expr("sum(copies_after) AS rows_after"),
        expr(f"any_value(IF(copies_before > 0, {row_struct}, NULL), true) AS _old"),
        expr(f"any_value(IF(copies_after > 0, {row_struct}, NULL), true) AS _new"),
    )
    changed_columns = [
        when(expr(f"NOT _old.{quoted(name)} <=> _new.{quoted(name)}"), name)
        for name in columns
    ]
    change_type = "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END"
    is_one_to_one = expr("rows_before = 1 AND rows_after = 1")
    return key_summary_df.filter("_differs").select(
        quoted(key),
        expr(f"{change_type} AS change"),
        "rows_before",
        "rows_after",
        when(is_one_to_one, concat_ws(",", *changed_columns)).alias("changed_columns"),
    )


def diff_since_snapshot(table: TrackedTable) -> DataFrame:
    """Run `diff_keys` between the snapshot and the current state, comparing only keys changed by the deltas."""
    before_df = filter_affected_rows(table.snapshot, table.delta, table.key)
    after_df = drop_superseded(
        filter_upserts(table.delta), filter_valid_changes(table.delta), [table.key]
    )
    return diff_keys(before_df, after_df.drop(ACTION, BATCH_MONTH), table.key)
