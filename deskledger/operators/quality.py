"""Data quality checks and handling for invalid keys, unparseable values and orphan references."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    negative,
    unix_micros,
    when,
)

from deskledger.functions.names import quoted
from deskledger.functions.numbers import parse_number
from deskledger.functions.text import null_if_missing
from deskledger.functions.times import EASTERN, parse_instant, to_local_time
from deskledger.operators.changes import SNAPSHOT_NUMBER, TrackedTable
from deskledger.operators.key_checks import key_events
from deskledger.operators.relational import (
    with_columns_no_pushdown,
    group_per_key,
    join_on_keys,
)
from deskledger.schemas import BATCH_MONTH, LOGGED, RATING, TIME_COLUMNS
from deskledger.scratch import materialize


class ValidationResult(NamedTuple):
    """Valid and invalid rows. Every input row appears in exactly one of the two DataFrames."""

    passed: DataFrame
    faulty: DataFrame


def validate_interactions(
    interactions: DataFrame, zone: str = EASTERN
) -> ValidationResult:
    """Split interactions into cleaned valid rows and raw invalid rows with a `reasons` column.

    The failure reasons are `null_key`, `repeated_key` (set on every row with that key), `bad_time` and
    `bad_rating`. Empty values and missing-value markers are not failures.
    """
    columns = interactions.columns
    key = quoted(columns[0])
    key_counts = (
        interactions.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.expr("count(*) AS _copies"))
    )
    duplicate_keys = materialize(key_counts.filter("_copies > 1"), "repeated-keys")
    parse_exprs = {name: parse_instant(name) for name in TIME_COLUMNS} | {
        RATING: parse_number(RATING)
    }
    parsed_df = with_columns_no_pushdown(
        join_on_keys(interactions, duplicate_keys, columns[:1], "left"),
        **{f"_{name}": expr for name, expr in parse_exprs.items()},
    )

    def is_unparseable(name: str) -> Column:
        return isnull(f"_{name}") & isnotnull(null_if_missing(name))

    failure_conditions = {
        "null_key": isnull(key),
        "repeated_key": isnotnull("_copies"),
        "bad_time": reduce(lambda acc, x: acc | x, map(is_unparseable, TIME_COLUMNS)),
        "bad_rating": is_unparseable(RATING),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    checked_df = parsed_df.withColumn("reasons", reasons)
    cleaned_cols = {name: to_local_time(f"_{name}", zone) for name in TIME_COLUMNS} | {
        RATING: col(f"_{RATING}")
    }
    return ValidationResult(
        passed=checked_df.filter("reasons = ''")
        .withColumns(cleaned_cols)
        .select(*map(quoted, columns)),
        faulty=checked_df.filter("reasons != ''").select(
            *map(quoted, columns), "reasons"
        ),
    )


def deduplicate_by_key(df: DataFrame, timestamp_col: str = LOGGED) -> DataFrame:
    """Return the latest row for each non-null key, with the key's original row count in `copies`.

    Rows with unparseable timestamps rank last. Ties are broken column by column, ascending with nulls last, so
    the result never depends on row order. Using a plain `min` allows partial aggregation before the shuffle.
    """
    key, *value_cols = map(quoted, df.columns)
    sort_fields = ", ".join(
        f"{name} IS NULL AS _null_{position}, {name}"
        for position, name in enumerate(["_age", *value_cols])
    )
    keyed_df = df.filter(f"{key} IS NOT NULL").withColumn(
        "_age", negative(unix_micros(parse_instant(timestamp_col)))
    )
    latest_df = group_per_key(keyed_df, key).agg(
        F.expr(f"min(struct({sort_fields})) AS _best"), F.expr("count(*) AS copies")
    )
    return latest_df.selectExpr(
        key, *(f"_best.{name}" for name in value_cols), "copies"
    )


def find_orphan_references(
    facts: DataFrame, targets: Mapping[str, TrackedTable]
) -> DataFrame:
    """Return the foreign key values in `facts` that are missing from the current state of their target table.

    `targets` maps each foreign key column to the table it references. `was_deleted` distinguishes keys
    that were deleted from keys that never existed.
    """
    foreign_keys = facts.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, targets))
    )
    references = foreign_keys.unpivot([], None, "column_name", "key").withColumn(
        "uses", lit(1)
    )
    events = [
        key_events(table).withColumn("column_name", lit(name))
        for name, table in targets.items()
    ]
    batch_sql = f"coalesce(int(month), {SNAPSHOT_NUMBER})"
    key_stats = (
        references.unionByName(
            reduce(DataFrame.union, events), allowMissingColumns=True
        )
        .filter("key IS NOT NULL")
        .groupBy("column_name", "key")
        .agg(
            F.expr("count(uses) AS row_count"),
            F.expr(f"max(IF(copies = 1, {batch_sql}, NULL)) AS last_written"),
            F.expr(f"max(IF(copies = 0, {batch_sql}, NULL)) AS last_deleted"),
        )
    )
    return key_stats.filter(
        "row_count > 0 AND (last_written IS NULL OR last_written < last_deleted)"
    ).selectExpr(
        "column_name",
        "key AS missing_value",
        "row_count",
        "last_written IS NOT NULL AS was_deleted",
    )


def profile_columns(table: TrackedTable) -> DataFrame:
    """Compute the row count, null count, exact distinct count and maximum length per column and batch.

    The snapshot has a null `batch_month`. All delta rows are counted, regardless of action.
    """
    column_names = table.snapshot.columns
    string_casts = ", ".join(f"string({quoted(name)})" for name in column_names)
    # Every value is exploded into its own row, so identify columns by position and restore their names at the end.
    value_counts = (
        table.snapshot.unionByName(table.delta, allowMissingColumns=True)
        .selectExpr(
            BATCH_MONTH, f"posexplode(array({string_casts})) AS (position, value)"
        )
        .groupBy(BATCH_MONTH, "position", "value")
        .agg(F.expr("count(*) AS copies"))
    )
    return value_counts.groupBy(
        BATCH_MONTH, get(lit(column_names), "position").alias("column_name")
    ).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("bigint(max(length(value))) AS max_length"),
    )
