"""Parse interaction string columns into local timestamps and numbers. Also supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnotnull,
    lit,
    raise_error,
    when,
)

from deskledger.functions.names import quoted
from deskledger.functions.numbers import parse_number
from deskledger.functions.text import null_if_missing
from deskledger.functions.times import (
    EASTERN,
    parse_instant,
    expand_short_timestamp,
    to_local_time,
)
from deskledger.operators.relational import with_columns_no_pushdown
from deskledger.schemas import RATING, TIME_COLUMNS


def localize_timestamps(
    df: DataFrame,
    columns: Sequence[str] = TIME_COLUMNS,
    zone: str = EASTERN,
    strict: bool = False,
) -> DataFrame:
    """Convert `columns`, where present, from UTC to wall-clock time in `zone`.

    Unparseable strings become null. With `strict` they fail the job instead, unless they are empty or a
    missing-value marker. Columns that are already `timestamp_ntz` are skipped, so the conversion is
    idempotent.
    """
    source_dtypes = {
        name: dtype
        for name, dtype in df.dtypes
        if name in columns and dtype != "timestamp_ntz"
    }
    df = _cast_to_string(
        df, [name for name, dtype in source_dtypes.items() if dtype != "timestamp"]
    )
    parse = _parse_or_fail if strict else parse_instant
    return df.withColumns(
        {
            name: to_local_time(
                quoted(name) if dtype == "timestamp" else parse(name), zone
            )
            for name, dtype in source_dtypes.items()
        }
    )


def expand_short_timestamp_columns(
    df: DataFrame, columns: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Expand date-only and minute-precision values in string-typed `columns` so they can be parsed."""
    return df.withColumns(
        {
            name: expand_short_timestamp(name)
            for name in columns
            if (name, "string") in df.dtypes
        }
    )


def coerce_ratings(df: DataFrame, column: str = RATING) -> DataFrame:
    """Cast the rating column, if present, to double. Non-numeric values become null."""
    if column not in df.columns:
        return df
    return _cast_to_string(df, [column]).withColumn(column, parse_number(column))


def clean_interactions(
    df: DataFrame, zone: str = EASTERN, strict: bool = False
) -> DataFrame:
    """Convert interactions to their published format: local wall-clock times and numeric ratings."""
    return coerce_ratings(localize_timestamps(df, zone=zone, strict=strict))


def with_instants(df: DataFrame, **source_columns: str) -> DataFrame:
    """Parse string columns into new timestamp columns named by keyword, e.g. `start="interaction_start"`."""
    types = dict(df.dtypes)
    for column in source_columns.values():
        if types[column] != "string":
            raise TypeError(
                f"{column} must be time text as delivered, but it is {types[column]}"
            )
    return with_columns_no_pushdown(
        df, **{name: parse_instant(column) for name, column in source_columns.items()}
    )


def _parse_or_fail(column: str) -> Column:
    raw_value = null_if_missing(column)
    parse_error = raise_error(concat(lit(f"Unreadable time in {column}: "), raw_value))
    return coalesce(parse_instant(column), when(isnotnull(raw_value), parse_error))


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    to_cast = [
        name for name, dtype in df.dtypes if name in columns and dtype != "string"
    ]
    return (
        df.withColumns({name: expr(f"string({quoted(name)})") for name in to_cast})
        if to_cast
        else df
    )
