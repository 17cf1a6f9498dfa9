"""Count timestamp values that become null during conversion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, when

from deskledger.functions.names import make_unique_names
from deskledger.functions.text import null_if_missing, null_if_missing_sql
from deskledger.functions.times import (
    EASTERN,
    expand_short_timestamp,
    classify_timestamp_format,
    to_local_time,
)
from deskledger.operators.cleaning import with_instants
from deskledger.schemas import TIME_COLUMNS

TIMESTAMP_FORMATS = ("missing", "standard", "no_seconds", "date_only", "unreadable")


def profile_timestamp_formats(raw_df: DataFrame, zone: str = EASTERN) -> DataFrame:
    """Return the value count and the earliest and latest time in `zone` per timestamp column and format.

    By default, a refresh converts the last three `TIMESTAMP_FORMATS` to null. It can be configured to accept
    `no_seconds` and `date_only`.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in TIME_COLUMNS)
    unpivoted_df = raw_df.selectExpr(
        f"stack({len(TIME_COLUMNS)}, {stack_args}) AS (column_name, text)"
    )
    parsed_df = with_instants(
        unpivoted_df.withColumn("in_full", expand_short_timestamp("text")),
        instant="in_full",
    )
    format_expr = when(isnull(null_if_missing("text")), "missing").when(
        isnull("instant"), "unreadable"
    )
    classified_df = parsed_df.select(
        "column_name",
        format_expr.otherwise(classify_timestamp_format("text")),
        lit(1),
        to_local_time("instant", zone),
    )
    # Add zero-count rows so that formats with no values still appear in the result.
    zero_counts = raw_df.sparkSession.sql(
        f"SELECT explode(array{TIME_COLUMNS}) AS column_name"
    ).selectExpr(
        "*",
        f"explode(array{TIMESTAMP_FORMATS}) AS spelling",
        "0 AS n",
        "CAST(NULL AS timestamp_ntz) AS time",
    )
    metrics = (
        F.sum("n").alias("value_count"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    return (
        zero_counts.union(classified_df)
        .groupBy("column_name", "spelling")
        .agg(*metrics)
    )


class TimestampLossTracker:
    """Counts non-missing timestamps that become null. Metrics are collected during the write, with no extra pass."""

    def __init__(self):
        self._observation: Observation | None = None

    def watch(
        self, df: DataFrame, convert: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return `convert(df)` with an observation that counts lost timestamps. Write the result exactly once."""
        flag_cols = make_unique_names(
            [name for name in TIME_COLUMNS if name in df.columns], reserved=df.columns
        )
        if not flag_cols:
            return convert(df)
        presence_flags = {
            flag: expr(f"{null_if_missing_sql(f'string({name})')} IS NOT NULL")
            for name, flag in flag_cols.items()
        }
        loss_counts = (
            expr(f"count_if({flag} AND {name} IS NULL) AS {name}")
            for name, flag in flag_cols.items()
        )
        self._observation = Observation()
        return (
            convert(df.withColumns(presence_flags))
            .observe(self._observation, *loss_counts)
            .drop(*presence_flags)
        )

    def counts(self) -> dict[str, int]:
        """Return the number of lost timestamps per column. Call this after writing the observed DataFrame."""
        return self._observation.get if self._observation else {}
