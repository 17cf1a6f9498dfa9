"""Compute interval overlap with a sweep line, partitioned by hour to spread skewed groups across tasks.

Intervals have a group column and `start` and `end` timestamps, with `start < end`. Each hour is swept
independently, counting open intervals relative to the start of the hour. A per-group window over just the
hourly summaries then computes how many intervals were already open when each hour began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_micros, zeroifnull

from deskledger.functions.times import (
    EASTERN,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    to_local_date,
    to_local_time,
)


def _hourly_window(group_column: str) -> WindowSpec:
    return Window.partitionBy(group_column, "hour").orderBy("moment")


def _sweep_hours(intervals_df: DataFrame, group_column: str) -> DataFrame:
    """Return one row per group and interval endpoint, with its `starts`, `net` change and hour-relative `level`."""
    events = "inline(array(struct(unix_micros(start) AS moment, 1 AS step), (unix_micros(end) AS moment, -1 AS step)))"
    endpoints_df = (
        intervals_df.selectExpr(group_column, events)
        .groupBy(group_column, "moment")
        .agg(expr("count_if(step = 1) AS starts"), expr("sum(step) AS net"))
        .withColumn("hour", expr(f"moment - pmod(moment, {MICROS_PER_HOUR})"))
    )
    running_window = _hourly_window(group_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return endpoints_df.withColumn("level", F.sum("net").over(running_window))


def _with_carryover(hourly_df: DataFrame, group_column: str) -> DataFrame:
    """Add `carry`, the number of the group's intervals that are open at the start of the hour."""
    preceding_window = (
        Window.partitionBy(group_column)
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return hourly_df.withColumn(
        "carry", zeroifnull(F.sum("net").over(preceding_window))
    )


def daily_peak_concurrency(
    intervals_df: DataFrame, group_column: str, zone: str = EASTERN
) -> DataFrame:
    """Return the `peak` concurrency and the time it was first reached, per group and local day.

    Concurrency is measured at interval starts, so days without `starts` are omitted. Intervals are
    half-open, `[start, end)`, and those still open from earlier days are counted.
    """
    hourly_df = (
        _sweep_hours(intervals_df, group_column)
        .groupBy(
            group_column,
            "hour",
            to_local_date(timestamp_micros("moment"), zone).alias("day"),
        )
        .agg(
            expr("sum(starts) AS starts"),
            expr("sum(net) AS net"),
            expr(
                "max(IF(starts > 0, struct(level, -moment AS earliness), NULL)) AS best"
            ),
        )
    )
    daily_df = (
        _with_carryover(hourly_df, group_column)
        .filter("starts > 0")
        .groupBy(group_column, "day")
        .agg(
            expr("sum(starts) AS starts"),
            expr("max(struct(best.level + carry AS peak, best.earliness)) AS best"),
        )
    )
    peak_at = to_local_time(expr("timestamp_micros(-best.earliness)"), zone)
    return daily_df.select(
        group_column, "day", "starts", "best.peak", peak_at.alias("peak_at")
    )


def summarize_interval_coverage(
    intervals_df: DataFrame, group_column: str
) -> DataFrame:
    """Return the count and total duration of each group's intervals and of its merged busy periods.

    Overlapping or adjacent intervals merge into one period. Concurrency is never negative, so within an
    hour it can reach zero only at that hour's minimum level. Each hour aggregates the candidate period
    boundaries at that level, which are counted only if `carry + lowest` is zero.
    """
    full_hour_window = _hourly_window(group_column).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_level = F.min(expr("least(level, level - net)")).over(full_hour_window)
    is_period_start = "(net > 0 AND level - net = lowest)"
    is_period_end = "(net < 0 AND level = lowest)"
    decimal_micros = "CAST(moment AS DECIMAL(18, 0))"
    hourly_df = (
        _sweep_hours(intervals_df, group_column)
        .withColumn("lowest", min_level)
        .groupBy(group_column, "hour", "lowest")
        .agg(
            expr("sum(starts) AS starts"),
            expr("sum(net) AS net"),
            expr(f"sum(-net * {decimal_micros}) AS span_micros"),
            expr(f"count_if({is_period_start}) AS periods"),
            expr(
                f"sum((int({is_period_end}) - int({is_period_start})) * {decimal_micros}) AS period_micros"
            ),
        )
    )
    return (
        _with_carryover(hourly_df, group_column)
        .groupBy(group_column)
        .agg(
            expr("sum(starts) AS row_count"),
            expr(f"double(sum(span_micros)) / {MICROS_PER_SECOND} AS summed_seconds"),
            expr("sum(IF(carry + lowest = 0, periods, 0)) AS busy_periods"),
            expr(
                f"double(sum(IF(carry + lowest = 0, period_micros, 0))) / {MICROS_PER_SECOND} AS busy_seconds"
            ),
        )
    )
