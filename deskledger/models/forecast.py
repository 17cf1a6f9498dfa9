"""Forecast daily interaction volume per contact center as a weekly level times a day-of-week profile.

Both are exponentially weighted means over a center's full history. Low-volume centers are noisy, so their
recent trend and day-of-week profile are shrunk toward the pooled estimates across all centers; the more rows
a center has, the less shrinkage applies. A center with less than a week of history uses the pooled profile
only. Isolated spikes, such as those caused by an outage or a repeatedly loaded file, are down-weighted.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from deskledger.functions.times import EASTERN, to_local_date
from deskledger.operators.cleaning import with_instants
from deskledger.schemas import START
from deskledger.scratch import materialize

# Weekly decay factors for the recent and long-run means.
_RECENT_DECAY, _LONG_RUN_DECAY = 0.7, 0.95
# Weekly row counts at which a center's own trend and profile get the same weight as the pooled estimates.
_OWN_TREND_ROWS, _OWN_PROFILE_ROWS = 500, 200

# A day is down-weighted if its volume exceeds 2 * nearby + 5, where nearby is the max of other days within 35 days.
_NEARBY_DAYS, _PLAUSIBLE = 35, "2 * nearby + 5"

_WEEKDAYS = range(7)


def forecast_daily_volume(
    raw_df: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    zone: str = EASTERN,
) -> DataFrame:
    """Return daily `actual` and `forecast` through `end_date` for each center with history before `start_date`."""
    df = with_instants(
        raw_df.filter("contact_center_id IS NOT NULL"), start=START
    ).filter("start IS NOT NULL")
    grouped = df.groupBy("contact_center_id", to_local_date("start", zone).alias("day"))
    daily_df = materialize(grouped.agg(expr("count(*) AS actual")), "daily-volume")
    history_df = daily_df.withColumn(
        "days_back", expr(f"datediff(DATE '{start_date}', day)")
    ).filter("days_back > 0")
    center_means_df = _weekly_means(_smooth_spikes(history_df), start_date)

    recent, long_run, *weekday_means = center_means_df.selectExpr(
        "sum(recent)",
        "sum(long_run)",
        *(f"zeroifnull(sum(weekdays[{weekday}]))" for weekday in _WEEKDAYS),
    ).first()
    pooled_estimates = {
        "shared_trend": lit(recent / long_run if long_run else 0.0),
        "shared_profile": lit(
            [
                mean / sum(weekday_means) if any(weekday_means) else 1 / 7
                for mean in weekday_means
            ]
        ),
    }
    level = f"long_run * (recent + {_OWN_TREND_ROWS} * shared_trend) / (long_run + {_OWN_TREND_ROWS})"
    day_share = f"""(weekdays[weekday(day)] + {_OWN_PROFILE_ROWS} * shared_profile[weekday(day)])
        / aggregate(weekdays, double({_OWN_PROFILE_ROWS}), (total, mean) -> total + mean)"""
    horizon = f"explode(sequence(0, {(end_date - start_date).days})) AS ahead"
    return (
        center_means_df.withColumns(pooled_estimates)
        .selectExpr("*", horizon)
        .withColumn("day", expr(f"date_add(DATE '{start_date}', ahead)"))
        .join(daily_df, ["contact_center_id", "day"], "left")
        .selectExpr(
            "contact_center_id",
            "day",
            "zeroifnull(actual) AS actual",
            f"{level} * {day_share} AS forecast",
        )
    )


def _smooth_spikes(history_df: DataFrame) -> DataFrame:
    """Shrink outlier days toward the maximum of their neighbors. Recurring peaks are preserved."""
    window = Window.partitionBy("contact_center_id").orderBy("days_back")
    maxima = (
        F.max("actual").over(window.rangeBetween(*frame))
        for frame in ((-_NEARBY_DAYS, -1), (1, _NEARBY_DAYS))
    )
    # A center that opened on the last day of history has no neighboring days to compare against.
    is_only_day = F.max("days_back").over(Window.partitionBy("contact_center_id")) == 1
    nearby = when(is_only_day, col("actual")).otherwise(greatest(*maxima, lit(0)))
    weight = f"least(1, power(({_PLAUSIBLE}) / actual, 2))"
    return history_df.withColumn("nearby", nearby).withColumn(
        "actual", expr(f"nearby + {weight} * (actual - nearby)")
    )


def _weekly_means(history_df: DataFrame, start_date: datetime.date) -> DataFrame:
    """Compute each center's `recent` and `long_run` weekly volume and its long-run day-of-week means.

    The day-of-week means are zero until the center has a full week of history.
    """

    def ewma_sql(decay: float, weeks: str, value: str = "actual") -> str:
        """Build SQL for an exponentially weighted mean, prorating the weight of a partial week."""
        oldest_weight = f"power({decay}, floor({weeks}))"
        total_weight = (
            f"(1 - {oldest_weight}) / (1 - {decay}) + {oldest_weight} * ({weeks} % 1)"
        )
        return (
            f"sum({value} * power({decay}, (days_back - 1) DIV 7)) / ({total_weight})"
        )

    def weekday_mean_sql(weekday: int) -> str:
        days_since_last = (start_date.weekday() - weekday - 1) % 7 + 1
        occurrences = f"((max(days_back) - {days_since_last}) DIV 7 + 1)"
        center_mean = ewma_sql(
            _LONG_RUN_DECAY, occurrences, f"IF(weekday(day) = {weekday}, actual, 0)"
        )
        return f"IF(max(days_back) < 7, 0, {center_mean})"

    return history_df.groupBy("contact_center_id").agg(
        expr(f"{ewma_sql(_RECENT_DECAY, '(max(days_back) / 7)')} AS recent"),
        expr(f"{ewma_sql(_LONG_RUN_DECAY, '(max(days_back) / 7)')} AS long_run"),
        expr(f"array({', '.join(map(weekday_mean_sql, _WEEKDAYS))}) AS weekdays"),
    )
