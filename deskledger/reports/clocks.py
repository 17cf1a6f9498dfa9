"""Effects of local time zone conversion on reported metrics. Expects raw interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskledger.functions.times import (
    EASTERN,
    elapsed_minutes,
    truncate_to_month,
    to_local_time,
    wall_clock_minutes,
    zone_offset,
)
from deskledger.operators.changes import (
    TrackedTable,
    all_versions,
    drop_superseded,
    filter_valid_changes,
)
from deskledger.operators.cleaning import with_instants
from deskledger.schemas import BATCH_MONTH, END, RESOLUTION, START


def month_shift_by_zone(
    raw_interactions: DataFrame, time_zone: str = EASTERN
) -> DataFrame:
    """Compare each center's monthly row counts in UTC and local time, and count the rows that change month."""
    monthly_counts = (
        with_instants(raw_interactions, start=START)
        .filter("start IS NOT NULL")
        .withColumns(
            {
                "utc": truncate_to_month(to_local_time("start", "UTC")),
                "local": truncate_to_month(to_local_time("start", time_zone)),
            }
        )
        .groupBy("contact_center_id", "utc", "local")
        .agg(expr("count(*) AS rows"))
    )
    unpivoted = monthly_counts.selectExpr(
        "contact_center_id",
        "rows",
        "utc != local AS moved",
        "stack(2, utc, true, local, false) AS (month, is_utc)",
    )
    return unpivoted.groupBy("contact_center_id", "month").agg(
        expr("sum(IF(is_utc, rows, 0)) AS utc_rows"),
        expr("sum(IF(is_utc, 0, rows)) AS eastern_rows"),
        expr("sum(IF(moved AND NOT is_utc, rows, 0)) AS moved_in"),
        expr("sum(IF(moved AND is_utc, rows, 0)) AS moved_out"),
    )


def find_dst_duration_errors(
    interactions: TrackedTable, time_zone: str = EASTERN
) -> DataFrame:
    """Find `work` and `gap` intervals in current rows whose wall-clock duration differs from elapsed time.

    Very few intervals cross a DST transition, so they are selected first and deltas are applied only to those rows.
    """
    versions = all_versions(interactions.snapshot, interactions.delta)
    intervals = with_instants(
        versions, start=START, resolution=RESOLUTION, end=END
    ).selectExpr(
        "interaction_id",
        "contact_center_id",
        BATCH_MONTH,
        "stack(2, 'work', start, resolution, 'gap', resolution, end) AS (span, opened, closed)",
    )
    errors = (
        intervals.filter(
            zone_offset("opened", time_zone) != zone_offset("closed", time_zone)
        )
        .withColumn("elapsed_minutes", elapsed_minutes("opened", "closed"))
        .withColumns(
            {name: to_local_time(name, time_zone) for name in ("opened", "closed")}
        )
        .withColumn("wall_minutes", wall_clock_minutes("opened", "closed"))
        .filter("elapsed_minutes != wall_minutes")
    )
    current_errors = drop_superseded(
        errors, filter_valid_changes(interactions.delta), ["interaction_id"]
    )
    return current_errors.drop(BATCH_MONTH, "opened", "closed")
