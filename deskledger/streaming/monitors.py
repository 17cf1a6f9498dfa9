"""Streaming reports and alerts on interactions.

No query sets a watermark, so late rows are always counted and duplicate IDs are detected however far apart
they arrive. Each is a streaming aggregation, so hot keys are partially aggregated before the shuffle, and
each micro-batch writes only the groups that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskledger.functions.times import EASTERN, MICROS_PER_HOUR, to_local_time
from deskledger.operators.cleaning import localize_timestamps, with_instants
from deskledger.operators.relational import join_on_keys
from deskledger.reports.support import (
    REPORT_GROUP_COLUMNS,
    format_report,
    enrich_interactions,
)
from deskledger.schemas import IS_CALL, LOGGED, START
from deskledger.sinks.stored_table import StoredTable
from deskledger.streaming.runtime import LiveTable, start_upserting


def start_support_report(
    interactions: DataFrame,
    centers: DataFrame,
    categories: DataFrame,
    path: str,
    zone: str = EASTERN,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the support report at `path`, with exact distinct counts.

    Structured Streaming doesn't support distinct aggregations. Instead, the state has one entry per group and ID,
    tracking the batch in which it was first seen, and one null-ID entry per group, summing the minutes. Each
    batch increments a group's stored count by its number of new IDs.
    """
    table = StoredTable(interactions.sparkSession, path, REPORT_GROUP_COLUMNS)
    enriched = enrich_interactions(
        localize_timestamps(interactions, [START], zone), centers, categories
    )
    entries = enriched.selectExpr(
        *REPORT_GROUP_COLUMNS,
        "stack(2, interaction_id, NULL, NULL, minutes) AS (id, minutes)",
        # In a stream this is the micro-batch timestamp, which Spark checkpoints and reuses on retry.
        "current_timestamp() AS batch_time",
    )
    state = entries.groupBy(*REPORT_GROUP_COLUMNS, "id").agg(
        expr("min(batch_time) = max(batch_time) AS is_new"),
        expr("sum(minutes) AS minutes"),
    )

    def compute_totals(state_updates: DataFrame) -> DataFrame:
        totals = state_updates.groupBy(*REPORT_GROUP_COLUMNS).agg(
            expr("count_if(is_new AND id IS NOT NULL) AS ids"),
            expr("max(minutes) AS minutes"),
        )
        if table.exists():
            totals = join_on_keys(totals, table.read(), REPORT_GROUP_COLUMNS, "left")
            totals = totals.withColumn(
                "ids", expr("ids + zeroifnull(total_interactions)")
            )
        return format_report(totals)

    return start_upserting(state, table, interval, compute_totals)


def start_key_alerts(
    interactions: DataFrame, path: str, zone: str = EASTERN, interval: str | None = None
) -> LiveTable:
    """Maintain a table of null and duplicate IDs at `path`, with the times each was first and last logged."""
    key_stats = (
        with_instants(interactions, logged=LOGGED)
        .groupBy("interaction_id")
        .agg(
            expr("count(*) AS row_count"),
            to_local_time(F.min("logged"), zone).alias("first_logged"),
            to_local_time(F.max("logged"), zone).alias("last_logged"),
        )
    )
    alerts = key_stats.filter("row_count > 1 OR interaction_id IS NULL").selectExpr(
        "interaction_id",
        "nvl2(interaction_id, 'repeated_key', 'null_key') AS problem",
        "* EXCEPT (interaction_id)",
    )
    return start_upserting(
        alerts,
        StoredTable(interactions.sparkSession, path, ["interaction_id"]),
        interval,
    )


def start_hourly_call_load(
    interactions: DataFrame, path: str, zone: str = EASTERN, interval: str | None = None
) -> LiveTable:
    """Maintain call metrics per centre and UTC hour at `path`, so a local hour repeated by DST stays two rows."""
    calls = with_instants(interactions.filter(IS_CALL), start=START).filter(
        "start IS NOT NULL"
    )
    hour = expr(
        f"timestamp_micros(unix_micros(start) - pmod(unix_micros(start), {MICROS_PER_HOUR})) AS hour"
    )
    hourly_stats = calls.groupBy("contact_center_id", hour).agg(
        expr("count(*) AS calls"),
        expr("avg(call_duration_minutes) AS mean_minutes"),
        expr("max(call_duration_minutes) AS longest_minutes"),
    )
    call_load = hourly_stats.select(
        "contact_center_id",
        to_local_time("hour", "UTC").alias("hour_utc"),
        to_local_time("hour", zone).alias("hour_eastern"),
        "calls",
        "mean_minutes",
        "longest_minutes",
    )
    table = StoredTable(
        interactions.sparkSession, path, ["contact_center_id", "hour_utc"]
    )
    return start_upserting(call_load, table, interval)
