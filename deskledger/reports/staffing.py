"""Center and agent workload reports for staffing and coaching. Expects raw interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from deskledger.functions.times import EASTERN, to_local_time
from deskledger.operators.cleaning import with_instants
from deskledger.operators.intervals import (
    summarize_interval_coverage,
    daily_peak_concurrency,
)
from deskledger.operators.ranking import rank_descending
from deskledger.operators.relational import join_on_keys
from deskledger.reports.calls import aggregate_work_time
from deskledger.schemas import END, IS_CALL, RESOLUTION, START


def hourly_load_profile(
    raw_interactions: DataFrame, time_zone: str = EASTERN
) -> DataFrame:
    """Aggregate each center's load by local weekday (1 is Monday) and hour. Window partitions have at most 168 rows."""
    hourly_totals = (
        with_instants(raw_interactions, start=START)
        .filter("start IS NOT NULL")
        .withColumn("start", to_local_time("start", time_zone))
        .groupBy(
            "contact_center_id",
            expr("weekday(start) + 1 AS weekday"),
            expr("hour(start) AS hour"),
        )
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if({IS_CALL}) AS calls"),
            expr(
                f"zeroifnull(sum(IF({IS_CALL}, call_duration_minutes, NULL))) AS call_minutes"
            ),
        )
    )
    center_total = F.sum("row_count").over(Window.partitionBy("contact_center_id"))
    return hourly_totals.withColumn("load_share", try_divide("row_count", center_total))


def peak_concurrent_calls(
    raw_interactions: DataFrame, time_zone: str = EASTERN
) -> DataFrame:
    """Return peak concurrent calls per center and local day, and when each peak was first reached."""
    calls = with_instants(
        raw_interactions.filter(IS_CALL), start=START, end=END
    ).filter("start < end")
    return daily_peak_concurrency(
        calls, "contact_center_id", time_zone
    ).withColumnsRenamed({"starts": "calls", "peak": "peak_calls"})


def agent_busy_time(raw_interactions: DataFrame) -> DataFrame:
    """Compute each agent's busy time across all channels without double-counting overlapping intervals."""
    work_intervals = with_instants(
        raw_interactions.filter("agent_id IS NOT NULL"), start=START, end=RESOLUTION
    )
    return summarize_interval_coverage(work_intervals.filter("start < end"), "agent_id")


def agent_work_rank(raw_interactions: DataFrame, agents: DataFrame) -> DataFrame:
    """Rank `agents` within their home center by mean work time per call, including calls for other centers."""
    home_centers = (
        agents.filter("agent_id IS NOT NULL")
        .select("contact_center_id", "agent_id")
        .distinct()
    )
    work_totals = join_on_keys(
        home_centers, aggregate_work_time(raw_interactions, "agent_id"), ["agent_id"]
    )
    work_averages = work_totals.withColumn(
        "avg_work_minutes", expr("work_minutes / calls")
    )
    return rank_descending(work_averages, ["contact_center_id"], "avg_work_minutes")
