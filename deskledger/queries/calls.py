"""Call duration, time zone and staffing queries over the current interactions or the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskledger.operators.cleaning import clean_interactions
from deskledger.reports import calls, clocks, estimates, staffing
from deskledger.schemas import AGENTS, CENTERS, INTERACTIONS
from deskledger.sources.parquet_tables import ParquetTables


def post_resolution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current phone calls, longest first, with the minutes between resolution and call end."""
    return calls.post_resolution_gap(
        ParquetTables(spark, data_dir).current(INTERACTIONS)
    )


def survey_gap_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often calls with a post-resolution gap also have a rating, per centre."""
    tables = ParquetTables(spark, data_dir)
    return calls.survey_gap_by_center(
        clean_interactions(tables.current(INTERACTIONS)), tables.current(CENTERS)
    )


def agent_work_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate phone work time (start to resolution) per centre."""
    tables = ParquetTables(spark, data_dir)
    return calls.agent_work_time(tables.current(INTERACTIONS), tables.current(CENTERS))


def longest_calls_per_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's ten longest current phone calls."""
    return calls.longest_calls(ParquetTables(spark, data_dir).current(INTERACTIONS))


def clock_change_gap_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current interaction durations that are wrong in Eastern wall-clock time due to a DST transition."""
    return clocks.find_dst_duration_errors(
        ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    )


def agent_work_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current agents within their home centre by mean phone work time."""
    tables = ParquetTables(spark, data_dir)
    return staffing.agent_work_rank(
        tables.current(INTERACTIONS), tables.current(AGENTS)
    )


def recorded_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot's recorded call durations with its timestamps, per centre."""
    return calls.check_recorded_durations(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )


def call_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone calls in the snapshot that are extremely long for their service category."""
    return calls.call_duration_outliers(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )


def call_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five phone calls per centre and month from the snapshot for manual review."""
    return calls.sample_calls_for_review(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the snapshot's call durations per centre."""
    return estimates.duration_percentiles(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )


def month_shift_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the snapshot's monthly volumes in UTC and Eastern time."""
    return clocks.month_shift_by_zone(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot's load per centre by weekday and hour in Eastern time."""
    return staffing.hourly_load_profile(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per centre and day in the snapshot."""
    return staffing.peak_concurrent_calls(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )


def agent_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's busy time in the snapshot, merging overlapping intervals."""
    return staffing.agent_busy_time(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )
