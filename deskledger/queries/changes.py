"""Queries that apply the monthly deltas and audit their effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskledger.operators import audits, changes
from deskledger.operators.diffs import diff_since_snapshot
from deskledger.operators.months import MonthList, filter_by_months, select_months
from deskledger.schemas import AGENTS, BATCH_MONTH, INTERACTIONS
from deskledger.scratch import create_scratch_folder
from deskledger.sinks.files import write_table
from deskledger.sources.parquet_tables import ParquetTables


def replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current interactions by applying every monthly delta to the snapshot."""
    return ParquetTables(spark, data_dir).current(INTERACTIONS)


def apply_changes(
    spark: SparkSession, data_dir: str, *, month: str = "202503"
) -> DataFrame:
    """Apply one month's delta to the interactions snapshot."""
    table = ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    return changes.apply_changes(
        table.snapshot, filter_by_months(table.delta, [month]).drop(BATCH_MONTH)
    )


def replay_selected_months(
    spark: SparkSession, data_dir: str, *, months: MonthList = "202506,202502,202505"
) -> DataFrame:
    """Apply only the listed months' deltas to the interactions snapshot, oldest first."""
    table = ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    return changes.replay_changes(table.snapshot, select_months(table.delta, months))


def schema_drift_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current agents, merging deltas whose schema adds `work_mode` and omits `desk_code`."""
    return ParquetTables(spark, data_dir).current(AGENTS)


def compact_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all interaction deltas into one net delta, then write and return it."""
    net_delta = changes.compact_deltas(
        ParquetTables(spark, data_dir).delta(INTERACTIONS), ["interaction_id"]
    )
    return write_table(
        net_delta,
        create_scratch_folder(spark, "net-delta"),
        "interactions_delta",
        "parquet",
    )


def interaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history: every interaction version with its validity period."""
    history = changes.change_history(
        ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    )
    return write_table(
        history,
        create_scratch_folder(spark, "history"),
        "interaction_history",
        "parquet",
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions that were added, removed or changed since the snapshot."""
    return diff_since_snapshot(ParquetTables(spark, data_dir).tracked(INTERACTIONS))


def delta_effect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the actual effect of each monthly delta on the interactions."""
    return audits.summarize_delta_effects(
        ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    )


def delta_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interactions with multiple upserts, or both an upsert and a delete, in one monthly delta."""
    return audits.find_delta_conflicts(
        ParquetTables(spark, data_dir).delta(INTERACTIONS), "interaction_id"
    )


def late_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many months late interaction inserts and updates arrive."""
    return audits.summarize_late_changes(
        ParquetTables(spark, data_dir).delta(INTERACTIONS)
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each delta restated previously reported monthly totals."""
    return audits.compute_restatements(
        ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    )
