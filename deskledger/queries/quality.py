"""Queries that clean the interactions and run data quality checks on the tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskledger.concurrency import run_concurrently
from deskledger.operators import cleaning, key_checks, quality
from deskledger.operators.linking import find_rekeyed_groups
from deskledger.operators.time_losses import profile_timestamp_formats
from deskledger.schemas import (
    AGENTS,
    CATEGORIES,
    CENTERS,
    INTERACTIONS,
    RATING,
    TIME_COLUMNS,
)
from deskledger.scratch import create_scratch_folder
from deskledger.sinks.files import sort_by_key, write_table
from deskledger.sources.parquet_tables import ParquetTables


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the snapshot's four timestamp columns to US Eastern wall-clock time."""
    snapshot = ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    return cleaning.localize_timestamps(
        snapshot.select("interaction_id", *TIME_COLUMNS)
    )


def time_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile timestamp formats in the current interactions to show how many values a refresh converts to null."""
    return profile_timestamp_formats(
        ParquetTables(spark, data_dir).current(INTERACTIONS)
    )


def coerce_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's raw ratings alongside their numeric values."""
    snapshot = ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    return cleaning.coerce_ratings(
        snapshot.selectExpr("interaction_id", f"{RATING} AS rating_text", RATING)
    )


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current interactions as a refresh publishes them: sorted by key, with Eastern times and numeric ratings."""
    return cleaning.clean_interactions(
        sort_by_key(ParquetTables(spark, data_dir).current(INTERACTIONS))
    )


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null keys and duplicate keys in every table, as loaded and after each of its deltas."""
    return key_checks.validate_keys(ParquetTables(spark, data_dir).all_tracked())


def quarantine_bad_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot's cleaned valid rows and quarantine its invalid rows. Returns the quarantined rows."""
    valid, invalid = quality.validate_interactions(
        ParquetTables(spark, data_dir).snapshot(INTERACTIONS)
    )
    output_dir = create_scratch_folder(spark, "screened")
    outputs = {"quarantine": invalid, INTERACTIONS: valid}
    writes = (
        partial(write_table, df, output_dir, name, "parquet")
        for name, df in outputs.items()
    )
    return run_concurrently(spark, writes)[0]


def resolve_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the current interactions by id, keeping the most recently logged row."""
    return quality.deduplicate_by_key(
        ParquetTables(spark, data_dir).current(INTERACTIONS)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find centre, category and agent ids in current interactions with no match in the current dimension tables."""
    tables = ParquetTables(spark, data_dir)
    dimensions = [tables.tracked(name) for name in (CENTERS, CATEGORIES, AGENTS)]
    return quality.find_orphan_references(
        tables.current(INTERACTIONS), {dim.key: dim for dim in dimensions}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every interaction column in the snapshot and in each monthly delta."""
    return quality.profile_columns(ParquetTables(spark, data_dir).tracked(INTERACTIONS))


def rekeyed_interaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of ids that refer to the same interaction."""
    return find_rekeyed_groups(ParquetTables(spark, data_dir).tracked(INTERACTIONS))
