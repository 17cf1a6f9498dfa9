"""Queries that read and refresh the raw CSV feeds in `feed_files`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskledger.plans.feed_refresh import (
    check_feed_keys,
    refresh_feeds,
    refresh_undeclared_feeds,
)
from deskledger.schemas import CATEGORIES, CENTERS, INTERACTIONS, SNAPSHOT_COLUMNS
from deskledger.scratch import materialize, create_scratch_folder
from deskledger.sinks.catalog import create_scratch_schema
from deskledger.sources import feeds
from deskledger.sources.parquet_tables import ParquetTables

# External help desks use their own agent id formats and may record fractional minutes.
FEED_LAYOUTS = {
    INTERACTIONS: SNAPSHOT_COLUMNS[INTERACTIONS]
    | {"call_duration_minutes": "double", "agent_id": "string"},
    CENTERS: SNAPSHOT_COLUMNS[CENTERS],
    CATEGORIES: SNAPSHOT_COLUMNS[CATEGORIES],
}


def _load_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_files(ParquetTables(spark, data_dir).feed_files())


def _load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        feeds.parse_headers(ParquetTables(spark, data_dir).feed_files()), "feed-headers"
    )


def csv_folder_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot and delta file that a refresh loads, reporting its size or flagging it as malformed."""
    return feeds.list_tables(_load_parsed_files(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feeds' interaction snapshots into one table, regardless of header order and content."""
    return feeds.scan_snapshots(
        _load_parsed_files(spark, data_dir), INTERACTIONS, FEED_LAYOUTS[INTERACTIONS]
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to expose type mismatches between snapshots and deltas."""
    return feeds.infer_file_types(_load_parsed_files(spark, data_dir))


def discover_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months found in each feed's delta file names."""
    return feeds.discover_months(ParquetTables(spark, data_dir).feed_files())


def route_delta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delta file's table and month, and whether a refresh applies it, skips it or fails on it."""
    routed = feeds.route_deltas(_load_headers(spark, data_dir))
    return routed.select("file_path", "feed", "month", "table_name", "status")


def merged_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each feed's tables after merging deltas, with the month that introduced each."""
    return feeds.merge_schemas(
        feeds.select_mergeable_files(_load_headers(spark, data_dir))
    )


def feed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that would fail their feed's refresh, so they can be returned to the provider beforehand."""
    return feeds.find_invalid_files(_load_headers(spark, data_dir))


def feed_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null keys and duplicate keys in each feed's tables, as loaded and after each applied delta."""
    routed = feeds.select_mergeable_files(_load_headers(spark, data_dir))
    return check_feed_keys(
        feeds.attach_records(routed, ParquetTables(spark, data_dir).feed_files())
    )


def etl_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every feed's interactions, centres and categories. Returns the written interactions."""
    feed_files = ParquetTables(spark, data_dir).feed_files()
    result = refresh_feeds(
        feed_files, create_scratch_folder(spark, "feeds"), FEED_LAYOUTS
    )
    return result.tables[INTERACTIONS].drop("agent_id", "notes")


def etl_any_table_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, write and publish all tables found in the feeds, without declared schemas.

    Returns one row per valid feed and table: the published columns with their inferred types, the output
    row count, and the applied deltas and remaining key violations reported by the key checks.
    """
    feed_files = ParquetTables(spark, data_dir).feed_files()
    output_dir = create_scratch_folder(spark, "feeds")
    schema = create_scratch_schema(spark)
    return refresh_undeclared_feeds(
        feed_files, output_dir, catalog_schema=schema
    ).summary()
