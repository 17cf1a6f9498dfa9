"""Refresh many raw feeds in one job, with each feed isolated from the others.

Files are routed by path and header only. Records from valid files are staged once in a scratch table and replayed
for all feeds together, so large feeds are distributed across the cluster and small feeds don't each need a job.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from deskledger.concurrency import run_concurrently
from deskledger.functions.names import catalog_names
from deskledger.functions.times import EASTERN
from deskledger.operators.changes import (
    IS_UPSERT,
    replay_changes,
    with_normalized_actions,
)
from deskledger.operators.cleaning import clean_interactions
from deskledger.operators.key_checks import check_events
from deskledger.operators.relational import join_on_keys
from deskledger.schemas import ACTION, BATCH_MONTH, INTERACTIONS
from deskledger.scratch import ScratchSpace
from deskledger.sinks.catalog import ensure_schema, publish_table
from deskledger.sinks.files import check_format, write_table
from deskledger.sources import feed_records, feeds
from deskledger.sources.column_types import cast_columns
from deskledger.sources.feed_records import FEED_TABLE_KEYS
from deskledger.sources.feeds import IS_DELTA, IS_SNAPSHOT

log = logging.getLogger(__name__)

REPORT_FOLDER = "run_report"
ALL_ROWS = "feed_rows"
ALL_COLUMNS = "feed_columns"

# Table name -> column name -> Spark type.
Layouts = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class FeedRefreshResult:
    """The outputs of a feed refresh, read back lazily.

    tables: the refreshed rows of all valid feeds, by table name, with `feed` as the first column.
    failures: the `feed`, `file_path` and `fault` of each file that caused its feed to fail.
    key_checks: row, null key and duplicate key counts per feed and table, for the snapshot and after each month.
    """

    tables: dict[str, DataFrame]
    failures: DataFrame
    key_checks: DataFrame


@dataclass(frozen=True)
class UndeclaredFeedsResult(FeedRefreshResult):
    """A result that also holds the `rows` and `columns` of every feed's tables. See `refresh_undeclared_feeds`."""

    rows: DataFrame
    columns: DataFrame

    def summary(self) -> DataFrame:
        """Return the schema, output row count, applied delta count and remaining key violations per feed and table."""
        column_defs = "sort_array(collect_list(struct(column_position, column_name || ' ' || column_type AS typed))).typed"
        schemas = self.columns.groupBy(*FEED_TABLE_KEYS).agg(
            expr(f"array_join({column_defs}, ', ') AS typed_columns")
        )
        row_counts = self.rows.groupBy(*FEED_TABLE_KEYS).agg(
            expr("count(*) AS row_count")
        )
        checks = self.key_checks.groupBy(*FEED_TABLE_KEYS).agg(
            expr("count(month) AS deltas_applied"),
            *(
                expr(f"max_by({name}, coalesce(month, '')) AS {name}")
                for name in ("null_key_rows", "duplicate_keys")
            ),
        )
        return (
            schemas.join(row_counts, FEED_TABLE_KEYS, "left")
            .fillna({"row_count": 0})
            .join(checks, FEED_TABLE_KEYS)
        )


def refresh_feeds(
    feed_files: DataFrame,
    output_folder: str,
    layouts: Layouts,
    file_format: str = "parquet",
    catalog_schema: str | None = None,
    zone: str = EASTERN,
) -> FeedRefreshResult:
    """Replay each feed's deltas onto its snapshots and write the declared tables; publish them if a schema is given.

    A table's key is the first column of that feed's snapshot, compared as a string. A feed with an invalid file
    produces no rows.
    """
    writer = _FeedOutputWriter(output_folder, file_format, catalog_schema)
    table_names = catalog_names(layouts)
    with ScratchSpace(feed_files.sparkSession, "feeds") as scratch:
        failures, routed_files = writer.route(feed_files, scratch)
        files = scratch.table(
            feeds.attach_records(routed_files, feed_files).sortWithinPartitions(
                "table_name"
            )
        )

        def refresh_table(table: str) -> DataFrame:
            df = _replay_table_files(
                files.filter(col("table_name") == table), layouts[table]
            )
            return writer.write(
                clean_interactions(df, zone) if table == INTERACTIONS else df,
                table_names[table],
            )

        report_keys = partial(writer.report_keys, check_feed_keys(files), failures)
        key_checks, *outputs = run_concurrently(
            files.sparkSession,
            [report_keys, *(partial(refresh_table, name) for name in layouts)],
        )
    return FeedRefreshResult(dict(zip(layouts, outputs)), failures, key_checks)


def refresh_undeclared_feeds(
    feed_files: DataFrame,
    output_folder: str,
    wide_tables: Sequence[str] = (),
    file_format: str = "parquet",
    catalog_schema: str | None = None,
    zone: str = EASTERN,
) -> UndeclaredFeedsResult:
    """Refresh feeds with no declared schemas, using a single plan regardless of the number of tables and columns.

    Column types are inferred per feed, without loss of precision, before changes are replayed and keys are checked.
    Producers control the table and column names, so the output uses a fixed schema: `feed_rows` holds `feed`,
    `table_name`, `key` and the typed `record` as JSON, and `feed_columns` holds each table's columns and types.
    Each table in `wide_tables` is also written as a regular table that combines all feeds.
    """
    writer = _FeedOutputWriter(output_folder, file_format, catalog_schema)
    with ScratchSpace(feed_files.sparkSession, "feeds") as scratch:
        failures, routed_files = writer.route(feed_files, scratch)
        records = scratch.table(
            feed_records.map_fields_by_header(
                feeds.attach_records(routed_files, feed_files)
            )
        )
        columns_df = writer.write(
            feed_records.infer_column_types(records, feeds.merge_schemas(routed_files)),
            ALL_COLUMNS,
        )
        layouts = scratch.table(feed_records.collect_layouts(columns_df))
        keyed_df = feed_records.normalize_keys(records, layouts)
        snapshot = keyed_df.filter("month IS NULL").drop("month", ACTION)
        delta = keyed_df.filter("month IS NOT NULL").withColumnRenamed(
            "month", BATCH_MONTH
        )
        current_df = replay_changes(
            snapshot.filter("cells IS NOT NULL"), delta, [*FEED_TABLE_KEYS, "key"]
        )
        events = keyed_df.withColumn("copies", _key_row_count("cells IS NULL"))
        write_rows = partial(
            writer.write,
            feed_records.build_typed_records(current_df, layouts, zone),
            ALL_ROWS,
        )
        report_keys = partial(
            writer.report_keys, check_events(events, FEED_TABLE_KEYS), failures
        )
        rows_df, key_checks = run_concurrently(
            records.sparkSession, [write_rows, report_keys]
        )

    def write_wide_table(table: str, output_name: str) -> DataFrame:
        return writer.write(
            feed_records.build_wide_table(rows_df, columns_df, table), output_name
        )

    table_names = catalog_names(wide_tables, reserved=[ALL_ROWS, ALL_COLUMNS])
    outputs = run_concurrently(
        rows_df.sparkSession,
        [partial(write_wide_table, table, name) for table, name in table_names.items()],
    )
    return UndeclaredFeedsResult(
        dict(zip(table_names, outputs)), failures, key_checks, rows_df, columns_df
    )


def check_feed_keys(files: DataFrame) -> DataFrame:
    """Check keys per feed and table, for the snapshot and after each delta. `files` comes from `attach_records`."""
    records = feeds.read_records(
        files, {"key": col("key_column"), ACTION: lit(ACTION)}, keep_empty_files=True
    )
    return check_events(
        with_normalized_actions(records).withColumn(
            "copies", _key_row_count("record_number IS NULL")
        ),
        FEED_TABLE_KEYS,
    )


def _key_row_count(empty_file_condition: str) -> Column:
    return expr(
        f"CASE WHEN {empty_file_condition} THEN NULL WHEN month IS NULL THEN 1 ELSE int({IS_UPSERT}) END"
    )


def _replay_table_files(files: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Replay one table's files and return its current records, cast to the declared types."""
    # Use positional aliases because a header may contain any name. `action` is a data column only in snapshots.
    source_cols = [
        when(expr(IS_SNAPSHOT), name) if name == ACTION else lit(name)
        for name in layout
    ]
    value_cols = {
        f"_value_{position}": source_col
        for position, source_col in enumerate(source_cols)
    }
    batch_files = files.withColumnRenamed("month", BATCH_MONTH)
    records = feeds.read_records(
        batch_files, {"key": col("key_column"), ACTION: lit(ACTION), **value_cols}
    )
    snapshot = records.filter(IS_SNAPSHOT).select("feed", "key", *value_cols)
    delta = records.filter(IS_DELTA).select(
        "feed", "key", *value_cols, ACTION, BATCH_MONTH
    )
    column_names = catalog_names(layout, reserved=["feed"])
    current_df = (
        replay_changes(snapshot, delta, ["feed", "key"])
        .drop("key")
        .toDF("feed", *column_names.values())
    )
    return cast_columns(
        current_df,
        {column_names[column]: spark_type for column, spark_type in layout.items()},
    )


@dataclass(frozen=True)
class _FeedOutputWriter:
    folder: str
    file_format: str
    catalog_schema: str | None

    def route(
        self, feed_files: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Report the invalid files and return them, along with the headers of the valid feeds' mergeable files."""
        check_format(self.file_format)
        if self.catalog_schema:
            ensure_schema(feed_files.sparkSession, self.catalog_schema)
        headers = scratch.table(feeds.parse_headers(feed_files))
        failures = self._report(feeds.find_invalid_files(headers), "failures")
        valid_files = join_on_keys(
            feeds.select_mergeable_files(headers),
            failures.select("feed").distinct(),
            ["feed"],
            "left_anti",
        )
        return failures, scratch.table(valid_files)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        if self.catalog_schema:
            df = publish_table(df, self.catalog_schema, name)
        return write_table(df, self.folder, name, self.file_format)

    def report_keys(self, key_checks: DataFrame, failures: DataFrame) -> DataFrame:
        """Write the detailed key check report. Only totals are logged because there may be millions of feeds."""
        key_checks = self._report(key_checks, "key_checks")
        report_folder = f"{self.folder}/{REPORT_FOLDER}"
        issues = failures.selectExpr("feed", "true AS failed").union(
            key_checks.filter("null_key_rows > 0 OR duplicate_keys > 0").selectExpr(
                "feed", "false"
            )
        )
        failed_count, key_issue_count = (
            issues.distinct()
            .selectExpr("count_if(failed)", "count_if(NOT failed)")
            .first()
        )
        if failed_count:
            log.warning(
                "%d feeds failed; %s/failures.parquet names the files at fault",
                failed_count,
                report_folder,
            )
        if key_issue_count:
            log.warning(
                "%d feeds have null or repeated keys; see %s/key_checks.parquet",
                key_issue_count,
                report_folder,
            )
        return key_checks

    def _report(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{self.folder}/{REPORT_FOLDER}", name, "parquet")
