"""The support report over the current tables, and the queries derived from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskledger.concurrency import run_concurrently
from deskledger.operators.changes import all_versions
from deskledger.operators.cleaning import clean_interactions, localize_timestamps
from deskledger.reports import estimates, satisfaction, support
from deskledger.schemas import CATEGORIES, CENTERS, INTERACTIONS, START
from deskledger.scratch import create_scratch_folder
from deskledger.sinks.catalog import publish_table, create_scratch_schema
from deskledger.sources.parquet_tables import ParquetTables


def _load_report_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = ParquetTables(spark, data_dir)
    interactions = localize_timestamps(tables.current(INTERACTIONS), [START])
    return interactions, tables.current(CENTERS), tables.current(CATEGORIES)


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.build_support_report(*_load_report_tables(spark, data_dir))


def support_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three refreshed tables, define the report as a view over them, and read the view."""
    tables = ParquetTables(spark, data_dir)
    schema = create_scratch_schema(spark)

    def publish(table_name: str) -> None:
        df = tables.current(table_name)
        publish_table(
            clean_interactions(df) if table_name == INTERACTIONS else df,
            schema,
            table_name,
        )

    run_concurrently(
        spark,
        (
            partial(publish, table_name)
            for table_name in (INTERACTIONS, CENTERS, CATEGORIES)
        ),
    )
    return support.create_report_view(spark, schema)


def quarter_center_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions per contact center for the first quarter of each year."""
    return support.quarter_center_totals(_report(spark, data_dir))


def monthly_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by interaction volume, highest first."""
    return support.monthly_volume_rank(_report(spark, data_dir))


def call_duration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contact centers by mean call duration, longest first."""
    return support.call_duration_rank(_report(spark, data_dir))


def center_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each center's monthly volume with month-over-month and year-over-year changes."""
    return support.center_monthly_trend(_report(spark, data_dir))


def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distinct interaction counts by quarter, center and department."""
    return support.report_subtotals(*_load_report_tables(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report's monthly totals against the interactions fact table."""
    return support.reconcile_report(*_load_report_tables(spark, data_dir))


def report_with_historic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using the center names and departments in effect in each month."""
    tables = ParquetTables(spark, data_dir)
    centers, categories = support.materialize_dimension_histories(
        tables.tracked(CENTERS), tables.tracked(CATEGORIES)
    )
    return support.build_support_report(
        localize_timestamps(tables.current(INTERACTIONS), [START]), centers, categories
    )


def satisfaction_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating coverage and mean satisfaction per month and department."""
    tables = ParquetTables(spark, data_dir)
    cleaned_interactions = clean_interactions(tables.current(INTERACTIONS))
    return satisfaction.satisfaction_by_department(
        cleaned_interactions, tables.current(CATEGORIES)
    )


def approx_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with approximate distinct counts, for dashboards over very large histories."""
    return estimates.approximate_report(*_load_report_tables(spark, data_dir))


def approx_ids_ever_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per batch, then merge them to estimate distinct IDs per center and quarter."""
    table = ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    path = create_scratch_folder(spark, "id-summaries")
    estimates.write_id_sketches(all_versions(table.snapshot, table.delta), path)
    return estimates.estimate_distinct_ids(spark, path)
