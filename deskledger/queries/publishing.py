"""Queries that export and publish refreshed tables and incrementally update stored copies."""

from __future__ import annotations

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from deskledger.operators.changes import SNAPSHOT_MONTH
from deskledger.operators.cleaning import clean_interactions
from deskledger.operators.key_checks import count_rows_per_key
from deskledger.operators.months import MonthList, months_in
from deskledger.plans.answers import unpivot_answers
from deskledger.plans.incremental import MonthlyTable
from deskledger.plans.refresh import RefreshOptions, refresh_tables
from deskledger.plans.stored_report import StoredReport
from deskledger.reports.support import REPORT_VIEW
from deskledger.schemas import CATEGORIES, CENTERS, INTERACTIONS, RATING, START
from deskledger.scratch import create_scratch_folder
from deskledger.sinks.catalog import qualify_name, create_scratch_schema
from deskledger.sinks.files import sort_by_key, with_row_positions, write_table
from deskledger.sources.parquet_tables import ParquetTables


def _export_snapshot(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    cleaned = clean_interactions(
        sort_by_key(ParquetTables(spark, data_dir).snapshot(INTERACTIONS))
    )
    return write_table(
        cleaned, create_scratch_folder(spark, "export"), INTERACTIONS, file_format
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned interactions snapshot as CSV in key order, and read it back."""
    return _export_snapshot(spark, data_dir, "csv")


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned interactions snapshot as JSON records in key order, and read it back."""
    return _export_snapshot(spark, data_dir, "json")


def export_parquet_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned interactions snapshot as Parquet, and read it back with row numbers in stored order."""
    return with_row_positions(_export_snapshot(spark, data_dir, "parquet"))


def etl_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, write and publish all four tables. Returns control totals for the catalog tables."""
    tables = ParquetTables(spark, data_dir).all_tracked()
    schema = create_scratch_schema(spark)
    refresh_tables(
        spark, tables, create_scratch_folder(spark, "refresh"), catalog_schema=schema
    )
    totals = (
        _compute_control_totals(name, spark.table(qualify_name(schema, name)))
        for name in tables
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), totals
    )


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    key = df.columns[0]
    counts = {"row_count": "count(*)", "null_key_rows": f"count_if({key} IS NULL)"}
    measures = {}
    if name == INTERACTIONS:
        measures = {
            "first_start": f"min({START})",
            "last_start": f"max({START})",
            "mean_rating": f"avg({RATING})",
        }
    totals = df.agg(
        *(F.expr(expr).alias(alias) for alias, expr in (counts | measures).items())
    )
    # Compute the distinct count separately; in a combined aggregate, every other total would be shuffled per key.
    distinct_keys = df.agg(count_distinct(key)).scalar()
    return totals.select(
        lit(name).alias("table_name"),
        *counts,
        distinct_keys.alias("distinct_keys"),
        *measures,
    )


def etl_refresh_and_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and publish the tables, create the report view and write its answers. Returns unpivoted measures."""
    tables = ParquetTables(spark, data_dir).all_tracked()
    schema = create_scratch_schema(spark)
    output_dir = create_scratch_folder(spark, "refresh")
    answers = refresh_tables(
        spark,
        tables,
        output_dir,
        catalog_schema=schema,
        answer_folder=f"{output_dir}/answers",
    ).answers
    detail_reports = REPORT_VIEW, "post_resolution_gap"
    return unpivot_answers(
        {
            question: df
            for question, df in answers.items()
            if question not in detail_reports
        }
    )


class _SimulatedOutage(Exception):
    """Raised to simulate an outage between two table writes during a refresh."""


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, *, earlier_months: MonthList = "202502"
) -> DataFrame:
    """Exercise failure recovery: interrupt a full refresh while it overwrites an earlier one, then restart it.

    Returns the row count for every key in the written tables.
    """
    tables = ParquetTables(spark, data_dir).all_tracked()
    output_dir = create_scratch_folder(spark, "restart")
    refresh_tables(spark, tables, output_dir, earlier_months, "parquet")
    failures = iter([_SimulatedOutage()])

    def fail_once(_table: str) -> None:
        if failure := next(failures, None):
            raise failure

    options = RefreshOptions(run_id="drill", workers=2, on_written=fail_once)
    refresh = partial(
        refresh_tables,
        spark,
        tables,
        output_dir,
        file_format="parquet",
        options=options,
    )
    with suppress(_SimulatedOutage):
        refresh()
    return count_rows_per_key(refresh().tables)


def incremental_month_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the interaction deltas into a stored table, one run per month, and return that table.

    The oldest month is then resubmitted to simulate a duplicate delivery, and is skipped.
    """
    source = ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    path = create_scratch_folder(spark, "monthly")
    table = MonthlyTable(spark, path, source.key)
    table.load_snapshot(source.snapshot)
    months = months_in(source.delta)
    for month in months + months[:1]:
        table.merge(source.delta, [month])
    return table.read()


def backfill_late_month(
    spark: SparkSession, data_dir: str, *, late_month: str = "202503"
) -> DataFrame:
    """Store the interactions without `late_month`, backfill that month, and return the resulting changes."""
    source = ParquetTables(spark, data_dir).tracked(INTERACTIONS)
    path = create_scratch_folder(spark, "monthly")
    table = MonthlyTable(spark, path, source.key)
    table.load_snapshot(source.snapshot)
    table.merge(source.delta, set(months_in(source.delta)) - {late_month})
    return table.backfill(source.delta, late_month)


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the support report as of the second-latest month, apply the latest month, and return the changes."""
    tables = ParquetTables(spark, data_dir)
    sources = [tables.tracked(name) for name in (INTERACTIONS, CENTERS, CATEGORIES)]
    *_, previous, latest = [
        SNAPSHOT_MONTH,
        SNAPSHOT_MONTH,
        *months_in(*(source.delta for source in sources)),
    ]
    report = StoredReport(create_scratch_folder(spark, "report"), *sources)
    report.load(previous)
    return report.advance(latest)
