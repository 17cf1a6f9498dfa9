"""Full refresh: replay deltas onto snapshots, check keys, clean interactions, export and publish.

Each table is rebuilt from its inputs and replaces its previous output only once it is complete, so an
interrupted refresh is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from deskledger.concurrency import DEFAULT_WORKERS, run_concurrently
from deskledger.folders import Folder
from deskledger.functions.names import catalog_names
from deskledger.functions.times import EASTERN
from deskledger.operators.changes import TrackedTable, require_columns
from deskledger.operators.cleaning import (
    clean_interactions,
    coerce_ratings,
    expand_short_timestamp_columns,
)
from deskledger.operators.key_checks import (
    KEY_METRICS,
    LEDGER_METRICS,
    SupersededKeys,
    validate_keys,
)
from deskledger.operators.months import (
    MonthList,
    resolve_months,
    months_in,
    parse_months,
)
from deskledger.operators.time_losses import TimestampLossTracker
from deskledger.plans.answers import write_answers
from deskledger.schemas import ACTION, BATCH_MONTH, INTERACTIONS, RATING
from deskledger.scratch import ScratchSpace
from deskledger.sinks.catalog import ensure_schema, publish_table
from deskledger.sinks.files import (
    check_format,
    export_table,
    read_table,
    sort_by_key,
    get_table_path,
    write_table,
)
from deskledger.sources.csv_folders import load_csv_folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOptions:
    """Advanced refresh settings.

    zone: the time zone of the published local timestamps.
    strict_times: fail on unparseable timestamps instead of publishing null.
    short_times: also accept timestamps without seconds, and parse date-only values as midnight UTC.
    verify: read the written tables back, and fail if their row counts do not match the ledger.
    run_id: identifies this run and its retries. A retry skips tables that are already complete.
    workers: the number of tables to write concurrently.
    on_written: called with each table's name once it is written, for example to notify downstream consumers.
    """

    zone: str = EASTERN
    strict_times: bool = False
    short_times: bool = False
    verify: bool = False
    run_id: str | None = None
    workers: int = DEFAULT_WORKERS
    on_written: Callable[[str], None] | None = None


@dataclass(frozen=True)
class RefreshResult:
    """The outputs of a refresh, read back lazily, and its data quality metrics.

    key_checks: row, null key and duplicate key counts per table, for the snapshot (null month) and after each month.
    ledger: counts of received, ignored, delete, superseded and written records per table and month.
    lost_times: counts of non-missing values that became null, per timestamp column. Empty if a retry skipped the table.
    answers: the report and its answers, if requested.
    """

    tables: dict[str, DataFrame]
    key_checks: DataFrame
    ledger: DataFrame
    lost_times: dict[str, int]
    answers: dict[str, DataFrame]


def refresh_csv_folders(
    spark: SparkSession,
    snapshot_folder: str,
    delta_folder: str,
    output_folder: str,
    months: MonthList = None,
    file_format: str = "csv",
    catalog_schema: str | None = None,
    *,
    column_types: Mapping[str, Mapping[str, str]] | None = None,
    answer_folder: str | None = None,
    options: RefreshOptions = RefreshOptions(),
) -> RefreshResult:
    """Refresh every CSV table in the snapshot folder. See `load_csv_folders` and `refresh_tables`."""
    _validate_request(file_format, catalog_schema, answer_folder)
    if Folder(spark, output_folder).uri() == Folder(spark, snapshot_folder).uri():
        raise ValueError("The output folder must not be the snapshot folder")
    with ScratchSpace(spark, "csv") as scratch:
        tables = load_csv_folders(
            spark, snapshot_folder, delta_folder, months, column_types, scratch
        )
        refresh_kwargs = {"answer_folder": answer_folder, "options": options}
        return refresh_tables(
            spark,
            tables,
            output_folder,
            None,
            file_format,
            catalog_schema,
            **refresh_kwargs,
        )


def refresh_tables(
    spark: SparkSession,
    tables: Mapping[str, TrackedTable],
    output_folder: str,
    months: MonthList = None,
    file_format: str = "csv",
    catalog_schema: str | None = None,
    *,
    answer_folder: str | None = None,
    options: RefreshOptions = RefreshOptions(),
) -> RefreshResult:
    """Apply the selected months to each table and write it, sorted by key, to `output_folder/NAME.FORMAT`.

    The `interactions` table is converted to local timestamps and numeric ratings once, after its last month.
    If `catalog_schema` is set, each table is also published there under a catalog-safe name. If `answer_folder`
    is set too, the report view is created over the published tables and all its answers are written.
    """
    _validate_request(file_format, catalog_schema, answer_folder)
    if not tables:
        raise ValueError("There is no snapshot to refresh")
    if requested_months := parse_months(months):
        tables = {name: table.only(requested_months) for name, table in tables.items()}
    for table in tables.values():
        require_columns(table.delta, [ACTION, BATCH_MONTH, table.key])
    if catalog_schema:
        ensure_schema(spark, catalog_schema)
    writer = _TableWriter(
        output_folder, file_format, catalog_schema, catalog_names(tables), options
    )
    with ScratchSpace(spark, "superseded-keys") as scratch:
        superseded = SupersededKeys(scratch)
        checks = validate_keys(tables, with_ledger=True, superseded=superseded)
        if requested_months:
            _warn_of_missing_months(requested_months, checks)
        current_dfs = {
            name: table.current(wide=True, superseded=superseded.of(name, table))
            for name, table in tables.items()
        }
        write_tasks = [
            partial(writer.finish, name, df) for name, df in current_dfs.items()
        ]
        outputs = dict(
            zip(tables, run_concurrently(spark, write_tasks, options.workers))
        )
        ledger = checks.drop(*KEY_METRICS)
        if options.verify:
            verify_ledger(ledger, outputs)
        answers = {}
        if answer_folder:
            raw_interactions = (
                expand_short_timestamp_columns(current_dfs[INTERACTIONS])
                if options.short_times
                else current_dfs[INTERACTIONS]
            )
            answers = write_answers(
                spark, catalog_schema, answer_folder, file_format, raw_interactions
            )
    return RefreshResult(
        outputs,
        checks.drop(*LEDGER_METRICS),
        ledger,
        writer.lost_times.counts(),
        answers,
    )


def verify_ledger(ledger: DataFrame, outputs: Mapping[str, DataFrame]) -> None:
    """Reconcile output row counts with the ledger. If any differ, raise an error listing every mismatch."""
    expected = dict(ledger.groupBy("table_name").sum("rows_written").collect())
    row_counts = zip(
        outputs,
        run_concurrently(ledger.sparkSession, [df.count for df in outputs.values()]),
    )
    mismatches = [
        f"{name} has {n} rows, not {expected[name]}"
        for name, n in row_counts
        if n != expected[name]
    ]
    if mismatches:
        raise RuntimeError(
            f"The output doesn't match the ledger: {'; '.join(mismatches)}"
        )
    log.info("All %d written tables match the ledger", len(outputs))


def _warn_of_missing_months(requested_months: list[str], checks: DataFrame) -> None:
    """Warn about requested months with no records. The key checks cover every non-empty month, so no delta is read."""
    resolve_months(
        requested_months,
        months_in(checks.selectExpr(f"month AS {BATCH_MONTH}").dropna()),
    )


def _validate_request(
    file_format: str, catalog_schema: str | None, answer_folder: str | None
) -> None:
    check_format(file_format)
    if answer_folder and not catalog_schema:
        raise ValueError(
            "The report is a view over published tables, so its answers need a catalog schema"
        )


@dataclass(frozen=True)
class _TableWriter:
    folder: str
    file_format: str
    catalog_schema: str | None
    catalog_names: Mapping[str, str]
    options: RefreshOptions
    lost_times: TimestampLossTracker = field(default_factory=TimestampLossTracker)

    def finish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table unless it has this run's completion marker. Overwriting a table removes its marker."""
        spark = df.sparkSession
        table_folder = Folder(
            spark, get_table_path(self.folder, name, self.file_format)
        )
        marker = (
            self.options.run_id and f"_FINISHED_{quote(self.options.run_id, safe='')}"
        )
        if marker and table_folder.holds(marker):
            log.info("%s is finished already in run %s", name, self.options.run_id)
            typed_df = self._convert(df) if name == INTERACTIONS else df
            return read_table(
                spark, self.folder, name, self.file_format, typed_df.schema
            )
        output_df = self._write(name, df)
        if marker:
            table_folder.create_text(marker, "")
        log.info("%s is written to %s", name, table_folder.path)
        if name == INTERACTIONS:
            for column, count in self.lost_times.counts().items():
                level = logging.WARNING if count else logging.INFO
                log.log(level, "%s: %d unreadable times became null", column, count)
        if self.options.on_written:
            self.options.on_written(name)
        return output_df

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        if self.catalog_schema:
            # The rating column is numeric in every catalog table that has it.
            typed_df = (
                self._clean(name, df) if name == INTERACTIONS else coerce_ratings(df)
            )
            published_df = publish_table(
                typed_df, self.catalog_schema, self.catalog_names[name]
            )
            if name == INTERACTIONS or RATING not in df.columns:
                return export_table(published_df, self.folder, name, self.file_format)
        # Clean after sorting; otherwise the sort's sampling pass would cause every timestamp to be parsed twice.
        return write_table(
            self._clean(name, sort_by_key(df)), self.folder, name, self.file_format
        )

    def _clean(self, name: str, df: DataFrame) -> DataFrame:
        return self.lost_times.watch(df, self._convert) if name == INTERACTIONS else df

    def _convert(self, interactions: DataFrame) -> DataFrame:
        normalized_df = (
            expand_short_timestamp_columns(interactions)
            if self.options.short_times
            else interactions
        )
        return clean_interactions(
            normalized_df, self.options.zone, self.options.strict_times
        )
