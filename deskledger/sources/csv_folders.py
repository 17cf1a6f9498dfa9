"""Load a folder of CSV snapshots (`TABLE.csv`) and a folder of deltas (`TABLE_delta_YYYYMM.csv`).

Each path may be a single file or a folder of part files with the same header.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from deskledger.concurrency import run_concurrently
from deskledger.folders import Folder
from deskledger.functions.names import make_unique_names, quoted
from deskledger.operators.changes import (
    TrackedTable,
    all_versions,
    filter_upserts,
    filter_valid_changes,
)
from deskledger.operators.months import (
    FILENAME_MONTH_PATTERN,
    MonthList,
    resolve_months,
)
from deskledger.schemas import ACTION, BATCH_MONTH
from deskledger.scratch import ScratchSpace
from deskledger.sources.column_types import infer_types, cast_columns
from deskledger.sources.csv_files import CsvFiles

log = logging.getLogger(__name__)


def list_csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the name of each `*.csv` directly in `folder` to its path. The extension is case-sensitive."""
    directory = Folder(spark, folder)
    return {
        name: directory / name for name in directory.names() if name.endswith(".csv")
    }


def load_csv_folders(
    spark: SparkSession,
    snapshot_folder: str,
    delta_folder: str,
    months: MonthList = None,
    column_types: Mapping[str, Mapping[str, str]] | None = None,
    scratch: ScratchSpace | None = None,
) -> dict[str, TrackedTable]:
    """Load each snapshot with its deltas for `months`, which defaults to all months found in the file names.

    `column_types` optionally declares Spark types by table and column. The rest are inferred, one type per
    column across the snapshot and its deltas, so that keys match across files. The tables are backed by
    `scratch`, or by default by a temporary folder that lasts until the application ends.
    """
    snapshots = {
        name.removesuffix(".csv"): path
        for name, path in list_csv_files(spark, snapshot_folder).items()
    }
    delta_files = list_csv_files(spark, delta_folder)
    available_months = {
        match[1]
        for name in delta_files
        if (match := re.search(FILENAME_MONTH_PATTERN + "$", name))
    }
    selected_months = resolve_months(months, available_months)
    log.info("Months to apply: %s", ", ".join(selected_months) or "none")
    if not snapshots:
        return {}

    def get_delta_paths(table: str) -> dict[str, str]:
        return {
            month: path
            for month in selected_months
            if (path := delta_files.get(f"{table}_delta_{month}.csv"))
        }

    paths = [
        *snapshots.values(),
        *(path for table in snapshots for path in get_delta_paths(table).values()),
    ]
    files = CsvFiles(spark, paths, scratch or ScratchSpace(spark, "csv"))

    def load_table(table: str) -> TrackedTable:
        return _apply_column_types(
            _build_untyped_table(files, snapshots[table], get_delta_paths(table)),
            (column_types or {}).get(table, {}),
        )

    return dict(
        zip(
            snapshots,
            run_concurrently(
                spark, (partial(load_table, table) for table in snapshots)
            ),
        )
    )


def _build_untyped_table(
    files: CsvFiles, snapshot_path: str, delta_paths: Mapping[str, str]
) -> TrackedTable:
    """Build a table with the snapshot's columns plus any new columns from deltas that contain an upsert."""
    header = files.headers[snapshot_path]
    columns = list(header)
    for path in delta_paths.values():
        for required in (ACTION, header[0]):
            if required not in files.headers[path]:
                raise ValueError(f"{path} has no {required!r} column")
        new_columns = [
            name for name in files.headers[path] if name not in (*columns, ACTION)
        ]
        if (
            new_columns
            and not filter_upserts(files.read([path], {ACTION: ACTION})).isEmpty()
        ):
            columns += new_columns

    # Data columns whose names collide with the two control columns use internal aliases during replay.
    published_names = make_unique_names(columns)
    internal_names = make_unique_names(
        published_names.values(), reserved=[ACTION, BATCH_MONTH]
    )
    aliases = {name: internal_names[published_names[name]] for name in columns}
    return TrackedTable(
        files.read([snapshot_path], {name: aliases[name] for name in header}),
        files.read(
            list(delta_paths.values()),
            aliases | {ACTION: ACTION},
            **{BATCH_MONTH: list(delta_paths)},
        ),
        {alias: name for name, alias in internal_names.items() if alias != name},
    )


def _apply_column_types(
    table: TrackedTable, declared_types: Mapping[str, str]
) -> TrackedTable:
    # Infer types only from values that can affect the table: snapshot rows, upsert rows and delete keys.
    keys = filter_valid_changes(table.delta).select(quoted(table.key))
    values = (
        all_versions(table.snapshot, table.delta)
        .drop(BATCH_MONTH)
        .unionByName(keys, allowMissingColumns=True)
    )
    types = {
        name: declared_types.get(table.published_names.get(name, name))
        for name in values.columns
    }
    types |= infer_types(
        values, [name for name, spark_type in types.items() if spark_type is None]
    )
    return replace(
        table,
        snapshot=cast_columns(table.snapshot, types),
        delta=cast_columns(table.delta, types),
    )
