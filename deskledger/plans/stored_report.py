"""Incremental maintenance of the materialized support report.

An id's contribution to the report depends only on its own rows and their dimension attributes, so even the
distinct counts can be adjusted per id. An update finds the ids affected by new fact or dimension changes,
subtracts their old contributions and adds their new ones. No other interaction is shuffled for aggregation.
The snapshot is scanned once, plus a second scan of three columns if a centre or category has changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from deskledger.concurrency import run_concurrently
from deskledger.operators.changes import (
    SNAPSHOT_MONTH,
    TrackedTable,
    all_versions,
    drop_superseded,
    filter_valid_changes,
)
from deskledger.operators.cleaning import localize_timestamps
from deskledger.operators.months import months_in, filter_by_months
from deskledger.operators.relational import join_on_keys
from deskledger.reports.support import (
    REPORT_GROUP_COLUMNS,
    REPORT_MEASURE_COLUMNS,
    format_report,
    enrich_interactions,
)
from deskledger.schemas import BATCH_MONTH, START
from deskledger.scratch import ScratchSpace, materialize
from deskledger.sinks.stored_table import StoredTable, with_version

# Metrics stored per group. The last two determine when its minutes become null and when the group is deleted.
_AGGREGATIONS = {
    "ids": "count(DISTINCT interaction_id)",
    "minutes": "zeroifnull(sum(minutes))",
    "timed_rows": "count(minutes)",
    "paired_rows": "count(*)",
}

# Applied months per table (interactions, centres, categories). A month can arrive late for just one table.
Months = Sequence[Sequence[str]]


class StoredReport:
    """The support report stored at `path`, built from three tables whose monthly deltas may arrive out of order."""

    def __init__(
        self,
        path: str,
        interactions: TrackedTable,
        centers: TrackedTable,
        categories: TrackedTable,
    ):
        self.stored = StoredTable(
            interactions.snapshot.sparkSession, path, REPORT_GROUP_COLUMNS
        )
        self.tables = (interactions, centers, categories)

    def read(self) -> DataFrame:
        return _format_report(self.stored.read())

    def load(self, month: str) -> None:
        """Write the initial report with all deltas up to `month` applied, unless a report already exists."""
        months = self._delivered(month)
        interactions, *dimensions = (
            table.only(batches).current() for table, batches in zip(self.tables, months)
        )
        enriched = enrich_interactions(
            localize_timestamps(interactions, [START]), *dimensions
        )
        self.stored.create(
            _aggregate_metrics(enriched, *REPORT_GROUP_COLUMNS),
            0,
            {"months": months, "revision": 0},
        )

    def advance(self, month: str) -> DataFrame:
        """Apply pending deltas up to `month` to the stored report. This operation is idempotent.

        A late-arriving month is applied as if it had arrived in order. Previously applied deltas must still
        be available. Returns the changed groups with their new totals and a `change` column: `insert`,
        `update` or `delete`.
        """
        metadata = self.stored.notes()
        applied = metadata["months"]
        revision = metadata["revision"] + 1
        target = []
        for processed, available in zip(applied, self._delivered()):
            if missing := sorted(set(processed) - set(available)):
                raise ValueError(
                    f"The stored report includes deltas of {', '.join(missing)} that are no longer given"
                )
            target.append(
                [batch for batch in available if batch <= month or batch in processed]
            )

        existing = self.stored.read().withColumnsRenamed(
            {name: f"old_{name}" for name in _AGGREGATIONS}
        )
        with ScratchSpace(self.stored.spark, "report-update") as scratch:
            groups = join_on_keys(
                self._corrections(applied, target, scratch),
                existing,
                REPORT_GROUP_COLUMNS,
                "left",
            )
            groups = groups.withColumns(
                {
                    name: F.expr(f"{name} + zeroifnull(old_{name})")
                    for name in _AGGREGATIONS
                }
            )
            groups = materialize(groups, "report-changes")
        if target != applied:
            changes = with_version(
                groups.select(*REPORT_GROUP_COLUMNS, *_AGGREGATIONS),
                revision,
                "paired_rows = 0",
            )
            self.stored.merge(changes, {"months": target, "revision": revision})
        change_sql = """CASE WHEN old_ids IS NULL THEN 'insert' WHEN paired_rows = 0 THEN 'delete'
            WHEN (ids, minutes, timed_rows > 0) != (old_ids, old_minutes, old_timed_rows > 0) THEN 'update' END"""
        changed = _format_report(
            groups.withColumn("change", F.expr(change_sql)).filter(
                "change IS NOT NULL"
            ),
            "change",
        )
        return changed.withColumns(
            {
                name: F.expr(f"IF(change = 'delete', NULL, {name})")
                for name in REPORT_MEASURE_COLUMNS
            }
        )

    def _delivered(self, max_month: str | None = None) -> list[list[str]]:
        table_months = run_concurrently(
            self.stored.spark,
            [partial(months_in, table.delta) for table in self.tables],
        )
        return [
            [month for month in months if max_month is None or month <= max_month]
            for months in table_months
        ]

    def _corrections(
        self, before: Months, after: Months, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the metric differences (`after` months minus `before` months) for each changed group."""
        interactions, *dimensions = self.tables
        lookups = [
            self._affected_ids(before, after),
            *map(_before_and_after_states, dimensions, before[1:], after[1:]),
        ]
        ids, *dim_states = run_concurrently(
            self.stored.spark, [partial(scratch.table, lookup) for lookup in lookups]
        )
        sources = interactions.snapshot, interactions.delta
        affected = TrackedTable(
            *(join_on_keys(df, ids, ids.columns, "left_semi") for df in sources)
        )
        facts = localize_timestamps(
            _before_and_after_states(affected, before[0], after[0]), [START]
        )
        metrics = _aggregate_metrics(
            enrich_interactions(facts, *dim_states, also_by=["sign"]),
            *REPORT_GROUP_COLUMNS,
            "sign",
        )
        differences = (
            F.expr(f"sum(sign * {name}) AS {name}") for name in _AGGREGATIONS
        )
        corrections = metrics.groupBy(*REPORT_GROUP_COLUMNS).agg(*differences)
        return corrections.filter(" OR ".join(f"{name} != 0" for name in _AGGREGATIONS))

    def _affected_ids(self, before: Months, after: Months) -> DataFrame:
        (interactions, new_months), *dimensions = (
            (t, set(new) - set(old)) for t, old, new in zip(self.tables, before, after)
        )
        ids = filter_valid_changes(
            filter_by_months(interactions.delta, new_months)
        ).select(interactions.key)
        changed_dimensions = [
            table.only(months) for table, months in dimensions if months
        ]
        if changed_dimensions:
            versions = all_versions(interactions.snapshot, interactions.delta)
            for table in changed_dimensions:
                changed_keys = (
                    filter_valid_changes(table.delta)
                    .selectExpr(table.key, f"true AS new_{table.key}")
                    .distinct()
                )
                versions = join_on_keys(versions, changed_keys, [table.key], "left")
            affected_versions = versions.filter(
                " OR ".join(f"new_{table.key}" for table in changed_dimensions)
            )
            ids = ids.union(affected_versions.select(interactions.key))
        return ids.distinct()


def _before_and_after_states(
    table: TrackedTable, before: Sequence[str], after: Sequence[str]
) -> DataFrame:
    """Return the table's states with the `before` (`sign` -1) and `after` (`sign` 1) months applied, in one scan."""
    month = col(BATCH_MONTH)
    signs = (
        when(month.isin(SNAPSHOT_MONTH, *months), sign)
        for sign, months in ((-1, before), (1, after))
    )
    sign = explode(array(*signs))
    versions, changes = (
        df.withColumn("sign", sign).filter("sign IS NOT NULL")
        for df in (
            all_versions(table.snapshot, table.delta),
            filter_valid_changes(table.delta),
        )
    )
    return drop_superseded(versions, changes, [table.key, "sign"]).drop(BATCH_MONTH)


def _aggregate_metrics(df: DataFrame, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _AGGREGATIONS.items())
    )


def _format_report(metrics: DataFrame, *extra_columns: str) -> DataFrame:
    return format_report(
        metrics.withColumn("minutes", F.expr("IF(timed_rows > 0, minutes, NULL)")),
        *extra_columns,
    )
