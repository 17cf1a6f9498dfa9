"""Test incremental updates to stored tables and the stored report, including recovery from interruptions."""

import logging
import random

import pytest

from deskledger.folders import Folder
from deskledger.plans.incremental import MonthlyTable
from deskledger.plans.stored_report import StoredReport
from deskledger.queries.shared_sql import join_current_tables_sql, report
from deskledger.schemas import CATEGORIES, CENTERS, INTERACTIONS
from deskledger.sinks.stored_table import StoredTable, with_version
from deskledger.sources.parquet_tables import ParquetTables
from tests.awkward_tables import ACTIONS, MONTHS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    make_df,
    reference_replay,
    settings,
)

ROW_SCHEMA = "k int, v string"
DELTA_SCHEMA = f"{ROW_SCHEMA}, action string, batch_month string"


def make_initialized_table(spark, path, snapshot):
    table = MonthlyTable(spark, str(path), "k")
    table.load_snapshot(make_df(spark, ROW_SCHEMA, snapshot))
    return table


@pytest.mark.parametrize("seed", range(2))
def test_out_of_order_merges_match_full_replay_after_each_run(spark, tmp_path, seed):
    rng = random.Random(seed)
    keys = [None, *range(30)]
    snapshot = [(rng.choice(keys), "old") for _ in range(30)]
    changes = [
        (rng.choice(keys), rng.choice("ab"), rng.choice(ACTIONS), rng.choice(MONTHS))
        for _ in range(120)
    ]
    applied_months = []
    for month in rng.sample(MONTHS, len(MONTHS)):
        table = make_initialized_table(spark, tmp_path, snapshot)
        applied_months += table.merge(
            make_df(spark, DELTA_SCHEMA, changes), [month, *applied_months[:1]]
        )
        assert table.applied_months() == sorted(applied_months)
        expected = reference_replay(
            snapshot, [change for change in changes if change[-1] in applied_months]
        )
        assert_same_rows(table.read().drop("loaded_in"), expected)


def test_backfill_preserves_later_updates_and_deletes(spark, tmp_path):
    late_changes = [(key, "late", "update", "202503") for key in (1, 2, 3)] + [
        (4, "same", "update", "202503")
    ]
    delta_df = make_df(
        spark,
        DELTA_SCHEMA,
        [*late_changes, (1, "new", "update", "202504"), (2, None, "delete", "202504")],
    )
    table = make_initialized_table(
        spark, tmp_path, [(1, "a"), (2, "b"), (3, "c"), (4, "same")]
    )
    table.merge(delta_df, ["202504"])
    table.stored.compact()
    assert_same_rows(
        table.backfill(delta_df, "202503"), [(3, "c", 1, 0), (3, "late", 0, 1)]
    )
    assert_same_rows(
        table.read(),
        [(1, "new", "202504"), (3, "late", "202503"), (4, "same", "202503")],
    )
    assert table.backfill(delta_df, "202503").isEmpty()


def test_merge_interrupted_before_commit_can_be_retried(
    spark, tmp_path, monkeypatch, caplog
):
    def interrupt(*_):
        raise InterruptedError

    table = make_initialized_table(spark, tmp_path, [(1, "a")])
    delta_df = make_df(spark, DELTA_SCHEMA, [(2, "b", "add", "202502")] * 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", interrupt)
        table.merge(delta_df, ["202502"])
    assert_same_rows(table.read(), [(1, "a", None)])
    assert len(table.stored.unused_folders()) == 1
    with caplog.at_level(logging.WARNING):
        assert [table.merge(delta_df, ["202502"]) for _ in range(2)] == [["202502"], []]
    assert_same_rows(
        table.read(), [(1, "a", None), (2, "b", "202502"), (2, "b", "202502")]
    )
    assert "after 202502: 3 rows, 0 with a null key, 1 repeated keys" in caplog.text


def test_small_merges_do_not_rewrite_base_files_until_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(50_000).selectExpr("id", "sha1(string(id)) AS v"), 0)
    original_df = table.read()
    table.merge(with_version(make_df(spark, "id bigint, extra int", [(1, 5)]), 1))
    table.merge(with_version(make_df(spark, "id bigint", [(2,)]), 2, deleted="true"))
    assert set(original_df.inputFiles()) < set(table.read().inputFiles())
    table.compact()
    assert set(original_df.inputFiles()).isdisjoint(table.read().inputFiles())
    assert_same_rows(table.read().filter("id IN (1, 2)"), [(1, None, 5)])
    assert (original_df.count(), table.read().count()) == (50_000, 49_999)


def test_column_type_change_is_rejected_before_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.create(make_df(spark, "id bigint, v bigint", [(1, 1)]), 0)
    with pytest.raises(TypeError, match="v is stored as bigint"):
        table.merge(with_version(make_df(spark, "id bigint, v string", [(1, "x")]), 1))
    assert_same_rows(table.read(), [(1, 1)])


def test_stored_report_matches_full_rebuild_after_each_update(
    spark, awkward_dir, tmp_path
):
    tables = ParquetTables(spark, awkward_dir)
    stored_report = StoredReport(
        str(tmp_path),
        *(tables.tracked(name) for name in (INTERACTIONS, CENTERS, CATEGORIES)),
    )
    stored_report.load("")
    for month in ("202402", "202504", "202513"):
        assert not stored_report.advance(month).isEmpty()
        assert_matches_sql(
            stored_report.read(),
            awkward_dir,
            report(join_current_tables_sql(f"batch_month <= '{month}'")),
        )
    assert (
        stored_report.advance("202513").isEmpty()
        and stored_report.advance("202504").isEmpty()
    )
    assert_matches_sql(
        stored_report.read(), awkward_dir, report(join_current_tables_sql())
    )


def test_stored_report_backfills_late_arriving_month_for_one_table(
    spark, awkward_dir, tmp_path
):
    interactions, *dimensions = map(
        ParquetTables(spark, awkward_dir).tracked, (INTERACTIONS, CENTERS, CATEGORIES)
    )
    incomplete_report = StoredReport(
        str(tmp_path), interactions.only(set(MONTHS) - {"202503"}), *dimensions
    )
    incomplete_report.load("202504")
    stored_report = StoredReport(str(tmp_path), interactions, *dimensions)
    for requested_month, latest_month, snapshot_scans in (
        ("202503", "202504", 1),
        ("202513", "202513", 2),
    ):
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ), executed_plans(spark) as plans:
            stored_report.advance(requested_month)
        assert "".join(plans).count("/interactions.parquet") == snapshot_scans
        assert_matches_sql(
            stored_report.read(),
            awkward_dir,
            report(join_current_tables_sql(f"batch_month <= '{latest_month}'")),
        )
    with pytest.raises(ValueError, match="202503 that are no longer given"):
        incomplete_report.advance("202513")
