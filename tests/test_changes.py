"""Test delta merge rules with explicit cases and against a month-by-month reference replay."""

import logging
import random
from collections import Counter

import pytest

from deskledger.operators.changes import (
    TrackedTable,
    apply_changes,
    change_history,
    compact_deltas,
    replay_changes,
    stack_deltas,
    valid_as_of_sql,
)
from deskledger.operators.key_checks import validate_keys
from deskledger.operators.months import parse_months, select_months
from tests.awkward_tables import ACTIONS, MONTHS
from tests.helpers import assert_same_rows, make_df, reference_replay, collect_tuples

ROW_SCHEMA = "k int, v string"
DELTA_SCHEMA = f"{ROW_SCHEMA}, action string"
MONTHLY_DELTA_SCHEMA = f"{DELTA_SCHEMA}, batch_month string"

MERGE_CASES = {
    "add and update are alike": (
        [(1, "a")],
        [(1, "b", "add"), (2, "c", "update")],
        [(1, "b"), (2, "c")],
    ),
    "an upsert beats a delete": (
        [(1, "a")],
        [(1, "b", "update"), (1, None, "delete")],
        [(1, "b")],
    ),
    "all upserts survive": (
        [(1, "a")],
        [(1, "b", "update"), (1, "b", "add")],
        [(1, "b"), (1, "b")],
    ),
    "whole rows are replaced": ([(1, "a")], [(1, None, "update")], [(1, None)]),
    "idle rows do nothing": (
        [(1, "a")],
        [(1, "b", "archive"), (1, "c", None), (9, None, "delete")],
        [(1, "a")],
    ),
    "untouched repeats stay": (
        [(1, "a"), (1, "b"), (2, "c"), (2, "c")],
        [(1, None, "delete")],
        [(2, "c"), (2, "c")],
    ),
    "null matches null": (
        [(None, "a"), (0, "b")],
        [(None, None, "delete")],
        [(0, "b")],
    ),
}


@pytest.fixture(params=range(3))
def history(request):
    rng = random.Random(request.param)
    keys = [None, *range(40)]
    snapshot = [(rng.choice(keys), rng.choice("ab")) for _ in range(40)]
    changes = [
        (rng.choice(keys), rng.choice("abc"), rng.choice(ACTIONS), rng.choice(MONTHS))
        for _ in range(150)
    ]
    return snapshot, changes


def tracked(spark, history):
    return TrackedTable(
        make_df(spark, ROW_SCHEMA, history[0]),
        make_df(spark, MONTHLY_DELTA_SCHEMA, history[1]).repartition(3),
    )


@pytest.mark.parametrize("rule", MERGE_CASES)
def test_merge_rule(spark, rule):
    snapshot_rows, delta_rows, expected = MERGE_CASES[rule]
    snapshot_df = make_df(spark, ROW_SCHEMA, snapshot_rows)
    delta_df = make_df(spark, DELTA_SCHEMA, delta_rows)
    assert_same_rows(apply_changes(snapshot_df, delta_df), expected)
    assert_same_rows(
        apply_changes(apply_changes(snapshot_df, delta_df), delta_df), expected
    )
    assert_same_rows(
        replay_changes(snapshot_df, stack_deltas(snapshot_df, {"202502": delta_df})),
        expected,
    )


@pytest.mark.parametrize(
    ("schema", "lacking"), [(ROW_SCHEMA, "action"), ("v string, action string", "k")]
)
def test_delta_requires_action_and_key_columns(spark, schema, lacking):
    with pytest.raises(ValueError, match=f"no '{lacking}' column"):
        apply_changes(make_df(spark, ROW_SCHEMA, []), make_df(spark, schema, []))


def test_schema_evolves_only_for_deltas_with_upserts(spark):
    snapshot_df = make_df(spark, ROW_SCHEMA, [(1, "a"), (2, "b")])
    deltas = {
        "202504": make_df(
            spark, "k int, late string, action string", [(3, "z", "add")]
        ),
        "202502": make_df(
            spark, "k int, reason string, action string", [(2, "test", "delete")]
        ),
        "202503": make_df(
            spark, "action string, early string, k int", [("add", "y", 3)]
        ),
    }
    result_df = replay_changes(snapshot_df, stack_deltas(snapshot_df, deltas))
    assert result_df.columns == ["k", "v", "early", "late"]
    assert_same_rows(result_df, [(1, "a", None, None), (3, None, None, "z")])
    assert apply_changes(snapshot_df, deltas["202502"]).columns == ["k", "v"]


def test_merge_key_supports_mixed_integer_widths_and_special_characters_in_name(spark):
    snapshot_df = make_df(
        spark, "`the key` bigint, v string", [(1, "a"), (2, "b")]
    ).toDF("the.`key", "v")
    delta_df = make_df(spark, "k int, action string", [(1, "delete")]).toDF(
        "the.`key", "action"
    )
    assert collect_tuples(apply_changes(snapshot_df, delta_df)) == [(2, "b")]
    assert collect_tuples(
        replay_changes(snapshot_df, stack_deltas(snapshot_df, {"202502": delta_df}))
    ) == [(2, "b")]


def test_replay_matches_sequential_monthly_merges(spark, history):
    assert_same_rows(tracked(spark, history).current(), reference_replay(*history))


def test_applying_compacted_delta_matches_full_replay(spark, history):
    table = tracked(spark, history)
    compacted_df = compact_deltas(table.delta, ["k"]).drop("batch_month")
    assert_same_rows(
        apply_changes(table.snapshot, compacted_df), reference_replay(*history)
    )


def test_change_history_supports_point_in_time_queries(spark, history):
    snapshot, changes = history
    versions_df = change_history(tracked(spark, history))
    assert_same_rows(
        versions_df.filter(valid_as_of_sql("NULL")).select("k", "v"), snapshot
    )
    for month in ("202401", "202503", "202505", "202513"):
        expected = reference_replay(
            snapshot, [change for change in changes if change[-1] <= month]
        )
        assert_same_rows(
            versions_df.filter(valid_as_of_sql(f"'{month}'")).select("k", "v"), expected
        )


def test_key_validation_reports_every_version_and_warns_without_raising(
    spark, history, caplog
):
    snapshot, changes = history
    expected = []
    for month in [None, *MONTHS]:
        key_counts = Counter(
            k
            for k, _ in reference_replay(
                snapshot, [c for c in changes if month and c[-1] <= month]
            )
        )
        expected.append(
            (
                "t",
                month,
                key_counts.total(),
                key_counts[None],
                sum(n > 1 for n in key_counts.values()),
            )
        )
    with caplog.at_level(logging.WARNING):
        assert_same_rows(validate_keys({"t": tracked(spark, history)}), expected)
    assert "t as loaded: 40 rows" in caplog.text and "t after 202503" in caplog.text


def test_selects_only_listed_months(spark, caplog):
    delta_df = make_df(
        spark,
        MONTHLY_DELTA_SCHEMA,
        [(1, month, "add", month) for month in ("202502", "202503", "202504")],
    )
    with caplog.at_level(logging.WARNING):
        selected_df = select_months(delta_df, "202504, 202505,202502,202504")
    assert_same_rows(selected_df.select("v"), [("202502",), ("202504",)])
    assert caplog.messages == ["Month 202505 has no delta and is skipped"]
    assert select_months(delta_df, ["209901"]).isEmpty()


@pytest.mark.parametrize("blank", [None, "", " , ", []])
def test_blank_month_list_means_all_months(blank):
    assert parse_months(blank) is None
