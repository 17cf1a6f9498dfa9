"""Check how often a refresh scans its input and that sharing a scan preserves results. All data is synthetic."""

import random

import pytest

from deskledger.operators.changes import TrackedTable
from deskledger.operators.key_checks import KEY_METRICS, LEDGER_METRICS, validate_keys
from deskledger.plans.refresh import refresh_tables
from tests.helpers import (
    assert_same_rows,
    executed_stages,
    make_df,
    reference_replay,
    count_input_rows,
)

MONTHS = ("202502", "202503", "202504")
SNAPSHOT = [(f"k{n}", "loaded") for n in range(1000)]
CHANGES = [
    (f"k{n}", "changed", "add" if n % 20 else "delete", MONTHS[n % 3])
    for n in range(970, 1970)
]


def tracked(spark, snapshot, changes, key_type="string", delta_key_type=None):
    delta_schema = (
        f"k {delta_key_type or key_type}, v string, action string, batch_month string"
    )
    return TrackedTable(
        make_df(spark, f"k {key_type}, v string", snapshot),
        make_df(spark, delta_schema, changes),
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stored")
    table = tracked(spark, SNAPSHOT, CHANGES)
    table.snapshot.coalesce(1).write.parquet(f"{folder}/snapshot")
    table.delta.coalesce(1).write.parquet(f"{folder}/delta")
    return TrackedTable(
        spark.read.parquet(f"{folder}/snapshot"), spark.read.parquet(f"{folder}/delta")
    )


def test_ledger_and_replay_share_one_key_scan(spark, stored, tmp_path):
    with executed_stages(spark) as stages:
        result = refresh_tables(spark, {"t": stored}, str(tmp_path))
    # Four scans: one for the keys, one for the rows of keys with a replaced or deleted row, and two for Spark's sort.
    assert 0 < count_input_rows(stages) < 4.5 * len(SNAPSHOT + CHANGES)
    assert_same_rows(result.tables["t"], reference_replay(SNAPSHOT, CHANGES))


def test_month_filter_does_not_rescan_deltas(spark, stored, tmp_path):
    with executed_stages(spark) as unfiltered_stages:
        refresh_tables(spark, {"t": stored}, f"{tmp_path}/unlisted")
    with executed_stages(spark) as filtered_stages:
        refresh_tables(spark, {"t": stored}, f"{tmp_path}/listed", MONTHS)
    assert (
        count_input_rows(filtered_stages) - count_input_rows(unfiltered_stages)
        < len(CHANGES) / 10
    )


def test_warns_only_for_selected_months_without_delta_records(spark, tmp_path, caplog):
    snapshot = [(None, "old"), ("a", None), ("a", None)]
    changes = [(None, "new", "add", "202502"), ("a", None, "delete", "202504")]
    tables = {
        "t": tracked(spark, snapshot, changes),
        "idle": tracked(spark, [], [(None, None, None, "202503")]),
    }
    result = refresh_tables(
        spark, tables, str(tmp_path), "202512,202503,202502", "parquet"
    )
    assert [text for text in caplog.messages if "no delta" in text] == [
        "Month 202512 has no delta and is skipped"
    ]
    assert_same_rows(result.tables["t"], reference_replay(snapshot, changes[:1]))
    assert_same_rows(result.tables["idle"], [])


def test_refresh_matches_standalone_replay_and_validation_for_edge_case_keys_and_months(
    spark, tmp_path
):
    rng = random.Random(0)
    actions = ["add", " Update", "delete", "?", None]

    def make_random_table(keys, months, *key_types):
        snapshot = [(rng.choice(keys), rng.choice(["a", None])) for _ in range(40)]
        changes = [
            (rng.choice(keys), str(n % 3), rng.choice(actions), rng.choice(months))
            for n in range(150)
        ]
        return tracked(spark, snapshot, changes, *key_types)

    string_keys = [None, "", " ", "07", *map(str, range(40))]
    tables = {
        "text [1]": make_random_table(string_keys, MONTHS),
        "007": make_random_table([None, *range(-20, 20)], MONTHS, "bigint"),
        "odd months": make_random_table(
            string_keys, [None, "", "9", "09", "10", "-5", "202502"]
        ),
        "zeros": tracked(
            spark,
            [(0.0, "a"), (1.0, "b")],
            [(-0.0, None, "delete", MONTHS[0])],
            "double",
        ),
        "mixed": tracked(
            spark,
            [(7, "a"), (8, "b")],
            [("07", None, "delete", MONTHS[0])],
            "bigint",
            "string",
        ),
        "empty": tracked(spark, [], []),
    }
    result = refresh_tables(spark, tables, str(tmp_path), None, "parquet")
    for name, source in tables.items():
        assert_same_rows(result.tables[name], source.current())
    checks_df = validate_keys(tables, with_ledger=True)
    assert_same_rows(result.key_checks, checks_df.drop(*LEDGER_METRICS))
    assert_same_rows(result.ledger, checks_df.drop(*KEY_METRICS))
