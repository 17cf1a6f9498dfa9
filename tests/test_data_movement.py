"""Test shuffle volume and job output with automatic broadcast joins disabled. All test data is synthetic."""

import csv
import random

import pytest

from deskledger.operators import relational
from deskledger.operators.changes import TrackedTable, replay_changes
from deskledger.plans.incremental import MonthlyTable
from deskledger.plans.refresh import RefreshOptions, refresh_csv_folders, refresh_tables
from deskledger.queries import publishing
from deskledger.sinks.catalog import create_scratch_schema
from deskledger.sources.csv_files import read_csv
from deskledger.sources.parquet_tables import ParquetTables
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    make_df,
    reference_replay,
    settings,
    shuffling_less_than,
)

SNAPSHOT_SCHEMA = "k string, notes string"
DELTA_SCHEMA = f"{SNAPSHOT_SCHEMA}, action string, batch_month string"
MONTHS = ("202502", "202503", "202504")


def notes(seed):
    """Generate random text that compresses poorly, with a line break for every 50th seed."""
    return random.Random(seed).randbytes(1000).hex() + ("" if seed % 50 else "\nmore")


SNAPSHOT = [(f"k{n}", notes(n)) for n in range(1000)]
CHANGES = [
    (f"k{n}", notes(n + 5000), "add" if n % 20 else "delete", MONTHS[n % 3])
    for n in range(970, 2000)
]
TOTAL_NOTES_LENGTH = sum(len(row[1]) for row in SNAPSHOT + CHANGES)


@pytest.fixture(autouse=True)
def without_broadcasts_by_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def folders(tmp_path):
    """Write the input CSV files and return the snapshot, delta and output folder paths."""
    files = {"initial/t.csv": [("k", "notes"), *SNAPSHOT]}
    for month in MONTHS:
        rows = [row[:3] for row in CHANGES if row[3] == month]
        files[f"delta/t_delta_{month}.csv"] = [("k", "notes", "action"), *rows]
    for name, rows in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows(rows)
    return [str(tmp_path / name) for name in ("initial", "delta", "out")]


@pytest.fixture
def table(spark):
    return TrackedTable(
        make_df(spark, SNAPSHOT_SCHEMA, SNAPSHOT), make_df(spark, DELTA_SCHEMA, CHANGES)
    )


def test_csv_refresh_shuffles_rows_only_for_sorting(spark, folders):
    with shuffling_less_than(spark, 1.4 * TOTAL_NOTES_LENGTH):
        refreshed = refresh_csv_folders(spark, *folders)
    assert_same_rows(refreshed.tables["t"], reference_replay(SNAPSHOT, CHANGES))


@pytest.mark.parametrize("word_bits", [1, 20])
def test_wide_replay_is_exact_regardless_of_key_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(relational, "_FILTER_WORD_BITS", word_bits)
    rng = random.Random(0)
    keys = [None, "", *map(str, range(150))]
    actions = ["add", "update", "delete", "?", None]
    snapshot = [(rng.choice(keys), str(n % 3)) for n in range(200)] + [(None, None)] * 2
    changes = [
        (rng.choice(keys), str(n % 3), rng.choice(actions), rng.choice(MONTHS))
        for n in range(200)
    ]
    changes.append((None, "new", "add", MONTHS[1]))
    replayed_df = replay_changes(
        make_df(spark, SNAPSHOT_SCHEMA, snapshot),
        make_df(spark, DELTA_SCHEMA, changes),
        wide=True,
    )
    assert_same_rows(replayed_df, reference_replay(snapshot, changes))


def test_key_filter_false_positives_remain_separate_csv_records(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(relational, "_FILTER_WORD_BITS", 1)
    text = (
        "id,notes\r\n" + '1,"two\nlines"\n2,plain\r\n\n2,plain\n' * 200 + "3,unended\r"
    )
    (tmp_path / "t.csv").write_bytes(text.encode())
    assert_same_rows(
        read_csv(spark, str(tmp_path / "t.csv")),
        map(tuple, by_hand.parse_csv(text)[1:]),
    )


def test_refresh_of_selected_months_shuffles_only_output_rows(spark, folders):
    expected = reference_replay(
        SNAPSHOT, [row for row in CHANGES if row[3] in MONTHS[:2]]
    )
    with shuffling_less_than(spark, 1.4 * sum(len(text) for _, text in expected)):
        refreshed = refresh_csv_folders(spark, *folders, ",".join(MONTHS[:2]))
    assert_same_rows(refreshed.tables["t"], expected)


def test_only_post_resolution_gap_output_is_gzipped(spark, awkward_dir, tmp_path):
    tables = ParquetTables(spark, awkward_dir).all_tracked()
    answers_dir = tmp_path / "answers"
    refreshed = refresh_tables(
        spark,
        tables,
        str(tmp_path),
        None,
        "csv",
        create_scratch_schema(spark),
        answer_folder=str(answers_dir),
    )
    assert {part.parent.name for part in answers_dir.glob("*/part-*.gz")} == {
        "post_resolution_gap.csv"
    }
    calls_df = refreshed.tables["interactions"].filter("channel = 'phone'")
    assert_same_rows(
        refreshed.answers["post_resolution_gap"].select(*calls_df.columns), calls_df
    )


def test_backfill_shuffles_only_rows_with_changed_keys(spark, table, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path), "k")
    monthly_table.load_snapshot(table.snapshot)
    monthly_table.merge(table.delta, MONTHS[::2])
    with shuffling_less_than(spark, 0.3 * TOTAL_NOTES_LENGTH):
        monthly_table.backfill(table.delta, MONTHS[1])
    assert monthly_table.stored.unused_folders()
    assert_same_rows(monthly_table.stored.read(), reference_replay(SNAPSHOT, CHANGES))


def test_interrupted_refresh_and_restart_shuffle_rows_once_in_total(
    spark, table, tmp_path
):
    def interrupt(name):
        raise InterruptedError(name)

    args = spark, {"t": table}, str(tmp_path), None, "parquet"
    with shuffling_less_than(spark, 1.4 * TOTAL_NOTES_LENGTH):
        with pytest.raises(InterruptedError):
            refresh_tables(
                *args, options=RefreshOptions(run_id="r", on_written=interrupt)
            )
        restarted = refresh_tables(*args, options=RefreshOptions(run_id="r"))
    assert_same_rows(restarted.tables["t"], reference_replay(SNAPSHOT, CHANGES))


def test_publishing_does_not_reshuffle_exported_rows(spark, table, tmp_path):
    schema = create_scratch_schema(spark)
    with shuffling_less_than(spark, 1.4 * TOTAL_NOTES_LENGTH):
        refresh_tables(spark, {"t": table}, str(tmp_path), catalog_schema=schema)
    assert_same_rows(spark.table(f"{schema}.t"), reference_replay(SNAPSHOT, CHANGES))


def test_control_totals_shuffle_keys_without_per_key_aggregates(spark):
    df = spark.range(0, 50_000, 1, 2).selectExpr(
        "IF(id < 10, NULL, least(id, 49990)) AS interaction_id",
        "timestamp_micros(pmod(xxhash64(id), 1000000000000000)) AS interaction_start",
        "1 + pmod(hash(id), 40001) / 10000 AS satisfaction_rating",
    )
    measures = (
        "min(interaction_start)",
        "max(interaction_start)",
        "avg(satisfaction_rating)",
    )
    with shuffling_less_than(spark, 10 * 50_000):
        totals = publishing._compute_control_totals("interactions", df).toArrow()
    assert_same_rows(
        totals, df.selectExpr("'interactions'", "50000", "10", "49981", *measures)
    )
