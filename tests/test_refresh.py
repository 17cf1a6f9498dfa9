"""End-to-end tests for the refresh job, from CSV folders to exported files, catalog tables and reports."""

import csv
import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from deskledger.cli import main
from deskledger.plans.refresh import (
    RefreshOptions,
    refresh_csv_folders,
    refresh_tables,
    verify_ledger,
)
from deskledger.sinks.catalog import create_scratch_schema
from deskledger.sources.csv_folders import load_csv_folders
from tests import by_hand
from tests.awkward_tables import MONTHS
from tests.helpers import (
    assert_same_rows,
    new_scratch_tables,
    read_parquet_records,
    collect_tuples,
)

# One quarter of synthetic data, small enough to calculate the expected results by hand.
EXAMPLE_DIR = Path(__file__).parent.parent / "examples" / "quarter"
SNAPSHOTS = str(EXAMPLE_DIR / "initial")
DELTAS = str(EXAMPLE_DIR / "delta")


def write_input_files(root, files):
    for folder in ("initial", "delta"):
        (root / folder).mkdir()
    for name, text in files.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root / "initial"), str(root / "delta"), str(root / "output")


def read_exported_rows(table_folder):
    """Read the rows of an exported CSV table in file order, without using Spark."""
    rows = []
    for part_file in sorted(Path(table_folder).glob("part-*")):
        with part_file.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_example_quarter_produces_expected_reports(spark, tmp_path):
    schema = create_scratch_schema(spark)
    folders = (SNAPSHOTS, DELTAS, str(tmp_path / "tables"))
    for folder in (None, str(tmp_path / "answers")):
        reports = refresh_csv_folders(
            spark, *folders, catalog_schema=schema, answer_folder=folder
        ).answers

    totals = [
        "count(*)",
        "sum(total_interactions)",
        "sum(total_calls)",
        "sum(total_call_duration)",
    ]
    assert collect_tuples(
        spark.table(f"{schema}.customer_support_report").selectExpr(*totals)
    ) == [(25, 28, 20, 212)]
    boston = "Boston MA NE"
    atlanta = "Atlanta GA SE"
    richmond = "Richmond VA E"
    assert_same_rows(
        reports["quarter_center_totals"],
        [("Q1 2025", boston, 13), ("Q1 2025", atlanta, 8), ("Q1 2025", richmond, 7)],
    )
    assert_same_rows(
        reports["monthly_volume_rank"],
        [(date(2025, 2, 1), 10, 1), (date(2025, 1, 1), 9, 2), (date(2025, 3, 1), 9, 2)],
    )
    assert collect_tuples(reports["call_duration_rank"]) == [
        (boston, 12.72, 1),
        (atlanta, 8.4, 2),
        (richmond, 7.5, 3),
    ]
    assert collect_tuples(
        reports["post_resolution_gap"].selectExpr("count(*)", "sum(timediff)")
    ) == [(20, 55)]
    assert_same_rows(
        reports["survey_gap_by_center"],
        [
            (boston, 11, 11, 10, 10, 55),
            (atlanta, 5, 0, 0, 0, 0),
            (richmond, 4, 0, 0, 0, 0),
        ],
    )
    assert_same_rows(
        reports["agent_work_time"],
        [(boston, 11, 85, 7.72), (atlanta, 5, 42, 8.4), (richmond, 4, 30, 7.5)],
    )


@pytest.mark.parametrize(
    ("months", "rows"),
    [("202502", 19), ("202503", 20), ("202503, 202502", 28), ("202512", 10)],
)
def test_applies_only_selected_months(spark, tmp_path, caplog, months, rows):
    with caplog.at_level(logging.WARNING):
        result = refresh_csv_folders(
            spark, SNAPSHOTS, DELTAS, str(tmp_path), months, "parquet"
        )
    assert result.tables["interactions"].count() == rows
    assert ("Month 202512 has no delta" in caplog.text) == (months == "202512")


def test_infers_schema_and_uses_first_column_as_primary_and_sort_key(spark, tmp_path):
    snapshot_dir, delta_dir, output_dir = write_input_files(
        tmp_path,
        {
            "initial/queues [v2].csv": "queue.id,share,timestamp\n10,1,2025-01-15 12:00:00\nNA,2,\n9,3,\n7,4,\n",
            "initial/notes.txt": "not a table",
            "initial/UPPER.CSV": "id\n1\n",
            "delta/queues [v2]_delta_202513.csv": "action,share,queue.id\nupdate,0.5,007\nhold,junk,junk\n",
            "delta/queues [v2]_delta_final.csv": "queue.id\n9\n",
            "delta/unknown_delta_202502.csv": "id\n1\n",
            "delta/old/queues [v2]_delta_202501.csv": "queue.id,action\n9,delete\n",
        },
    )
    tables_before = {table.name for table in spark.catalog.listTables()}
    result = refresh_csv_folders(spark, snapshot_dir, delta_dir, output_dir)
    assert list(result.tables) == ["queues [v2]"]
    assert [
        tuple(row.values())
        for row in read_exported_rows(f"{output_dir}/queues [v2].csv")
    ] == [
        ("7", "0.5", ""),
        ("9", "3.0", ""),
        ("10", "1.0", "2025-01-15 12:00:00"),
        ("", "2.0", ""),
    ]
    assert_same_rows(
        result.key_checks,
        [("queues [v2]", None, 4, 1, 0), ("queues [v2]", "202513", 4, 1, 0)],
    )
    assert {table.name for table in spark.catalog.listTables()} == tables_before


def test_non_interaction_ratings_are_cast_to_numeric_only_in_catalog(spark, tmp_path):
    folders = write_input_files(
        tmp_path, {"initial/polls.csv": "id,satisfaction_rating\n1,4\n2,declined\n"}
    )
    schema = create_scratch_schema(spark)
    result = refresh_csv_folders(spark, *folders, catalog_schema=schema)
    assert_same_rows(spark.table(f"{schema}.polls"), [(1, 4.0), (2, None)])
    assert_same_rows(result.tables["polls"], [(1, "4"), (2, "declined")])


def test_type_inference_preserves_distinct_keys_and_precision(spark, tmp_path):
    ids = [str(10**20 + number) for number in range(3)]
    values = ["9007199254740993,0.30000000000000004", "1.5,1e3", "2,-7"]
    snapshot = "id,amount,share\n" + "".join(
        f"{key},{value}\n" for key, value in zip(ids, values)
    )
    files = {
        "initial/t.csv": snapshot,
        "delta/t_delta_202502.csv": f"id,action\n{ids[2]},delete\n",
    }
    exported_df = refresh_csv_folders(
        spark, *write_input_files(tmp_path, files)
    ).tables["t"]
    assert_same_rows(
        exported_df, [(ids[0], "9007199254740993", 0.1 + 0.2), (ids[1], "1.5", 1000.0)]
    )


def test_refreshes_and_publishes_nonstandard_table_and_column_names(spark, tmp_path):
    files = {
        "initial/wait-times.csv": "id,Note,note,action\n1,A,a,kept\n2,B,b,old\n",
        "delta/wait-times_delta_202502.csv": "note,batch_month,id,action\nc,June,2,update\n",
    }
    schema = create_scratch_schema(spark)
    result = refresh_csv_folders(
        spark, *write_input_files(tmp_path, files), catalog_schema=schema
    )
    for table in (result.tables["wait-times"], spark.table(f"{schema}.wait_times")):
        assert table.columns == ["id", "Note", "note_2", "action", "batch_month"]
        assert_same_rows(
            table, [(1, "A", "a", "kept", None), (2, None, "c", None, "June")]
        )


@pytest.mark.parametrize("name", ["_u.csv", ".u.csv"])
def test_hidden_input_file_raises_error_with_file_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match=f"rename .*/{name}"):
        refresh_csv_folders(
            spark,
            *write_input_files(
                tmp_path, {"initial/t.csv": "id\n1\n", f"initial/{name}": "id\n1\n"}
            ),
        )


@pytest.mark.parametrize("published", [False, True])
def test_unparseable_timestamps_are_counted_recovered_or_raise_without_overwriting_output(
    spark, tmp_path, published
):
    csv_text = "id,interaction_start\n1,2025-01-15 12:00:30\n2,2025-01-15T12:00+01:00\n3,2025-01-15\n4,soon\n5,NA\n"
    folders = write_input_files(tmp_path, {"initial/interactions.csv": csv_text})
    schema = create_scratch_schema(spark) if published else None

    def refresh(**options):
        return refresh_csv_folders(
            spark, *folders, catalog_schema=schema, options=RefreshOptions(**options)
        )

    assert refresh().lost_times == {"interaction_start": 3}
    lenient_result = refresh(short_times=True)
    with pytest.raises(Exception, match="Unreadable time"):
        refresh(strict_times=True)
    start_times = [
        datetime(2025, 1, 15, 7, 0, 30),
        datetime(2025, 1, 15, 6),
        datetime(2025, 1, 14, 19),
        None,
        None,
    ]
    assert lenient_result.lost_times == {"interaction_start": 1}
    assert_same_rows(lenient_result.tables["interactions"], enumerate(start_times, 1))
    if published:
        assert_same_rows(
            spark.table(f"{schema}.interactions"), enumerate(start_times, 1)
        )


def test_refreshes_and_reconciles_sample_tables_from_single_csv_files(
    spark, sample_dir, tmp_path, caplog
):
    snapshot_dir, delta_dir, output_dir = write_input_files(tmp_path, {})
    rows_by_path = {
        f"{snapshot_dir}/interactions.csv": read_parquet_records(
            sample_dir, "interactions"
        )
    }
    for row in read_parquet_records(sample_dir, "interactions_delta"):
        rows_by_path.setdefault(
            f"{delta_dir}/interactions_delta_{row.pop('batch_month')}.csv", []
        ).append(row)
    for path, rows in rows_by_path.items():
        with open(path, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([rows[0], *(row.values() for row in rows)])
    with caplog.at_level(logging.INFO, "deskledger"), new_scratch_tables(
        spark
    ) as remaining_tables:
        result = refresh_csv_folders(
            spark,
            snapshot_dir,
            delta_dir,
            output_dir,
            options=RefreshOptions(verify=True),
        )

    contents = {
        path.replace(str(tmp_path), "feed"): Path(path).read_bytes().decode()
        for path in rows_by_path
    }
    files = by_hand.load_feeds(
        {"file_path": path, "file_text": text} for path, text in contents.items()
    )["feed"]
    *_, (_, _, current) = by_hand.replay_states(files[0], files)
    expected = [
        (
            row.get("interaction_id"),
            by_hand.eastern(row.get("timestamp")),
            row.get("notes"),
        )
        for row in current
    ]
    assert_same_rows(
        result.tables["interactions"].select("interaction_id", "timestamp", "notes"),
        expected,
    )
    assert all(
        f"Loaded {path}: {len(rows)} rows" in caplog.text
        for path, rows in rows_by_path.items()
    )
    assert_same_rows(
        result.ledger.select("rows_loaded"),
        [(len(rows),) for rows in rows_by_path.values()],
    )
    assert remaining_tables == ["key-checks"]
    with pytest.raises(
        RuntimeError, match=f"interactions has 5 rows, not {len(current)}"
    ):
        verify_ledger(result.ledger, {"interactions": spark.range(5)})


# These malformed delta files are synthetic.
@pytest.mark.parametrize(
    ("delta", "complaint"),
    [
        ("id,name\n1,x\n", "no 'action' column"),
        ("name,action\nx,add\n", "no 'id' column"),
        ("id,action\n1,add,surplus\n", "more fields than its header"),
        (
            'id,name,action\n1,"a, ""b""",add\n2,"cut, off',
            "ends inside quotes in record 2",
        ),
        ("", "has no header"),
        ("id,action,name,name\n", "repeats a name"),
    ],
)
def test_malformed_delta_fails_before_writing_output(spark, tmp_path, delta, complaint):
    folders = write_input_files(
        tmp_path, {"initial/t.csv": "id,name\n1,a\n", "delta/t_delta_202502.csv": delta}
    )
    with pytest.raises(Exception, match=complaint):
        refresh_csv_folders(spark, *folders)
    assert not (tmp_path / "output").exists()


def test_invalid_arguments_fail_fast(spark, tmp_path):
    missing_dir = str(tmp_path / "nowhere")
    with pytest.raises(ValueError, match="csv, json, parquet"):
        refresh_csv_folders(
            spark, missing_dir, missing_dir, str(tmp_path), file_format="xlsx"
        )
    with pytest.raises(ValueError, match="must not be the snapshot folder"):
        refresh_csv_folders(
            spark, missing_dir, missing_dir, f"file:{missing_dir}/../nowhere/"
        )
    with pytest.raises(FileNotFoundError):
        refresh_csv_folders(spark, missing_dir, DELTAS, str(tmp_path))


def test_interrupted_run_resumes_on_restart(spark, tmp_path):
    tables = load_csv_folders(spark, SNAPSHOTS, DELTAS)
    output_dir = str(tmp_path / "output")
    written_tables = []

    def interrupt_after_second_table(name):
        written_tables.append(name)
        if len(written_tables) == 2:
            raise InterruptedError

    options = RefreshOptions(
        run_id="2025-04-01T02:00", workers=1, on_written=interrupt_after_second_table
    )
    refresh_tables(
        spark,
        tables,
        output_dir,
        "202502",
        "json",
        options=RefreshOptions(run_id="earlier"),
    )
    with pytest.raises(InterruptedError):
        refresh_tables(spark, tables, output_dir, None, "json", options=options)
    assert len(written_tables) == 2
    restarted = refresh_tables(spark, tables, output_dir, None, "json", options=options)

    assert written_tables == list(tables)
    for name, expected_df in refresh_tables(
        spark, tables, str(tmp_path / "unbroken"), None, "json"
    ).tables.items():
        assert_same_rows(restarted.tables[name], expected_df)
    interaction = (
        restarted.tables["interactions"].filter("interaction_id = 'I01'").first()
    )
    assert interaction.interaction_start == datetime(2025, 1, 3, 10)


def test_cli_refreshes_publishes_and_exports_reports(spark, tmp_path):
    folder_args = [
        "--snapshots",
        SNAPSHOTS,
        "--deltas",
        DELTAS,
        "--output",
        str(tmp_path / "tables"),
    ]
    report_args = [
        "--catalog-schema",
        create_scratch_schema(spark),
        "--report",
        str(tmp_path / "answers"),
    ]
    main(
        [
            "refresh",
            *folder_args,
            "--months",
            "202502,202503",
            "--strict-times",
            *report_args,
        ]
    )
    assert len(read_exported_rows(tmp_path / "tables" / "interactions.csv")) == 28
    assert (
        read_exported_rows(tmp_path / "answers" / "call_duration_rank.csv")[0][
            "avg_call_duration"
        ]
        == "12.72"
    )
    assert len(read_exported_rows(tmp_path / "answers" / "agent_work_time.csv")) == 3


def test_cli_refreshes_feeds_folder(spark, tmp_path):
    main(
        [
            "refresh-feeds",
            "--feeds",
            str(EXAMPLE_DIR.parent),
            "--table",
            "interactions",
            "--output",
            str(tmp_path),
        ]
    )
    assert [
        row["feed"] for row in read_exported_rows(tmp_path / "interactions.csv")
    ] == ["quarter"] * 28


def test_cli_runs_query_by_name(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "delta_effect_audit",
            "--tables",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        sorted(
            row["batch_month"]
            for row in read_exported_rows(tmp_path / "delta_effect_audit.csv")
        )
        == MONTHS
    )
    assert spark.conf.get("spark.sql.session.timeZone") == "Europe/Berlin"


@pytest.mark.parametrize(
    "arguments",
    [
        "report --output x",
        "report --output x --catalog-schema s --format xlsx",
        "refresh --snapshots a --deltas b --output c --report d",
        "query unheard_of --tables a --output b",
    ],
)
def test_cli_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
