"""Test feed queries against a reference implementation that processes one feed and one month at a time."""

import itertools
import json
import logging
from collections import Counter

import pytest

from deskledger.functions.csv_text import split_fields_sql
from deskledger.plans.feed_refresh import refresh_undeclared_feeds
from deskledger.queries import feeds as queries
from deskledger.schemas import INTERACTIONS, RATING, SNAPSHOT_COLUMNS, TIME_COLUMNS
from deskledger.sinks.catalog import create_scratch_schema
from deskledger.sources.feeds import (
    parse_files,
    read_feed_folder,
    scan_snapshots,
    split_large_files,
)
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    executed_plans,
    make_df,
    new_scratch_tables,
    read_parquet_records,
    parametrize_queries,
    collect_tuples,
)

COLUMNS = list(SNAPSHOT_COLUMNS[INTERACTIONS])
ALL_FIELDS = f"transform(records, record -> {split_fields_sql('record')})"


@pytest.fixture(scope="session")
def feeds(data_dir):
    return by_hand.load_feeds(read_parquet_records(data_dir, "feed_files"))


def all_files(feeds):
    return [file for files in feeds.values() for file in files]


def tables(feeds, sound_only=False):
    """Return (snapshot, replay states) pairs, skipping feeds with file errors if `sound_only` is set."""
    selected_feeds = [
        files
        for files in feeds.values()
        if not (sound_only and by_hand.find_file_errors(files))
    ]
    return [
        (file, list(by_hand.replay_states(file, files)))
        for files in selected_feeds
        for file in by_hand.snapshots(files)
    ]


def count_key_violations(snapshot, rows):
    key_counts = Counter(row.get(snapshot.header[0]) for row in rows)
    return key_counts[None], sum(count > 1 for count in key_counts.values())


def make_feed_files_df(spark, files):
    return make_df(spark, "file_path string, file_text string", files.items())


def test_csv_parsing_matches_reference_for_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    texts += ["x,y,z\n" + text for text in texts]
    parsed_df = parse_files(
        make_feed_files_df(
            spark, {f"{index}/initial/t.csv": text for index, text in enumerate(texts)}
        )
    )
    results = collect_tuples(parsed_df.selectExpr("feed", "header", ALL_FIELDS))
    assert len(results) == len(texts)
    for feed, header, records in results:
        assert (header and [header, *records]) == by_hand.parse_csv(
            texts[int(feed)]
        ), repr(texts[int(feed)])


def test_long_fields_and_records_are_not_truncated(spark):
    note = 'line, with "quotes"\n' * 50_000
    text = 'id,notes\n1,"' + note.replace('"', '""') + '"\n' + "2,x\n" * 100_000
    [(records,)] = collect_tuples(
        parse_files(make_feed_files_df(spark, {"a/initial/t.csv": text})).selectExpr(
            ALL_FIELDS
        )
    )
    assert len(records) == 100_001 and records[0] == ["1", note]


def test_skewed_feed_is_split_across_partitions_and_fully_refreshed(spark, tmp_path):
    files = {
        "hot/initial/t.csv": "id\n" + "".join(f"{key}\n" for key in range(40_001)),
        "hot/delta/t_delta_202502.csv": "id,action\n"
        + "".join(f"{key},delete\n" for key in range(20_000)),
        "small/initial/t.csv": "id\n1\n",
    }
    files_df = make_feed_files_df(spark, files).coalesce(1)
    assert (
        len(
            set(
                collect_tuples(
                    split_large_files(parse_files(files_df)).selectExpr(
                        "spark_partition_id()"
                    )
                )
            )
        )
        > 1
    )
    numbered_df = scan_snapshots(
        parse_files(files_df).filter("feed = 'hot'"), "t", {"id": "bigint"}
    )
    assert_same_rows(numbered_df.selectExpr("record_number - id"), [(1,)] * 40_001)
    result = refresh_undeclared_feeds(files_df, str(tmp_path), ["t"])
    assert_same_rows(
        result.tables["t"],
        [("small", 1), *(("hot", key) for key in range(20_000, 40_001))],
    )
    assert_same_rows(
        result.key_checks.select("row_count"), [(40_001,), (20_001,), (1,)]
    )


@parametrize_queries(queries.csv_folder_tables)
def test_loaded_files_are_listed(feeds, result):
    expected = [
        (
            f.path,
            f.feed,
            f.folder,
            f.name,
            f.header is None,
            f.header and len(f.header),
            f.header and len(f.rows),
        )
        for f in all_files(feeds)
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.csv_scan)
def test_snapshot_columns_are_resolved_by_name(feeds, result):
    expected = [
        (
            file.feed,
            position,
            *(
                by_hand.number(row.get(c)) if "minutes" in c else row.get(c)
                for c in COLUMNS
            ),
        )
        for file in by_hand.snapshots(all_files(feeds))
        if file.name == INTERACTIONS
        for position, row in enumerate(file.rows, 1)
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.csv_infer_types)
def test_types_are_inferred_per_file(feeds, result):
    expected = []
    for file in all_files(feeds):
        for position, name in enumerate(file.header or [], 1):
            values = [row[name] for row in file.rows if name in row]
            expected.append(
                (
                    file.path,
                    name,
                    position,
                    by_hand.infer_type(values),
                    len(file.rows) - len(values),
                )
            )
    assert_same_rows(result, expected)


@parametrize_queries(queries.discover_months)
def test_months_are_extracted_from_file_names(feeds, result):
    expected = [
        (feed, month, count, position)
        for feed, files in feeds.items()
        for position, (month, count) in enumerate(
            sorted(Counter(f.month for f in files if f.month).items()), 1
        )
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.route_delta_files)
def test_deltas_are_routed(feeds, result):
    deltas = [file for file in all_files(feeds) if file.folder == "delta"]
    expected = [
        (file.path, file.feed, file.month, *by_hand.route(file, feeds[file.feed]))
        for file in deltas
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.feed_failures)
def test_invalid_files_are_reported(feeds, result):
    expected = [
        (feed, *error)
        for feed, files in feeds.items()
        for error in by_hand.find_file_errors(files).items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.merged_table_columns)
def test_columns_are_appended_by_deltas_with_upserts(feeds, result):
    expected = [
        (snapshot.feed, snapshot.name, name, position, month)
        for snapshot, states in tables(feeds)
        for position, (name, month) in enumerate(states[-1][1].items(), 1)
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.feed_key_checks)
def test_keys_are_checked_after_each_delta(feeds, result):
    expected = [
        (
            snapshot.feed,
            snapshot.name,
            month,
            len(rows),
            *count_key_violations(snapshot, rows),
        )
        for snapshot, states in tables(feeds)
        for month, _, rows in states
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.etl_raw_feeds)
def test_valid_feeds_are_refreshed_independently(feeds, result):
    parsers = dict.fromkeys(TIME_COLUMNS, by_hand.eastern) | dict.fromkeys(
        [RATING, COLUMNS[8]], by_hand.number
    )
    expected = [
        (
            snapshot.feed,
            *(
                parsers[name](row.get(name)) if name in parsers else row.get(name)
                for name in COLUMNS[:10]
            ),
        )
        for snapshot, states in tables(feeds, sound_only=True)
        if snapshot.name == INTERACTIONS
        for row in states[-1][2]
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.etl_any_table_set)
def test_undeclared_tables_are_all_refreshed(feeds, result):
    expected = [
        (
            snapshot.feed,
            snapshot.name,
            len(states[-1][2]),
            len(states) - 1,
            *count_key_violations(snapshot, states[-1][2]),
        )
        for snapshot, states in tables(feeds, sound_only=True)
    ]
    assert_same_rows(result.drop_columns("typed_columns"), expected)


def test_undeclared_tables_are_published_with_inferred_types_and_sanitized_names(
    spark, tmp_path, caplog
):
    files = {
        "a/initial/wait-times.csv": "id,share,open,Feed,a.b,action\n1,1,True,x,,kept\n2,2,false,y,,old\n",
        "a/delta/wait-times_delta_202502.csv": "action,id,share,late\nupdate,2,0.5,7\ndelete,9,junk,junk\n",
        "b/initial/wait-times.csv": "id,share\nnot a number,none\n",
        "b/delta/wait-times_delta_202502.csv": "id\n1\n",
    }
    schema = create_scratch_schema(spark)
    with caplog.at_level(logging.WARNING):
        result = refresh_undeclared_feeds(
            make_feed_files_df(spark, files),
            str(tmp_path),
            ["wait-times"],
            "json",
            schema,
        )
    published_df = spark.table(f"{schema}.wait_times")
    assert published_df.dtypes == [
        ("feed", "string"),
        ("id", "bigint"),
        ("share", "double"),
        ("open", "boolean"),
        ("Feed_2", "string"),
        ("a_b", "string"),
        ("action", "string"),
        ("late", "bigint"),
    ]
    assert_same_rows(
        published_df,
        [("a", 1, 1.0, True, "x", None, "kept", None), ("a", 2, 0.5, *[None] * 4, 7)],
    )
    assert_same_rows(result.tables["wait-times"], published_df)
    assert collect_tuples(result.failures) == [
        ("b", "b/delta/wait-times_delta_202502.csv", "missing_column")
    ]
    assert "1 feeds failed" in caplog.text


def test_keys_are_cast_per_feed_before_replay_and_validation(spark, tmp_path):
    files = {
        "a/initial/t.csv": "id\n007\n7\n08\n9007199254740993\n9007199254740992\n",
        "a/delta/t_delta_202502.csv": "id,action\n8,delete\n",
        "b/initial/t.csv": "id\n1.5\n",
        "b/initial/interactions.csv": "id,timestamp,satisfaction_rating,notes\nx,2025-01-15 12:00:00, 4.5 ,\n",
        "c/initial/t.csv": "id\n",
    }
    with new_scratch_tables(spark) as leaked_tables:
        result = refresh_undeclared_feeds(
            make_feed_files_df(spark, files), str(tmp_path), ["t", "interactions"]
        )
    expected_ids = [
        ("a", "7"),
        ("a", "7"),
        ("a", "9007199254740993"),
        ("a", "9007199254740992"),
        ("b", "1.5"),
    ]
    assert_same_rows(result.tables["t"], expected_ids)
    assert_same_rows(
        result.tables["interactions"],
        [("b", "x", by_hand.eastern("2025-01-15 12:00:00"), 4.5, None)],
    )
    feed_a_records = [
        json.loads(record)
        for (record,) in collect_tuples(
            result.rows.filter("feed = 'a'").select("record")
        )
    ]
    assert (
        sorted(record["id"] for record in feed_a_records) == [7, 7, 2**53, 2**53 + 1]
        and not leaked_tables
    )
    expected_summary = [
        ("a", "id bigint", 4, 1, 0, 1),
        ("b", "id double", 1, 0, 0, 0),
        ("c", "id string", 0, 0, 0, 0),
    ]
    assert_same_rows(
        result.summary().filter("table_name = 't'").drop("table_name"), expected_summary
    )


def test_executed_plan_count_is_independent_of_table_count(spark, tmp_path):
    plan_counts = []
    for n_tables in (1, 40):
        files = {
            f"{feed}/initial/t{feed % n_tables}.csv": f"id,c{feed % n_tables}\n1,x\n"
            for feed in range(40)
        }
        with executed_plans(spark) as plans:
            result = refresh_undeclared_feeds(
                make_feed_files_df(spark, files), str(tmp_path / str(n_tables))
            )
        plan_counts.append(len(plans))
        assert result.rows.count() == 40
    assert plan_counts[0] == plan_counts[1]


def test_feeds_are_read_from_a_folder(spark, tmp_path):
    files = {
        "desk 1/initial/t.csv": "\ufeffid\r\né\r\n",
        "desk 1/delta/t_delta_202502.csv": "",
        "desk%2/delta/t_delta_202502.csv": "id,action\n",
    }
    for path, text in (
        files | {"desk 1/delta/old/t.csv": "x", "desk 1/initial/notes.txt": "x"}
    ).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    assert_same_rows(read_feed_folder(spark, str(tmp_path)), files.items())
    (tmp_path / "desk 1/initial/_u.csv").write_text("id\n")
    with pytest.raises(ValueError, match="rename _u.csv"):
        read_feed_folder(spark, str(tmp_path))
