"""Test the parallel CSV reader against the reference parser. The malformed files are synthetic test data."""

import itertools
import random

import pytest

from deskledger.scratch import ScratchSpace
from deskledger.sources.csv_files import parse_records, read_csv, summarize_records
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    executed_stages,
    count_input_rows,
    settings,
    collect_tuples,
)


def read(spark, tmp_path, text):
    (tmp_path / "t.csv").write_bytes(text.encode())
    return read_csv(spark, str(tmp_path / "t.csv"))


def file_split_settings(max_partition_bytes, max_partitions):
    return {
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.files.maxPartitionNum": str(max_partitions),
    }


@pytest.mark.parametrize("range_bytes", [4, 1 << 20])
def test_parsing_matches_reference_regardless_of_split_boundaries(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    texts = [
        "".join(chars)
        for length in range(3)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    header_lines = ["x,y,z\n", "\ufeffx,y,z\r\n", '\n"x\n",y,z\n']
    fragments = ["a", ",", '"', '"', "\r", "\n", '\n"', "\r\n"]
    texts += [
        rng.choice(header_lines) + "".join(rng.choices(fragments, k=rng.randint(1, 16)))
        for _ in range(80)
    ]
    paths = [tmp_path / f"{file_index}.csv" for file_index in range(len(texts))]
    for path, text in zip(paths, texts):
        path.write_bytes(text.encode())
    serial_listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
    }
    with settings(spark, file_split_settings(range_bytes, 2) | serial_listing_conf):
        records_df = parse_records(
            spark, list(map(str, paths)), ScratchSpace(spark, "csv")
        )
    summaries = collect_tuples(summarize_records(records_df))
    valid_headers = {
        file_index: header for file_index, header, _, error in summaries if not error
    }
    actual = collect_tuples(
        records_df.filter("header IS NULL").select(
            "delivery", "n_fields", "field_0", "field_1", "field_2"
        )
    )
    for file_index, text in enumerate(texts):
        header, *records = by_hand.parse_csv(text) or [None]
        assert valid_headers.get(file_index) == header or len(
            set(valid_headers[file_index])
        ) < len(valid_headers[file_index]), repr(text)
        expected = [
            (
                file_index,
                len(record),
                *(field or None for field in (record + [""] * 3)[:3]),
            )
            for record in records
        ]
        assert_same_rows(
            [row for row in actual if row[0] == file_index and header], expected
        )
    for file_index, _, row_count, _ in summaries:
        assert row_count == sum(row[0] == file_index for row in actual), repr(
            texts[file_index]
        )


def test_counts_and_validates_files_without_rescanning_regular_records(spark, tmp_path):
    edge_case_records = '\n,\r\n\r\n1,"two\n\nlines"\nNA,NA\n'
    texts = {
        "parts/part-0.csv": "id,notes\n" + "1,plain\n" * 3000 + edge_case_records,
        "parts/part-1.csv": "\r\nid,notes\r\n"
        + edge_case_records
        + "1,plain\n" * 2000
        + "2,unended",
        "parts/part-2.csv": "id,notes\n",
        "broken_header.csv": '"i\nd",notes\n1,a\n1,a\n',
        "too_wide.csv": "id\n1\n2,surplus\n3\n",
    }
    (tmp_path / "parts").mkdir()
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    paths = [
        str(tmp_path / name) for name in ("parts", "broken_header.csv", "too_wide.csv")
    ]
    records_df = parse_records(spark, paths, ScratchSpace(spark, "csv"))
    with executed_stages(spark) as stages:
        summaries = sorted(collect_tuples(summarize_records(records_df)))
    assert summaries == [
        (0, ["id", "notes"], 5007, None),
        (1, ["i\nd", "notes"], 2, None),
        (2, ["id"], 3, "has more fields than its header in record 2"),
    ]
    assert 0 < count_input_rows(stages) < 50


def test_reads_single_file_in_parallel_when_multiline_records_span_splits(
    spark, tmp_path
):
    notes = [
        "plain",
        '"a,b"',
        '"two\r\nlines"',
        '"""\n7,looks like a record\n"""',
        '27" wide',
    ]
    notes.append('"' + "long\n" * 900 + '"')
    rng = random.Random(0)
    sampled_notes = rng.choices(notes, [60, 20, 10, 10, 5, 1], k=1500) + rng.choices(
        notes[:2], k=1500
    )
    text = "id,notes\n" + "".join(
        f"{row_id},{note}\n" for row_id, note in enumerate(sampled_notes)
    )
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, file_split_settings(2000, 8) | large_input_conf):
        df = read(spark, tmp_path, text)
    assert len(df.inputFiles()) > 3
    assert_same_rows(df, map(tuple, by_hand.parse_csv(text)[1:]))


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_preserves_field_text_with_mixed_line_endings(spark, tmp_path, header_end):
    lines = [
        '1,"a, ""b""\r\nc"',
        "",
        '2, 27" back\\ ',
        "3,NA",
        "#4",
        '5,""',
        "",
        '8,"ab"cd',
        '"6,""7"""',
    ]
    record_end = "\n" if "\r" in header_end else "\r\n"
    df = read(spark, tmp_path, '\ufeff"id",notes' + header_end + record_end.join(lines))
    null_note_rows = [(key, None) for key in ("3", "#4", "5", '6,"7"')]
    assert df.columns == ["id", "notes"]
    assert_same_rows(
        df,
        [("1", 'a, "b"\r\nc'), ("2", ' 27" back\\ '), ("8", "abcd"), *null_note_rows],
    )


@pytest.mark.parametrize(
    ("text", "columns"),
    [
        ("\ufeffid\n1\n", ["id"]),
        ('\n\n,"a,""b"""\n1,2\n', ["unnamed_1", 'a,"b"']),
        ('"a\n", b \r\n1,2', ["a\n", " b "]),
        ("Note,note\n1,2\n", ["Note", "note_2"]),
    ],
)
def test_preserves_header_names_unless_empty_or_duplicate(
    spark, tmp_path, text, columns
):
    df = read(spark, tmp_path, text)
    assert (df.columns, collect_tuples(df)) == (columns, [("1", "2")[: len(columns)]])


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    for file_index, text in enumerate(["a,b\n1,2\n", "b,a\n2,1\n"]):
        (tmp_path / f"part-{file_index}.csv").write_text(text)
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_rejects_unterminated_quoted_field(spark, tmp_path):
    with pytest.raises(ValueError, match="ends inside quotes in record 1"):
        read(spark, tmp_path, 'id,notes\n1,"open\n2,b\n3,c\n')
