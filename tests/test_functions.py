"""Unit tests for timestamp, numeric, action and naming functions."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import SparkRuntimeException

from deskledger.functions.names import catalog_names
from deskledger.functions.numbers import floored_mean, parse_as, parse_number
from deskledger.functions.text import MISSING_MARKERS, normalize_action, null_if_missing
from deskledger.functions.times import (
    elapsed_minutes,
    parse_instant,
    to_local_time,
    wall_clock_minutes,
)
from deskledger.operators.cleaning import (
    clean_interactions,
    localize_timestamps,
    with_instants,
)
from deskledger.sources.column_types import infer_types
from tests import by_hand
from tests.helpers import make_df, settings, collect_tuples

EASTERN_TIMES = {
    "2025-03-09T06:59:00Z": datetime(2025, 3, 9, 1, 59),
    "2025-03-09 07:00:00": datetime(2025, 3, 9, 3),
    "2025-11-02 05:30:00": datetime(2025, 11, 2, 1, 30),
    "2025-11-02 06:30:00": datetime(2025, 11, 2, 1, 30),
    "2025-03-30 02:30:00": datetime(2025, 3, 29, 22, 30),
    "2025-03-30 06:30:00": datetime(2025, 3, 30, 2, 30),
    "2025-01-01 04:59:59.000001": datetime(2024, 12, 31, 23, 59, 59, 1),
    "2025-01-15T12:00:00+02:00": datetime(2025, 1, 15, 5),
    "  2025-01-15 12:00:00.25-00:30 ": datetime(2025, 1, 15, 7, 30, 0, 250_000),
    " 2024-02-29T12:00:00Z ": datetime(2024, 2, 29, 7),
    "1969-07-20 20:17:40.5": datetime(1969, 7, 20, 16, 17, 40, 500_000),
    "9999-12-31 23:59:59.999999": datetime(9999, 12, 31, 18, 59, 59, 999_999),
}
INVALID_TIMESTAMPS = [
    "2025-02-29 00:00:00",
    "0000-01-01 00:00:00",
    "2025-01-15 24:00:00",
    "2025-01-15 23:59:60",
    "2025-01-15 12:00:00+24:00",
    "2025-01-15 12:00:00+0200",
    "2025-01-15 12:00:00.1234567",
    "2025-01-15 12:00:00 UTC",
    "2025-01-15 12:00:00\n",
    "2025-01-15 12:00",
    "2025-1-5 1:02:03",
    "２０２５-01-15 12:00:00",
    "",
    None,
]


def evaluate(spark, texts, column):
    return dict(
        collect_tuples(
            make_df(spark, "text string", [(text,) for text in texts]).select(
                "text", column
            )
        )
    )


@pytest.mark.parametrize(
    "session_zone", ["UTC", "Europe/Berlin", "America/New_York", "Asia/Kolkata"]
)
def test_timestamp_strings_convert_to_eastern_in_any_session_time_zone(
    spark, session_zone
):
    expected = EASTERN_TIMES | dict.fromkeys(INVALID_TIMESTAMPS)
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert (
            evaluate(spark, expected, to_local_time(parse_instant("text"))) == expected
        )


def mutate_texts(texts, alphabet, count=20_000):
    """Generate fuzz inputs by randomly replacing, inserting or deleting up to two characters per string."""
    rng, results = random.Random(5), set()
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randrange(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        results.add(text)
    return results


def test_fuzzed_timestamps_match_reference_parser(spark):
    texts = mutate_texts(
        [text for text in EASTERN_TIMES if "202" in text], "0123456789 TZz+-:.\t"
    )
    assert evaluate(spark, texts, parse_instant("text")) == {
        text: by_hand.instant(text) for text in texts
    }


def test_fuzzed_numbers_match_reference_parser(spark):
    texts = mutate_texts(["4", " -12.50 ", "+.5e-3", "1E308"], "019 +-.,eEdfx\n")
    assert evaluate(spark, texts, parse_number("text")) == {
        text: by_hand.number(text) for text in texts
    }


def test_minutes_truncate_toward_zero_and_dst_affects_only_wall_clock_minutes(spark):
    intervals = [
        ("2025-01-15 10:00:50", "2025-01-15 10:05:10"),
        ("2025-01-15 10:05:10", "2025-01-15 10:00:50"),
        ("2025-03-09 06:58:00", "2025-03-09 07:03:00"),
    ]
    df = with_instants(
        make_df(spark, "a string, b string", intervals), start="a", end="b"
    )
    minutes_df = localize_timestamps(df, ["a", "b"]).select(
        elapsed_minutes("start", "end"), wall_clock_minutes("a", "b")
    )
    assert collect_tuples(minutes_df) == [(4, 4), (-4, -4), (5, 65)]


def test_cleaning_skips_missing_columns_and_is_idempotent(spark):
    df = make_df(
        spark,
        "id int, interaction_end string, other string",
        [(1, "2025-01-15 12:00:00", "x")],
    )
    assert collect_tuples(clean_interactions(clean_interactions(df))) == [
        (1, datetime(2025, 1, 15, 7), "x")
    ]


def test_cleaning_accepts_typed_input_and_custom_time_zone(spark):
    noon = datetime(2025, 1, 15, 12, tzinfo=timezone.utc)
    df = make_df(
        spark,
        "timestamp timestamp, interaction_end int, satisfaction_rating int",
        [(noon, None, 4)],
    )
    assert collect_tuples(clean_interactions(df, "Asia/Kolkata")) == [
        (datetime(2025, 1, 15, 17, 30), None, 4.0)
    ]


def test_strict_cleaning_rejects_invalid_timestamps_but_allows_missing_values(spark):
    df = make_df(
        spark, "timestamp string", [(None,), ("",), ("N/A",), ("2025-01-15 12:00:00",)]
    )
    assert collect_tuples(localize_timestamps(df, strict=True)) == [(None,)] * 3 + [
        (datetime(2025, 1, 15, 7),)
    ]
    with pytest.raises(
        SparkRuntimeException, match="Unreadable time in timestamp: pending"
    ):
        localize_timestamps(
            make_df(spark, "timestamp string", [("pending",)]), strict=True
        ).collect()


def test_with_instants_rejects_timestamp_ntz_columns(spark):
    with pytest.raises(TypeError, match="as delivered"):
        with_instants(
            make_df(spark, "interaction_start timestamp_ntz", []),
            start="interaction_start",
        )


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "4": 4.0,
        " 4.5 ": 4.5,
        "+2": 2.0,
        ".5": 0.5,
        "3.": 3.0,
        "1e1": 10.0,
        "-1": -1.0,
        "1E-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e1",
        "NaN",
        "inf",
        "1e999",
        "4,5",
        "5d",
        "3f",
        "4/5",
        "0x10",
        "５",
        "4\n",
        "\t4",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, expected, parse_number("text")) == expected


def test_bigint_parsing_preserves_precision_and_accepts_zero_fraction(spark):
    expected = {
        "9223372036854775807": 2**63 - 1,
        " -12.0 ": -12,
        "+7": 7,
        "12.5": None,
        "9223372036854775808": None,
    }
    assert evaluate(spark, expected, parse_as("text", "bigint")) == expected


def test_type_inference_selects_narrowest_lossless_type(spark):
    rows = [("1", "1", "True", "true", None, "9" * 20, "1" + "0" * 20, "1e-400")]
    rows += [(None, "2.5", "FALSE", "1", None, "1", "1", "0")]
    df = make_df(spark, ", ".join(f"{name} string" for name in "abcdefgh"), rows)
    expected = "bigint double boolean string string string double string".split()
    assert list(infer_types(df, df.columns).values()) == expected


def test_floored_mean_rounds_down_exactly(spark):
    cases = {
        (23, 20): 1.15,
        (5, 3): 1.66,
        (-5, 3): -1.67,
        (2 * 10**15 - 1, 10**15): 1.99,
    }
    cases |= {(1, 0): None, (None, 3): None}
    means_df = make_df(spark, "total bigint, n bigint", cases).select(
        floored_mean("total", "n")
    )
    assert [mean for (mean,) in collect_tuples(means_df)] == list(cases.values())
    assert collect_tuples(
        make_df(spark, "total double, n int", [(2.3, 2)]).select(
            floored_mean("total", "n")
        )
    ) == [(1.15,)]


def test_normalize_action_ignores_case_and_surrounding_whitespace(spark):
    valid = {"add": "add", " Update\u00a0": "update", "\u3000DELETE\t\n": "delete"}
    expected = valid | dict.fromkeys(["deleted", "up date", "\u200badd", "", None])
    assert evaluate(spark, expected, normalize_action("text")) == expected


def test_missing_value_markers_must_match_exactly(spark):
    expected = dict.fromkeys(["", *MISSING_MARKERS]) | {
        text: text for text in (" NA", "Null", "none", " ")
    }
    assert evaluate(spark, expected, null_if_missing("text")) == expected


def test_catalog_names_are_sanitized_and_unique_with_valid_names_preserved():
    names = catalog_names(
        ["a b", "ID", "id", "a_b", "", "_x", "feed"], reserved=["feed"]
    )
    assert list(names.values()) == [
        "a_b_2",
        "ID_2",
        "id",
        "a_b",
        "unnamed",
        "x",
        "feed_2",
    ]
