"""Test bucket boundaries against exhaustive search, and check batch packing invariants."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskledger.llm.packing import optimal_boundaries, pack_batches
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import collect_dicts, with_conflicting_columns

TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long"
ROWS = [(i, 17 if i % 3 == 0 else i * 37 % 150 + 1) for i in range(600)]
ROWS += [
    (600, None),
    (601, 0),
    (602, -4),
    (603, 64),
    (604, 10_000),
    (None, 9),
    (1, 38),
    (1, 38),
]
PACKING_OPTIONS = {"max_length": 64, "n_buckets": 5, "token_budget": 256}


def padded_size(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=10),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


@pytest.fixture(scope="module")
def packed(spark):
    return collect_dicts(
        pack_batches(
            with_conflicting_columns(make_df(spark, TOKEN_COUNT_SCHEMA, ROWS)),
            **PACKING_OPTIONS,
        )
    )


def test_every_token_is_in_exactly_one_sequence(packed):
    token_counts = [(doc_id, max(total or 0, 0)) for doc_id, total in ROWS]
    expected = [
        (doc_id, start, min(total - start, 64))
        for doc_id, total in token_counts
        for start in range(0, total or 1, 64)
    ]
    assert Counter(
        (row["doc_id"], row["token_start"], row["n_tokens"]) for row in packed
    ) == Counter(expected)
    assert {row["doc_id"] for row in packed if row["batch_id"] is None} == {
        600,
        601,
        602,
    }


def test_batches_fit_token_budget_and_are_full_except_last_per_bucket(packed):
    batches = defaultdict(list)
    for row in packed:
        batches[row["batch_id"]].append(row)
    del batches[None]
    boundaries = optimal_boundaries(
        Counter(row["n_tokens"] for row in packed if row["n_tokens"]), 5
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        [length] = {
            min(bound for bound in boundaries if bound >= row["n_tokens"])
            for row in rows
        }
        assert {(row["bucket"], row["padded_length"]) for row in rows} == {
            (boundaries.index(length), length)
        }
        assert (
            sorted(row["slot"] for row in rows) == list(range(len(rows)))
            and len(rows) * length <= 256
        )
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0]["padded_length"] != length
        )
        assert is_last or len(rows) == 256 // length


def test_packing_is_independent_of_partitioning_and_sharding(spark, packed):
    repacked_df = pack_batches(
        make_df(spark, TOKEN_COUNT_SCHEMA, ROWS[::-1]).repartition(5),
        **PACKING_OPTIONS,
        shard_rows=4,
    )
    assert to_multiset(repacked_df) == to_multiset(
        [tuple(row.values()) for row in packed]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_tokens(spark, rows):
    assert pack_batches(make_df(spark, TOKEN_COUNT_SCHEMA, rows)).count() == len(rows)


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token_budget"):
        pack_batches(
            make_df(spark, TOKEN_COUNT_SCHEMA, []), max_length=100, token_budget=99
        )
