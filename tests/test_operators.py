"""Test ranking, quantile, sampling, interval and graph operators against brute-force results."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest

from deskledger.operators.intervals import (
    summarize_interval_coverage,
    daily_peak_concurrency,
)
from deskledger.operators.linking import connected_components, build_signature_edges
from deskledger.operators.ranking import (
    exact_quantiles,
    rank_descending,
    sample_per_group,
    top_n_per_group,
)
from deskledger.operators.relational import join_on_keys
from tests.helpers import assert_same_rows, make_df, collect_tuples

GROUPS = ["a", "a", "a", "b", "", None]


@pytest.fixture
def scores():
    rng = random.Random(1)
    values = [*range(-5, 6), *range(10_000, 10_020), -(2**63), 2**63 - 1, 2**63 - 2]
    return [(rng.choice(GROUPS), rng.choice(values)) for _ in range(400)] + [
        ("alone", 3)
    ]


@pytest.fixture
def spans():
    """Generate intervals on a coarse grid around a DST transition, so many touch, coincide, nest or cross midnight."""
    rng = random.Random(2)
    origin = datetime(2024, 11, 1, tzinfo=timezone.utc)
    step = timedelta(minutes=20)
    starts = [
        origin
        + step * rng.randrange(400)
        + timedelta(microseconds=rng.choice([0, 0, 1]))
        for _ in range(300)
    ]
    rows = [
        (
            rng.choice(GROUPS),
            start,
            start + step * rng.choice([0.1, 0.5, 1, 1, 1, 2, 3, 20]),
        )
        for start in starts
    ]
    return rows + rows[:20]


def test_join_distinguishes_keys_with_hash_collisions(spark):
    df = make_df(spark, "a string, b string", [("x", None), (None, "x"), (None, None)])
    lookup_df = make_df(
        spark, "a string, b string, found int", [("x", None, 1), (None, None, 2)]
    )
    joined_df = join_on_keys(df, lookup_df, ["a", "b"], "left")
    assert_same_rows(joined_df, [("x", None, 1), (None, "x", None), (None, None, 2)])


def test_rank_and_top_n_per_group_match_brute_force(spark, scores):
    df = make_df(spark, "g string, v bigint", scores).repartition(5)
    expected = [
        (g, v, 1 + sum(other_g == g and other_v > v for other_g, other_v in scores))
        for g, v in scores
    ]
    assert_same_rows(rank_descending(df, ["g"], "v"), expected)
    assert_same_rows(
        top_n_per_group(df, ["g"], "v", 10), [row for row in expected if row[2] <= 10]
    )


def test_exact_quantiles_use_nearest_rank(spark, scores):
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    groups = {g: sorted(v for other_g, v in scores if other_g == g) for g, _ in scores}
    expected = [
        (g, *(values[math.ceil(len(values) * q) - 1] for q in quantiles.values()))
        for g, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(
            make_df(spark, "g string, v bigint", scores), ["g"], "v", quantiles
        ),
        expected,
    )


def test_sampling_is_deterministic_and_unbiased_by_rows_per_unit(spark):
    df = spark.range(60_000).selectExpr(
        "id % 600 AS g", "least(id DIV 600, 19) AS unit"
    )
    sampled_rows = collect_tuples(sample_per_group(df, ["g"], "unit", 5))
    assert_same_rows(
        sample_per_group(df.repartition(7), ["g"], "unit", 5), sampled_rows
    )
    assert set(sampled_rows) != set(
        collect_tuples(sample_per_group(df, ["g"], "unit", 5, seed=1))
    )
    sample_counts = Counter(unit for _, unit, _, _ in sampled_rows)
    assert len(sample_counts) == 20 and all(
        110 < count < 190 for count in sample_counts.values()
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_daily_peak_concurrency_matches_brute_force(spark, spans, zone):
    concurrency_by_day = {}
    for group, start, _ in sorted(spans, key=lambda span: span[1]):
        local_start = start.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        concurrency = sum(g == group and s <= start < e for g, s, e in spans)
        concurrency_by_day.setdefault((group, local_start.date()), []).append(
            (concurrency, local_start)
        )
    expected = [
        (*key, len(events), *max(events, key=lambda event: event[0]))
        for key, events in concurrency_by_day.items()
    ]
    assert_same_rows(
        daily_peak_concurrency(
            make_df(spark, "g string, start timestamp, end timestamp", spans), "g", zone
        ),
        expected,
    )


def test_interval_coverage_matches_sequential_merge(spark, spans):
    def total_seconds(intervals):
        return sum(
            (end - start for start, end in intervals), timedelta()
        ).total_seconds()

    expected = []
    for group in set(GROUPS):
        group_intervals = sorted(span[1:] for span in spans if span[0] == group)
        merged = []
        for start, end in group_intervals:
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        expected.append(
            (
                group,
                len(group_intervals),
                total_seconds(group_intervals),
                len(merged),
                total_seconds(merged),
            )
        )
    assert_same_rows(
        summarize_interval_coverage(
            make_df(spark, "g string, start timestamp, end timestamp", spans), "g"
        ),
        expected,
    )


def test_connected_components_handles_long_paths_cycles_and_stars(spark):
    shuffled_path = random.Random(3).sample(range(500), 500)
    ordered_path = list(range(1000, 1300))
    cycle = [2002, 2000, 2001]
    edges = [
        edge
        for path in (shuffled_path, ordered_path, cycle + cycle[:1])
        for edge in zip(path, path[1:])
    ]
    edges += [(3200, leaf) for leaf in range(3000, 3200)]
    edges_df = make_df(
        spark, "high int, low int", [(max(edge), min(edge)) for edge in edges]
    )
    components = (shuffled_path, ordered_path, cycle, range(3000, 3201))
    expected = [
        (vertex, min(component), len(component))
        for component in components
        for vertex in component
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_shared_signature_yields_one_edge_per_id_instead_of_all_pairs(spark):
    df = spark.range(3000).selectExpr("id DIV 3 AS id", "'same' AS signature")
    assert_same_rows(
        build_signature_edges(df, "id", ["signature"]),
        [(high, 0) for high in range(1, 1000)],
    )
