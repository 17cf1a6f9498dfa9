"""Test sketch estimates and samples against exact results."""

import pytest

from deskledger.queries import calls, reports, reports_sql
from deskledger.reports.estimates import estimate_distinct_ids, write_id_sketches
from tests import by_hand
from tests.helpers import (
    read_parquet_records,
    run_sql,
    parametrize_queries,
    collect_tuples,
)


def assert_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    for group, count in exact.items():
        assert estimated[group] == pytest.approx(count, rel=0.05), group


def read_phone_calls(data_dir):
    return [
        row
        for row in read_parquet_records(data_dir, "interactions")
        if row["channel"] == "phone"
    ]


@parametrize_queries(reports.approx_report_counts)
def test_approx_report_has_exact_groups_and_minutes(data_dir, result):
    estimated = collect_tuples(result)
    exact = collect_tuples(run_sql(data_dir, reports_sql.SUPPORT_REPORT))
    assert_close_counts(
        *({(*row[:4], row[6]): row[4] for row in rows} for rows in (estimated, exact))
    )
    assert all(row[5] == (row[4] if row[1] == "phone" else 0) for row in estimated)


@parametrize_queries(reports.approx_ids_ever_recorded)
def test_distinct_id_estimates_are_within_tolerance_and_row_counts_are_exact(
    data_dir, result
):
    estimated = collect_tuples(result)
    exact = collect_tuples(run_sql(data_dir, reports_sql.EXACT_IDS_EVER_RECORDED))
    assert_close_counts(
        *({row[:3]: row[3] for row in rows} for rows in (estimated, exact))
    )


def test_sketches_stay_small_and_batch_writes_are_idempotent(spark, tmp_path):
    def make_batch(month, first_id):
        literal_columns = [
            "'C1' AS contact_center_id",
            "'2025-01-15 12:00:00' AS interaction_start",
            f"'{month}' AS batch_month",
        ]
        return spark.range(first_id, first_id + 200_000).selectExpr(
            "string(id) AS interaction_id", *literal_columns
        )

    for month, first_id in [("", 0), ("202502", 100_000), ("202502", 100_000)]:
        write_id_sketches(make_batch(month, first_id), str(tmp_path))
    assert collect_tuples(estimate_distinct_ids(spark, str(tmp_path))) == [
        ("Q1 2025", "C1", 400_000, pytest.approx(300_000, 0.05))
    ]
    assert sum(part.stat().st_size for part in tmp_path.glob("*/part-*")) < 50_000


@parametrize_queries(calls.approx_duration_percentiles)
def test_approx_percentiles_are_observed_values_within_rank_tolerance(data_dir, result):
    durations = {}
    for row in read_phone_calls(data_dir):
        if row["call_duration_minutes"] is not None:
            durations.setdefault(row["contact_center_id"], []).append(
                row["call_duration_minutes"]
            )
    rows = collect_tuples(result)
    assert {row[0]: row[1] for row in rows} == {
        center: len(values) for center, values in durations.items()
    }
    for center, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in durations[center]
            assert (
                sum(value < estimate for value in durations[center]) / count
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in durations[center]) / count
                >= quantile - 0.005
            )


@parametrize_queries(calls.call_review_sample)
def test_review_sample_has_up_to_five_distinct_calls_per_center_and_month(
    data_dir, result
):
    strata, samples = {}, {}
    for row in read_phone_calls(data_dir):
        if row["interaction_id"] is not None and (
            start := by_hand.eastern(row["interaction_start"])
        ):
            strata.setdefault(
                (row["contact_center_id"], start.date().replace(day=1)), set()
            ).add(row["interaction_id"])
    for center, month, sample_rank, count, interaction_id in collect_tuples(result):
        assert count == len(strata[center, month])
        samples.setdefault((center, month), []).append((sample_rank, interaction_id))
    for stratum, ids in strata.items():
        sample_ranks, sampled_ids = zip(*sorted(samples[stratum]))
        assert sample_ranks == tuple(range(1, min(5, len(ids)) + 1))
        assert len(ids.intersection(sampled_ids)) == len(sample_ranks)
