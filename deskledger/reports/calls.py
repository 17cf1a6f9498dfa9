"""Call duration analysis: agent work time, post-resolution time and outliers.

Post-resolution time is the difference between published wall-clock timestamps, matching what table consumers
would compute. Work time is elapsed time, unaffected by DST transitions, so it requires `raw_interactions`.
Parameters named `cleaned_interactions` expect the output of `clean_interactions`; `interactions` accepts either.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc_nulls_last, expr, when

from deskledger.functions.numbers import floored_mean
from deskledger.functions.times import (
    EASTERN,
    elapsed_minutes,
    to_local_date,
    truncate_to_month,
    wall_clock_minutes,
)
from deskledger.operators.cleaning import clean_interactions, with_instants
from deskledger.operators.ranking import (
    exact_quantiles,
    sample_per_group,
    top_n_per_group,
)
from deskledger.operators.relational import join_on_keys, salted_sort
from deskledger.schemas import END, IS_CALL, RATING, RESOLUTION, START
from deskledger.scratch import materialize

DURATION_COLUMN = "call_duration_minutes"


def post_resolution_gap(interactions: DataFrame) -> DataFrame:
    """Return cleaned phone calls, longest first, with the minutes from resolution to end as `timediff`."""
    calls = salted_sort(interactions.filter(IS_CALL), desc_nulls_last(DURATION_COLUMN))
    return _with_resolution_gap(clean_interactions(calls))


def longest_calls(interactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each center's `top_n` longest calls, including ties. Only the selected rows are cleaned."""
    calls = interactions.filter(IS_CALL).select(
        "contact_center_id", "interaction_id", DURATION_COLUMN, RESOLUTION, END, RATING
    )
    top_calls = _with_resolution_gap(
        clean_interactions(
            top_n_per_group(calls, ["contact_center_id"], DURATION_COLUMN, top_n)
        )
    )
    return top_calls.select(
        "contact_center_id",
        "rank",
        "interaction_id",
        DURATION_COLUMN,
        "timediff",
        RATING,
    )


def survey_gap_by_center(
    cleaned_interactions: DataFrame, centers: DataFrame
) -> DataFrame:
    """Count each center's calls that have a post-resolution gap, a rating, or both."""
    totals = (
        _with_resolution_gap(cleaned_interactions.filter(IS_CALL))
        .groupBy("contact_center_id")
        .agg(
            expr("count(*) AS calls"),
            expr("count_if(timediff > 0) AS calls_with_gap"),
            expr(f"count({RATING}) AS rated_calls"),
            expr(
                f"count_if(timediff > 0 AND {RATING} IS NOT NULL) AS rated_calls_with_gap"
            ),
            expr("sum(timediff) AS gap_minutes"),
        )
    )
    return _sum_by_center_name(totals, centers)


def aggregate_work_time(raw_interactions: DataFrame, group_column: str) -> DataFrame:
    """Count `calls` with valid start and resolution timestamps and sum their whole `work_minutes` per group."""
    calls = with_instants(
        raw_interactions.filter(IS_CALL), start=START, resolution=RESOLUTION
    )
    work_times = calls.withColumn(
        "work", elapsed_minutes("start", "resolution")
    ).filter("work IS NOT NULL")
    return work_times.groupBy(group_column).agg(
        expr("count(*) AS calls"), expr("sum(work) AS work_minutes")
    )


def agent_work_time(raw_interactions: DataFrame, centers: DataFrame) -> DataFrame:
    """Aggregate call time from start to resolution per center, which excludes any end-of-call survey."""
    totals = _sum_by_center_name(
        aggregate_work_time(raw_interactions, "contact_center_id"), centers
    )
    return totals.withColumn("avg_work_minutes", floored_mean("work_minutes", "calls"))


def check_recorded_durations(raw_interactions: DataFrame) -> DataFrame:
    """Count each center's calls by whether the recorded duration matches the work time or the full call."""
    calls = with_instants(
        raw_interactions.filter(IS_CALL), start=START, resolution=RESOLUTION, end=END
    )
    durations = {
        "work": elapsed_minutes("start", "resolution"),
        "whole_call": elapsed_minutes("start", "end"),
    }
    rules = {
        "incomplete": f"{DURATION_COLUMN} IS NULL OR work IS NULL OR whole_call IS NULL",
        "out_of_order": "resolution < start OR end < resolution",
        "equals_work": f"{DURATION_COLUMN} = work",
        "equals_whole_call": f"{DURATION_COLUMN} = whole_call",
        "unexplained": "true",
    }
    first_matching_rule = coalesce(
        *(when(expr(condition), name) for name, condition in rules.items())
    )
    return (
        calls.withColumns(durations)
        .withColumn("verdict", first_matching_rule)
        .groupBy("contact_center_id")
        .agg(
            expr("count(*) AS calls"),
            *(expr(f"count_if(verdict = '{name}') AS {name}") for name in rules),
        )
    )


def call_duration_outliers(
    interactions: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return calls whose duration exceeds Q3 + `iqr_multiplier` * IQR for their category."""
    calls = interactions.filter(f"{IS_CALL} AND {DURATION_COLUMN} IS NOT NULL").select(
        "interaction_id", "contact_center_id", "category_id", DURATION_COLUMN
    )
    probabilities = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    quartiles = materialize(
        exact_quantiles(calls, ["category_id"], DURATION_COLUMN, probabilities),
        "quartiles",
    )
    threshold_expr = f"upper_quartile + {iqr_multiplier:d} * (CAST(upper_quartile AS DECIMAL(28, 6)) - lower_quartile)"
    thresholds = quartiles.withColumn("fence", expr(threshold_expr))
    return join_on_keys(
        calls, thresholds, ["category_id"], condition=f"{DURATION_COLUMN} > fence"
    ).drop("fence")


def sample_calls_for_review(
    raw_interactions: DataFrame,
    sample_size: int = 5,
    seed: int = 0,
    time_zone: str = EASTERN,
) -> DataFrame:
    """Take a uniform, reproducible sample of call IDs per center and local month. `calls` is the group's distinct ID count."""
    calls = with_instants(
        raw_interactions.filter(f"{IS_CALL} AND interaction_id IS NOT NULL"),
        start=START,
    )
    calls_with_month = calls.filter("start IS NOT NULL").withColumn(
        "month", truncate_to_month(to_local_date("start", time_zone))
    )
    sampled_calls = sample_per_group(
        calls_with_month,
        ["contact_center_id", "month"],
        "interaction_id",
        sample_size,
        seed,
    )
    return sampled_calls.selectExpr(
        "contact_center_id", "month", "draw", "population AS calls", "interaction_id"
    )


def _with_resolution_gap(cleaned_interactions: DataFrame) -> DataFrame:
    return cleaned_interactions.withColumn(
        "timediff", wall_clock_minutes(RESOLUTION, END)
    )


def _sum_by_center_name(totals: DataFrame, centers: DataFrame) -> DataFrame:
    """Join per-ID totals to every matching center row and sum by name. This avoids joining the fact table."""
    joined = totals.join(
        centers.select("contact_center_id", "contact_center_name"),
        "contact_center_id",
        "left",
    )
    return joined.groupBy("contact_center_name").agg(
        *(expr(f"sum({name}) AS {name}") for name in totals.columns[1:])
    )
