"""Approximate metrics from bounded-size sketches, for histories too large to aggregate exactly on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_estimate, percentile_approx, trunc

from deskledger.functions.times import EASTERN, to_local_date, quarter_label
from deskledger.operators.changes import SNAPSHOT_MONTH
from deskledger.operators.cleaning import with_instants
from deskledger.reports.support import enrich_interactions, aggregate_interactions
from deskledger.schemas import BATCH_MONTH, IS_CALL, START

# 2^13 HyperLogLog registers: at most 8 KB per group, with a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

_SKETCH_SCHEMA = "quarter string, contact_center_id string, row_count bigint, ids binary, delivery string"


def _build_id_sketch() -> Column:
    """Build a HyperLogLog sketch of interaction IDs, hashing them first because the sketch ignores empty strings."""
    return expr(
        f"hll_sketch_agg(nvl2(interaction_id, xxhash64(interaction_id), NULL), {_HLL_LG_CONFIG_K})"
    )


def approximate_report(
    cleaned_interactions: DataFrame, centers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the support report with approximate counts, shuffling one sketch per group instead of every ID."""
    return aggregate_interactions(
        enrich_interactions(cleaned_interactions, centers, categories),
        hll_sketch_estimate(_build_id_sketch()),
    )


def write_id_sketches(versions: DataFrame, path: str, time_zone: str = EASTERN) -> None:
    """Write a sketch of interaction IDs per batch, quarter and center.

    `versions` is the output of `all_versions`. Dynamic partition overwrite replaces only the batches it
    contains, so a monthly run can pass just its own upserts and is idempotent.
    """
    valid_versions = with_instants(
        versions.filter("interaction_id IS NOT NULL"), start=START
    ).filter("start IS NOT NULL")
    sketches = valid_versions.groupBy(
        expr(
            f"IF({BATCH_MONTH} = '{SNAPSHOT_MONTH}', 'snapshot', {BATCH_MONTH}) AS delivery"
        ),
        trunc(to_local_date("start", time_zone), "quarter").alias("quarter"),
        "contact_center_id",
    ).agg(expr("count(*) AS row_count"), _build_id_sketch().alias("ids"))
    writer = sketches.withColumn("quarter", quarter_label("quarter")).write.partitionBy(
        "delivery"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def estimate_distinct_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return row counts and approximate distinct ID counts per center and quarter, reading only the stored sketches."""
    return (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(path)
        .groupBy("quarter", "contact_center_id")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(ids)) AS approx_ids"),
        )
    )


def duration_percentiles(interactions: DataFrame) -> DataFrame:
    """Estimate each center's p50, p90 and p99 call duration in minutes."""
    calls = interactions.filter(f"{IS_CALL} AND call_duration_minutes IS NOT NULL")
    percentiles = calls.groupBy("contact_center_id").agg(
        expr("count(*) AS calls"),
        percentile_approx(
            "call_duration_minutes", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
        ).alias("minutes"),
    )
    return percentiles.selectExpr(
        "contact_center_id",
        "calls",
        "minutes[0] AS p50",
        "minutes[1] AS p90",
        "minutes[2] AS p99",
    )
