"""Tests for the query plan properties that determine scalability on a large cluster."""

import io
import random
import re
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import datetime
from itertools import islice

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from deskledger.operators.changes import (
    TrackedTable,
    change_history,
    compact_deltas,
    replay_changes,
    stack_deltas,
)
from deskledger.operators.cleaning import clean_interactions
from deskledger.operators.key_checks import validate_keys
from deskledger.operators.quality import validate_interactions
from deskledger.operators.ranking import rank_descending, top_n_per_group
from deskledger.queries import calls, changes, feeds, quality, reports
from deskledger.reports.support import report_subtotals
from deskledger.sinks.files import sort_by_key
from deskledger.sources.parquet_tables import ParquetTables
from tests.helpers import (
    assert_same_rows,
    executed_plans,
    make_df,
    settings,
    collect_tuples,
)

# Simulate large inputs: disable auto-broadcast and partition coalescing, and scale size thresholds to the test data.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

HOT_KEY_OPERATIONS = {
    "replay": lambda table: table.current(),
    "history": change_history,
    "net delta": lambda table: compact_deltas(table.delta, ["k"]),
    "sort of identical rows": lambda table: sort_by_key(table.snapshot.select("k")),
    "rank": lambda table: rank_descending(table.snapshot, ["k"], "n"),
    "top ranks that all tie": lambda table: top_n_per_group(
        table.snapshot.withColumn("tie", lit(1)), ["k"], "tie", 10
    ),
}


def explain_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def skewed(spark):
    df = spark.range(0, 60_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS k", "sha1(string(id)) AS v", "id AS n"
    )
    delta = df.selectExpr(
        "*", "'update' AS action", "IF(k < 9000, '202502', '202503') AS batch_month"
    )
    return TrackedTable(df, delta)


@pytest.mark.parametrize("operator", HOT_KEY_OPERATIONS)
def test_hot_key_is_distributed_across_partitions(spark, skewed, operator):
    with settings(spark, LARGE_DATA_SETTINGS):
        result = (
            HOT_KEY_OPERATIONS[operator](skewed)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    partition_sizes = [
        size
        for _, size in collect_tuples(
            result.group_by("task").aggregate([([], "count_all")])
        )
    ]
    assert (
        sum(partition_sizes) >= 60_000
        and max(partition_sizes) < sum(partition_sizes) / 6
    )


def test_shuffle_output_loss_while_reading_hot_key_does_not_drop_or_duplicate_rows(
    spark, skewed
):
    spark_env = spark.sparkContext._jsc.sc().env()
    with settings(spark, LARGE_DATA_SETTINGS):
        row_iterator = sort_by_key(skewed.current()).select("n").toLocalIterator()
        rows_before_loss = list(islice(row_iterator, 50_000))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(row.n for row in [*rows_before_loss, *row_iterator]) == list(
            range(60_000)
        )


@pytest.mark.parametrize(
    "query",
    [
        calls.agent_busy_time,
        calls.call_review_sample,
        calls.peak_concurrent_calls,
        changes.report_restatements,
        changes.snapshot_diff,
        feeds.feed_key_checks,
        feeds.merged_table_columns,
        quality.clean_interactions,
        quality.orphan_references,
        quality.resolve_duplicate_keys,
        reports.report_subtotals,
        reports.report_with_historic_names,
    ],
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    spark, sample_dir, query
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = explain_plan(query(spark, sample_dir))
    assert not re.findall(
        "EvalPython|InPandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_multi_month_replay_uses_one_aggregate_and_one_join(spark, tmp_path):
    snapshot = spark.range(10).selectExpr("id AS k")
    delta = snapshot.withColumn("action", lit("add"))
    stack_deltas(
        snapshot, {str(202500 + month): delta for month in range(1, 13)}
    ).write.parquet(f"{tmp_path}/delta")
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = explain_plan(
            replay_changes(snapshot, spark.read.parquet(f"{tmp_path}/delta")), "simple"
        )
    assert (plan.count("Join"), plan.count("partial_max"), plan.count("Exchange")) == (
        1,
        1,
        3,
    )


def test_ledger_lag_and_lead_share_one_key_only_shuffle(spark, skewed):
    with settings(spark, LARGE_DATA_SETTINGS), executed_plans(spark) as plans:
        validate_keys({"t": skewed}, with_ledger=True)
    key_exchanges = re.findall(
        r"Exchange hashpartitioning\(.*\bkey#.*", "\n".join(plans)
    )
    assert len(key_exchanges) == 2 and not re.search(
        r"_w\d|xxhash", "".join(key_exchanges)
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = explain_plan(reports.call_duration_rank(spark, sample_dir))
    assert plan.count("EqualTo(channel,phone)") == 2
    assert not re.findall("notes|satisfaction_rating|interaction_end", plan)


def test_months_are_discovered_without_reading_file_contents(spark, sample_dir):
    assert "file_text" not in explain_plan(feeds.discover_months(spark, sample_dir))


def test_filter_does_not_reparse_timestamps(spark, sample_dir):
    assert (
        explain_plan(calls.peak_concurrent_calls(spark, sample_dir)).count("RLIKE") == 2
    )


def test_sample_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain_plan(calls.call_review_sample(spark, sample_dir), "simple"),
    )


def test_parsing_heavy_stages_stay_below_jit_method_size_limit(spark, sample_dir):
    table = ParquetTables(spark, sample_dir).tracked("interactions")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsing_heavy_dfs = [
            clean_interactions(table.current()),
            *validate_interactions(table.snapshot),
        ]
        for df in [*parsing_heavy_dfs, feeds.csv_scan(spark, sample_dir)]:
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_subtotals_count_distinct_ids_per_group_without_expand(spark):
    rng = random.Random(0)
    quarters = {
        None: None,
        datetime(2024, 1, 5): "Q1 2024",
        datetime(2024, 3, 5): "Q1 2024",
    }
    quarters[datetime(2024, 4, 5)] = "Q2 2024"
    labels = [None, "a", "b"]
    ids = [None, *map(str, range(60))]
    rows = [
        (
            *map(
                rng.choice,
                (ids, list(quarters), labels, labels, ["phone", "chat", None]),
            ),
            1,
        )
        for _ in range(300)
    ]
    base_schema = "interaction_id string, interaction_start timestamp_ntz, contact_center_id string, category_id string"
    subtotals = report_subtotals(
        make_df(
            spark, f"{base_schema}, channel string, call_duration_minutes long", rows
        ),
        make_df(
            spark,
            "contact_center_id string, contact_center_name string",
            [("a", "a"), ("b", "b")],
        ),
        make_df(
            spark, "category_id string, department string", [("a", "a"), ("b", "b")]
        ),
    )
    all_ids = defaultdict(set)
    call_ids = defaultdict(set)
    for key, start, center, category, channel, _ in rows:
        for depth, level in enumerate(["all", "quarter", "center", "department"]):
            group = (
                level,
                *(quarters[start], center, category or "Unknown")[:depth],
                *[None] * (3 - depth),
            )
            all_ids[group].add(key)
            call_ids[group].add(key if channel == "phone" else None)
    assert_same_rows(
        subtotals,
        [
            (*group, len(all_ids[group] - {None}), len(call_ids[group] - {None}))
            for group in all_ids
        ],
    )
    assert "Expand" not in explain_plan(subtotals)
