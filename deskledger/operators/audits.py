"""Audit the contents of monthly deltas and their effects on a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from deskledger.functions.names import quoted
from deskledger.functions.times import (
    EASTERN,
    to_local_date,
    truncate_to_month,
    parse_instant,
)
from deskledger.operators.changes import (
    BATCH_NUMBER,
    IS_UPSERT,
    SNAPSHOT_NUMBER,
    TrackedTable,
    filter_upserts,
    filter_valid_changes,
)
from deskledger.operators.key_checks import key_events, key_timeline
from deskledger.operators.relational import join_on_keys, window_per_key
from deskledger.schemas import ACTION, BATCH_MONTH, START
from deskledger.scratch import materialize


def summarize_delta_effects(table: TrackedTable) -> DataFrame:
    """Count inserted, replaced and deleted keys, unmatched deletes, and added and removed rows per batch month."""
    timeline_df = key_timeline(key_events(table)).filter("month IS NOT NULL")
    return timeline_df.groupBy(expr(f"month AS {BATCH_MONTH}")).agg(
        expr("sum(records) AS delta_rows"),
        expr("sum(idle_records) AS ignored_rows"),
        expr("count_if(rows_after > 0 AND rows_before = 0) AS keys_inserted"),
        expr("count_if(rows_after > 0 AND rows_before > 0) AS keys_replaced"),
        expr("count_if(rows_after = 0 AND rows_before > 0) AS keys_deleted"),
        expr("count_if(rows_after = 0 AND rows_before = 0) AS deletes_missed"),
        expr("sum(IF(rows_after IS NULL, 0, rows_before)) AS rows_removed"),
        expr("sum(zeroifnull(rows_after)) AS rows_added"),
    )


def find_delta_conflicts(delta: DataFrame, key: str) -> DataFrame:
    """Find keys with multiple upserts, or both an upsert and a delete, in the same batch month.

    Conflicts are detected from the key, month and action alone. Full rows are compared only for conflicting keys.
    """
    changes_df = filter_valid_changes(delta)
    group_columns = [BATCH_MONTH, quoted(key)]
    flagged_df = changes_df.groupBy(*group_columns).agg(
        expr(f"count(*) > 1 AND bool_or({IS_UPSERT}) AS _conflict")
    )
    conflict_keys_df = materialize(
        flagged_df.filter("_conflict").drop("_conflict"), "contested-keys"
    )
    payload = ", ".join(
        quoted(name) for name in delta.columns if name not in (ACTION, BATCH_MONTH)
    )
    versions_df = (
        join_on_keys(changes_df, conflict_keys_df, [BATCH_MONTH, key], "left_semi")
        .groupBy(
            *group_columns,
            expr(f"IF({IS_UPSERT}, struct({payload}), NULL) AS _version"),
        )
        .agg(
            expr(f"count_if({ACTION} = 'add') AS add_rows"),
            expr(f"count_if({ACTION} = 'update') AS update_rows"),
            expr(f"count_if({ACTION} = 'delete') AS delete_rows"),
        )
    )
    return versions_df.groupBy(*group_columns).agg(
        expr("sum(add_rows) AS add_rows"),
        expr("sum(update_rows) AS update_rows"),
        expr("sum(delete_rows) AS delete_rows"),
        expr("count(_version) AS distinct_versions"),
    )


def summarize_late_changes(
    interactions_delta: DataFrame, zone: str = EASTERN
) -> DataFrame:
    """Count upserts by batch month and the local month in which the interaction started."""
    start_month = truncate_to_month(to_local_date(parse_instant(START), zone))
    counts_df = (
        filter_upserts(interactions_delta)
        .groupBy(BATCH_MONTH, start_month.alias("month"))
        .agg(
            expr(f"count_if({ACTION} = 'add') AS add_rows"),
            expr(f"count_if({ACTION} = 'update') AS update_rows"),
            expr("count(DISTINCT interaction_id) AS distinct_ids"),
        )
    )
    yyyy = f"bigint(left({BATCH_MONTH}, 4))"
    mm = f"bigint(right({BATCH_MONTH}, 2))"
    months_late = f"({yyyy} - year(month)) * 12 + {mm} - month(month)"
    return counts_df.withColumn(
        "months_late", expr(f"IF({mm} BETWEEN 1 AND 12, {months_late}, NULL)")
    )


def compute_restatements(interactions: TrackedTable, zone: str = EASTERN) -> DataFrame:
    """Compute how each batch month changed the distinct ID count and total minutes of each start month.

    A key's rows are added to their start months' totals in the batch that loads them and subtracted in the next
    batch that changes the key. Running sums of these adjustments give the totals without materializing each state.
    """
    snapshot_df = interactions.snapshot.withColumns(
        {"batch": lit(SNAPSHOT_NUMBER), "present": lit(True)}
    )
    changes_df = filter_valid_changes(interactions.delta).withColumns(
        {"batch": expr(BATCH_NUMBER), "present": expr(IS_UPSERT)}
    )
    contributions_df = (
        snapshot_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy(
            "interaction_id",
            "batch",
            truncate_to_month(to_local_date(parse_instant(START), zone)).alias("month"),
        )
        .agg(
            expr("bigint(bool_or(present) AND interaction_id IS NOT NULL) AS ids"),
            expr(
                "zeroifnull(sum(IF(present, call_duration_minutes, NULL))) AS minutes"
            ),
        )
    )
    key_window = window_per_key("interaction_id").orderBy(desc("batch"))
    next_batch = F.min("batch").over(
        key_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    adjustments_df = contributions_df.withColumn("next_batch", next_batch).selectExpr(
        "month",
        "stack(2, batch, ids, minutes, next_batch, -ids, -minutes) AS (batch, ids, minutes)",
    )
    net_changes_df = (
        adjustments_df.filter("batch IS NOT NULL")
        .groupBy("batch", "month")
        .agg(expr("sum(ids) AS ids"), expr("sum(minutes) AS minutes"))
    )
    running_window = Window.partitionBy("month").orderBy("batch")
    totals_df = net_changes_df.withColumns(
        {
            "ids_after": F.sum("ids").over(running_window),
            "minutes_after": F.sum("minutes").over(running_window),
        }
    )
    return totals_df.filter(
        f"batch > {SNAPSHOT_NUMBER} AND (ids != 0 OR minutes != 0)"
    ).selectExpr(
        f"lpad(batch, 6, '0') AS {BATCH_MONTH}",
        "month",
        "ids_after - ids AS interactions_before",
        "ids_after AS interactions_after",
        "minutes_after - minutes AS minutes_before",
        "minutes_after",
    )
