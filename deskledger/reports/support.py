"""The customer support report and the analyses derived from it.

`interactions` must already be cleaned, so that months are in local time. Each interaction is left-joined to
all matching centre and category rows. Ids are counted once per group, while minutes are summed over every
match. No join hints are used: Spark broadcasts a dimension only if it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lag,
    lead,
    rank,
    trunc,
    try_divide,
    when,
    year,
)

from deskledger.functions.numbers import floored_mean
from deskledger.functions.times import truncate_to_month, quarter_label
from deskledger.operators.changes import TrackedTable, change_history, valid_as_of_sql
from deskledger.operators.relational import join_on_keys, window_per_key
from deskledger.schemas import CATEGORIES, CENTERS, INTERACTIONS, IS_CALL, START
from deskledger.scratch import ScratchSpace, materialize, materialize_all
from deskledger.sinks.catalog import qualify_name

REPORT_VIEW = "customer_support_report"
REPORT_GROUP_COLUMNS = ("month", "channel", "contact_center_name", "department")
REPORT_MEASURE_COLUMNS = ("total_interactions", "total_calls", "total_call_duration")
DEPARTMENT = "coalesce(department, 'Unknown')"

_MONTH_KEY_SQL = "lpad(year(month) * 100 + month(month), 6, '0')"

# SQL equivalent of `build_support_report`, used as the catalog view definition.
_VIEW_QUERY = f"""
WITH centers AS (
    SELECT contact_center_id, contact_center_name, count(*) AS copies FROM {{centers}} GROUP BY ALL
), categories AS (
    SELECT category_id, department, count(*) AS copies FROM {{categories}} GROUP BY ALL
), labelled AS (
    SELECT trunc(to_date({START}), 'month') AS month, channel, contact_center_name,
           {DEPARTMENT} AS department, interaction_id,
           call_duration_minutes * coalesce(centers.copies, 1) * coalesce(categories.copies, 1) AS minutes
    FROM {{interactions}}
    LEFT JOIN centers USING (contact_center_id)
    LEFT JOIN categories USING (category_id)
), totals AS (
    SELECT {", ".join(REPORT_GROUP_COLUMNS)}, count(DISTINCT interaction_id) AS ids, sum(minutes) AS minutes
    FROM labelled GROUP BY ALL
)
SELECT {", ".join(REPORT_GROUP_COLUMNS)},
       ids AS total_interactions, IF({IS_CALL}, ids, 0) AS total_calls, minutes AS total_call_duration
FROM totals
"""


def materialize_dimension_histories(*dimensions: TrackedTable) -> list[DataFrame]:
    """Materialize each dimension's `change_history` so Spark doesn't overestimate its size and shuffle the facts."""
    return materialize_all(
        [change_history(dimension) for dimension in dimensions], "label-history"
    )


def enrich_interactions(
    interactions: DataFrame,
    centers: DataFrame,
    categories: DataFrame,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Join interactions to both dimensions, returning rows with `REPORT_GROUP_COLUMNS` and weighted `minutes`.

    If the dimensions come from `materialize_dimension_histories`, each interaction gets the labels that were
    valid in its start month. `also_by` lists additional join keys, which must exist in all three tables.
    """
    facts = interactions.withColumns(
        {"month": truncate_to_month(START), "minutes": expr("call_duration_minutes")}
    )
    facts = _join_dimension(
        facts, centers, ["contact_center_id", *also_by], "contact_center_name"
    )
    facts = _join_dimension(facts, categories, ["category_id", *also_by], "department")
    return facts.withColumn("department", expr(DEPARTMENT))


def _join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], label_column: str
) -> DataFrame:
    """Left-join a dimension, deduplicating it to avoid fan-out and weighting minutes by the duplicate count."""
    validity_columns = (
        ["valid_from", "valid_to"] if "ended_by" in dimension.columns else []
    )
    non_null_df = dimension.filter(f"{keys[0]} IS NOT NULL")
    labels = non_null_df.groupBy(*keys, label_column, *validity_columns).agg(
        expr("count(*) AS _copies")
    )
    condition = valid_as_of_sql(_MONTH_KEY_SQL) if validity_columns else "true"
    joined_df = join_on_keys(
        facts.drop(label_column, *validity_columns), labels, keys, "left", condition
    )
    return joined_df.withColumn("minutes", expr("minutes * coalesce(_copies, 1)")).drop(
        "_copies", *validity_columns
    )


def aggregate_interactions(
    enriched_df: DataFrame, interaction_count: Column
) -> DataFrame:
    """Aggregate the output of `enrich_interactions` by report group, counting ids with `interaction_count`."""
    totals = enriched_df.groupBy(*REPORT_GROUP_COLUMNS).agg(
        interaction_count.alias("ids"), expr("sum(minutes) AS minutes")
    )
    return format_report(totals)


def format_report(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Map `ids` and `minutes` to the report measures. Channel is a grouping key, so calls need no separate count."""
    return totals.selectExpr(
        *REPORT_GROUP_COLUMNS,
        "ids AS total_interactions",
        f"IF({IS_CALL}, ids, 0) AS total_calls",
        "minutes AS total_call_duration",
        *extra_columns,
    )


def build_support_report(
    interactions: DataFrame, centers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate interactions, calls and call minutes by month, channel, contact centre and department."""
    return aggregate_interactions(
        enrich_interactions(interactions, centers, categories),
        count_distinct("interaction_id"),
    )


def create_report_view(
    spark: SparkSession, schema: str, name: str = REPORT_VIEW
) -> DataFrame:
    """Create or replace the support report as a view over a schema's published tables, and return it."""
    query = _VIEW_QUERY.format(
        interactions=qualify_name(schema, INTERACTIONS),
        centers=qualify_name(schema, CENTERS),
        categories=qualify_name(schema, CATEGORIES),
    )
    spark.sql(f"CREATE OR REPLACE VIEW {qualify_name(schema, name)} AS {query}")
    return spark.table(qualify_name(schema, name))


def quarter_center_totals(report: DataFrame, quarter: int = 1) -> DataFrame:
    """Sum interactions per centre for the given quarter of each year."""
    return (
        report.filter(f"quarter(month) = {quarter:d}")
        .groupBy(quarter_label("month").alias("quarter"), "contact_center_name")
        .agg(expr("sum(total_interactions) AS total_interactions"))
    )


def monthly_volume_rank(report: DataFrame) -> DataFrame:
    """Rank months by interaction volume. The unpartitioned window processes only one row per month."""
    monthly_totals = report.groupBy("month").agg(
        expr("sum(total_interactions) AS total_interactions")
    )
    return _rank_and_sort(monthly_totals, desc("total_interactions"))


def call_duration_rank(report: DataFrame) -> DataFrame:
    """Rank centres by mean minutes per call. The unpartitioned window processes only one row per centre.

    The reported mean is rounded down to two decimals, but ranking uses the unrounded value. Null means rank last.
    """
    calls_by_center = report.filter(IS_CALL).groupBy("contact_center_name")
    totals = calls_by_center.agg(
        expr("sum(total_call_duration) AS minutes"), expr("sum(total_calls) AS calls")
    )
    means = totals.withColumn("avg_call_duration", floored_mean("minutes", "calls"))
    return _rank_and_sort(means, desc_nulls_last(try_divide("minutes", "calls"))).drop(
        "minutes", "calls"
    )


def _rank_and_sort(df: DataFrame, order: Column) -> DataFrame:
    return df.withColumn(
        "rank", rank().over(Window.orderBy(order)).cast("bigint")
    ).orderBy("rank")


def center_monthly_trend(report: DataFrame) -> DataFrame:
    """Return gap-filled monthly interactions per centre, with month-over-month, year-over-year and YTD figures."""
    monthly_totals = (
        report.groupBy("contact_center_name", "month")
        .agg(expr("sum(total_interactions) AS total"))
        .withColumn("number", expr("year(month) * 12 + month(month)"))
    )
    center_window = Window.partitionBy("contact_center_name").orderBy("month")
    # Explode each month into itself plus any missing months before the next one. A null month yields no rows.
    gap_filled_df = (
        monthly_totals.withColumn(
            "last_empty", lead(expr("number - 1")).over(center_window)
        )
        .selectExpr(
            "*", "explode(sequence(0, coalesce(last_empty, number) - number)) AS step"
        )
        .selectExpr(
            "contact_center_name",
            "add_months(month, step) AS month",
            "IF(step = 0, total, 0) AS total_interactions",
        )
    )
    total = col("total_interactions")
    ytd_window = Window.partitionBy("contact_center_name", year("month")).orderBy(
        "month"
    )
    return gap_filled_df.withColumns(
        {
            "month_change": total - lag(total, 1).over(center_window),
            "year_change": total - lag(total, 12).over(center_window),
            "year_to_date": F.sum(total).over(ytd_window),
        }
    )


def report_subtotals(
    interactions: DataFrame, centers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up exact distinct counts by quarter, centre and department, including the `all` grand total.

    Each id's groups are sorted, and the id is counted only at its first occurrence within each subtotal.
    A single sort therefore covers all rollup levels, and only aggregated counts are exploded per level.
    """
    levels = ["quarter", "contact_center_name", "department"]
    enriched_df = enrich_interactions(interactions, centers, categories).withColumns(
        {"quarter": trunc("month", "quarter"), "is_call": expr(IS_CALL)}
    )
    id_groups = enriched_df.groupBy("interaction_id", *levels).agg(
        expr("bool_or(is_call) AS is_call")
    )
    level_count_columns = {
        "id_reach": _count_first_occurrence_levels(levels, "true"),
        "call_reach": _count_first_occurrence_levels(levels, "is_call"),
    }
    annotated_df = id_groups.repartition("interaction_id").withColumns(
        level_count_columns
    )
    counts = annotated_df.groupBy(*levels, *level_count_columns).agg(
        expr("count(interaction_id) AS ids")
    )
    exploded_df = counts.withColumn(
        "height", expr(f"explode(sequence(0, {len(levels)}))")
    ).withColumns(
        {
            name: expr(f"IF(height < {len(levels) - depth}, {name}, NULL)")
            for depth, name in enumerate(levels)
        }
    )
    # A placeholder row with no id ensures that empty input still produces a grand total.
    placeholder = interactions.sparkSession.sql(f"SELECT {len(levels)} AS height")
    totals = (
        exploded_df.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("height", *levels)
        .agg(
            expr("sum(IF(height < id_reach, ids, 0)) AS total_interactions"),
            expr("sum(IF(height < call_reach, ids, 0)) AS total_calls"),
        )
    )
    rollup = totals.selectExpr(
        "array('department', 'center', 'quarter', 'all')[height] AS level",
        "* EXCEPT (height)",
    )
    return rollup.withColumn("quarter", quarter_label("quarter"))


def _count_first_occurrence_levels(levels: Sequence[str], predicate: str) -> Column:
    """Count the rollup levels, finest first, at which a row is the first for its id and group to match `predicate`."""
    id_window = window_per_key("interaction_id").orderBy(*levels)
    previous = expr(
        f"lag(IF({predicate}, struct({', '.join(levels)}), NULL)) IGNORE NULLS"
    ).over(id_window)
    level_count = when(expr(f"{predicate} IS NOT TRUE"), 0).when(
        isnull(previous), len(levels) + 1
    )
    for depth, name in enumerate(levels):
        level_count = level_count.when(
            ~previous[name].eqNullSafe(col(name)), len(levels) - depth
        )
    return level_count


def reconcile_report(
    interactions: DataFrame, centers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compare monthly report totals with the source interaction totals and flag whether they match.

    Totals differ when duplicate keys inflate the report or null keys exclude rows from it.
    """
    fact_columns = [
        "interaction_id",
        "contact_center_id",
        "category_id",
        "channel",
        START,
        "call_duration_minutes",
    ]
    with ScratchSpace(interactions.sparkSession, "report-facts") as scratch:
        facts = scratch.table(interactions.select(*fact_columns))
        return materialize(
            _compare_monthly_totals(facts, centers, categories), "reconciliation"
        )


def _compare_monthly_totals(
    facts: DataFrame, centers: DataFrame, categories: DataFrame
) -> DataFrame:
    report_totals = build_support_report(facts, centers, categories).selectExpr(
        "month",
        "total_interactions AS report_interactions",
        "total_call_duration AS report_minutes",
    )
    fact_totals = facts.groupBy(truncate_to_month(START).alias("month")).agg(
        expr("count(*) AS fact_rows"),
        expr("count_if(interaction_id IS NULL) AS null_id_rows"),
        expr("count(DISTINCT interaction_id) AS distinct_ids"),
        expr("sum(call_duration_minutes) AS fact_minutes"),
    )
    union_df = report_totals.unionByName(fact_totals, allowMissingColumns=True)
    totals = union_df.groupBy("month").agg(
        *(expr(f"zeroifnull(sum({name})) AS {name}") for name in union_df.columns[1:])
    )
    match_condition = "report_interactions = fact_rows AND fact_rows = distinct_ids AND report_minutes = fact_minutes"
    return totals.withColumn("agrees", expr(match_condition))
