"""Exact ranks, quantiles and samples per group, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    rank,
    row_number,
    spark_partition_id,
    xxhash64,
)

from deskledger.operators.relational import join_on_keys
from deskledger.scratch import materialize

# Values are bucketed into log-scale bands about 1% wide, so the full 64-bit integer range needs fewer than 9,000.
_BANDS_PER_LOG_UNIT = 100


def value_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows `_below`, `_at` and `_above` each distinct non-null numeric value in a group.

    Equal values are pre-aggregated before the shuffle. Cumulative counts are then computed within narrow
    value bands, so only a group's band totals are processed in a single task.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(expr("count(*) AS _at"))
        .withColumn(
            "_band",
            expr(
                f"floor(signum({value_col}) * log1p(abs(double({value_col}))) * {_BANDS_PER_LOG_UNIT})"
            ),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    band_counts = value_counts.groupBy(*group_cols, "_band").agg(
        expr("sum(_at) AS _in_band")
    )
    band_counts = band_counts.withColumns(
        {
            "_through_band": F.sum("_in_band").over(group_window.orderBy("_band")),
            "_in_group": F.sum("_in_band").over(group_window),
        }
    )
    running_count = F.sum("_at").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    cumulative_sql = "(_through_band - _in_band + _running)"
    return join_on_keys(
        value_counts.withColumn("_running", running_count),
        band_counts,
        [*group_cols, "_band"],
    ).selectExpr(
        *group_cols,
        value_col,
        f"{cumulative_sql} - _at AS _below",
        "_at",
        f"_in_group - {cumulative_sql} AS _above",
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a greater value. Null values get a null rank."""
    df = materialize(df, "ranked")
    ranks = value_positions(df, group_cols, value_col).selectExpr(
        *group_cols, value_col, "_above + 1 AS rank"
    )
    return join_on_keys(df, ranks, [*group_cols, value_col], "left")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the rows whose descending `rank` within their group is at most `n`, including ties.

    A row in the global top N is also in the top N of its input partition, and the same holds for every row
    that outranks it. Exact ranks can therefore be computed from the per-partition candidates alone.
    """
    partition_window = Window.partitionBy(*group_cols, "_partition").orderBy(
        desc(value_col)
    )
    candidates = (
        df.filter(f"{value_col} IS NOT NULL")
        .withColumn("_partition", spark_partition_id())
        .withColumn("_local_rank", rank().over(partition_window))
        .filter(f"_local_rank <= {n:d}")
        .drop("_partition", "_local_rank")
    )
    return rank_descending(candidates, group_cols, value_col).filter(f"rank <= {n:d}")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one column per named quantile: the value at position `ceil(n * quantile)` of a group's n sorted values."""
    return (
        value_positions(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            *(
                expr(
                    f"min({value_col}) FILTER (WHERE (_below + _at) * {quantile.denominator}"
                    f" >= (_below + _at + _above) * {quantile.numerator}) AS {name}"
                )
                for name, quantile in quantiles.items()
            )
        )
    )


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` distinct `value_col` values per group, with their `draw` number and `population` size.

    Values are ordered by a seeded hash, so sampling is uniform and reproducible. Spark keeps only the
    first `size` rows per group in each task before the window shuffle.
    """
    distinct_df = df.select(*group_cols, value_col).distinct()
    sample_window = Window.partitionBy(*group_cols).orderBy(
        xxhash64(lit(seed), *group_cols, value_col), value_col
    )
    sampled_df = distinct_df.withColumn(
        "draw", row_number().over(sample_window)
    ).filter(f"draw <= {size:d}")
    return join_on_keys(
        sampled_df,
        distinct_df.groupBy(*group_cols).agg(expr("count(*) AS population")),
        group_cols,
    )
