"""Rating coverage and satisfaction scores for interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskledger.functions.times import truncate_to_month
from deskledger.reports.support import DEPARTMENT
from deskledger.schemas import IS_VALID_RATING, RATING, START


def satisfaction_by_department(
    cleaned_interactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count rows, valid ratings and out-of-range ratings per month and department, and average the valid ratings."""
    totals = cleaned_interactions.groupBy(
        truncate_to_month(START).alias("month"), "category_id"
    ).agg(
        expr("count(*) AS row_count"),
        expr(f"count_if({IS_VALID_RATING}) AS rated_rows"),
        expr(f"count_if(NOT {IS_VALID_RATING}) AS off_scale_rows"),
        expr(f"sum(IF({IS_VALID_RATING}, {RATING}, NULL)) AS rating_total"),
    )
    joined = totals.join(
        categories.select("category_id", "department"), "category_id", "left"
    )
    return joined.groupBy("month", expr(f"{DEPARTMENT} AS department")).agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(rated_rows) AS rated_rows"),
        expr("sum(off_scale_rows) AS off_scale_rows"),
        expr("try_divide(sum(rating_total), sum(rated_rows)) AS mean_rating"),
    )
