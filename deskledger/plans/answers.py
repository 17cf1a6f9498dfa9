"""Post-refresh reporting job: create the report view and run the standard report queries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from deskledger.concurrency import run_concurrently
from deskledger.reports import calls, support
from deskledger.schemas import CENTERS, INTERACTIONS
from deskledger.scratch import ScratchSpace
from deskledger.sinks.catalog import qualify_name
from deskledger.sinks.files import check_format, write_table

_CALL_LISTING = "post_resolution_gap"


def write_answers(
    spark: SparkSession,
    catalog_schema: str,
    output_folder: str,
    file_format: str = "csv",
    raw_interactions: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Query a schema's published tables, write the report and each answer as a table, and return them by name.

    Work time is elapsed time, which cannot be derived from published local times across a DST transition. It is
    only computed when `raw_interactions` supplies the current interactions with their UTC strings, as in a refresh.

    `post_resolution_gap` lists every call, so it is the only answer that is written compressed.
    """
    check_format(file_format)
    interactions, centers = (
        spark.table(qualify_name(catalog_schema, name))
        for name in (INTERACTIONS, CENTERS)
    )
    with ScratchSpace(spark, "report") as scratch:
        report = scratch.table(support.create_report_view(spark, catalog_schema))
        answers = {
            support.REPORT_VIEW: report.orderBy(*support.REPORT_GROUP_COLUMNS),
            "quarter_center_totals": support.quarter_center_totals(report),
            "monthly_volume_rank": support.monthly_volume_rank(report),
            "call_duration_rank": support.call_duration_rank(report),
            _CALL_LISTING: calls.post_resolution_gap(interactions),
            "survey_gap_by_center": calls.survey_gap_by_center(interactions, centers),
        }
        if raw_interactions is not None:
            answers["agent_work_time"] = calls.agent_work_time(
                raw_interactions, centers
            )
        write_tasks = (
            partial(
                write_table,
                df,
                output_folder,
                name,
                file_format,
                compress=name == _CALL_LISTING,
            )
            for name, df in answers.items()
        )
        return dict(zip(answers, run_concurrently(spark, write_tasks)))


def unpivot_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the answers into one long-format table for dashboards, with a row per input row and numeric column."""

    def unpivot_answer(question: str, df: DataFrame) -> DataFrame:
        period_exprs = {"quarter": "quarter", "month": "left(string(month), 7)"}
        period_sql = next(
            (expr for name, expr in period_exprs.items() if name in df.columns),
            "string(NULL)",
        )
        center_sql = (
            "contact_center_name"
            if "contact_center_name" in df.columns
            else "string(NULL)"
        )
        measures = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, NumericType)
        ]
        stack_args = ", ".join(f"'{name}', double({name})" for name in measures)
        return df.withColumn("question", lit(question)).selectExpr(
            "question",
            f"{period_sql} AS period",
            f"{center_sql} AS contact_center_name",
            f"stack({len(measures)}, {stack_args}) AS (measure, value)",
        )

    return reduce(
        DataFrame.union,
        (unpivot_answer(question, df) for question, df in answers.items()),
    )
