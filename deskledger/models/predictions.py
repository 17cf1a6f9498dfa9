"""Predict interaction ratings and work time with models trained on interactions before a cutoff date."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log

from deskledger.functions.times import EASTERN, elapsed_minutes, to_local_date
from deskledger.models.additive import fit_additive
from deskledger.operators.cleaning import coerce_ratings, with_instants
from deskledger.schemas import (
    HIGHEST_RATING,
    IS_VALID_RATING,
    LOWEST_RATING,
    RATING,
    RESOLUTION,
    START,
)

# Work time is binned on a log2 scale and used as a categorical feature, so its effect can be nonlinear.
_BANDS_PER_DOUBLING = 3


def predict_satisfaction(
    raw_df: DataFrame, cutoff: datetime.date, zone: str = EASTERN
) -> DataFrame:
    """Train on rated interactions before `cutoff` and predict a rating for all other rows.

    `label` is the row's actual rating, if valid, and is returned only for evaluation.
    """
    df = _with_work_minutes(coerce_ratings(raw_df), cutoff, zone)
    # Fall back to the recorded call duration when the timestamps give no positive work time.
    duration = "IF(work_minutes > 0, work_minutes, call_duration_minutes)"
    df = df.withColumns(
        {
            "label": expr(f"IF({IS_VALID_RATING}, {RATING}, NULL)"),
            "work_band": expr(f"int(round(log2({duration}) * {_BANDS_PER_DOUBLING}))"),
        }
    )
    is_training = "label IS NOT NULL AND is_early"
    feature_columns = ["work_band", "category_id", "contact_center_id", "agent_id"]
    model = fit_additive(df.filter(is_training), "label", feature_columns)
    return model.predict(df.filter(f"({is_training}) IS NOT TRUE")).selectExpr(
        "interaction_id",
        "label",
        f"nvl2(predicted, least(greatest(predicted, {LOWEST_RATING}), {HIGHEST_RATING}), NULL) AS predicted",
    )


def predict_work_minutes(
    raw_df: DataFrame, cutoff: datetime.date, zone: str = EASTERN
) -> DataFrame:
    """Train on interactions before `cutoff` and predict work time for the rest from features known at their start.

    Effects on work time are multiplicative, so the target is log-transformed. This also keeps predictions
    close to the typical interaction rather than skewed by the long tail.
    """
    df = _with_work_minutes(raw_df, cutoff, zone).filter("work_minutes > 0")
    train_df = df.filter("is_early").withColumn("log_minutes", log("work_minutes"))
    model = fit_additive(
        train_df,
        "log_minutes",
        ["channel", "category_id", "contact_center_id", "agent_id"],
    )
    return model.predict(df.filter("NOT is_early")).selectExpr(
        "interaction_id", "work_minutes", "exp(predicted) AS predicted"
    )


def _with_work_minutes(
    raw_df: DataFrame, cutoff: datetime.date, zone: str
) -> DataFrame:
    return with_instants(raw_df, start=START, resolution=RESOLUTION).withColumns(
        {
            "work_minutes": elapsed_minutes("start", "resolution", whole=False),
            "is_early": to_local_date("start", zone) < expr(f"DATE '{cutoff}'"),
        }
    )
