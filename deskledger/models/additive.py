"""Additive regression on categorical factors, with coefficients stored in DataFrames.

The cardinality of a factor such as the agent grows with the data, so its effects are never collected
into a single vector. Fitting takes a few aggregations, and prediction takes one join per factor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from deskledger.operators.relational import join_on_keys
from deskledger.scratch import ScratchSpace, materialize


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts `baseline` plus one effect per factor. The baseline is None if there was no usable training data."""

    baseline: float | None
    effects: dict[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column. Null is treated as its own level, and unseen levels have zero effect."""
        predictions = df.withColumn("predicted", lit(self.baseline).cast("double"))
        for factor, effects in self.effects.items():
            predictions = join_on_keys(predictions, effects, [factor], "left")
            predictions = predictions.withColumn(
                "predicted", expr("predicted + zeroifnull(_effect)")
            ).drop("_effect")
        return predictions


def fit_additive(
    df: DataFrame, target: str, factors: Sequence[str], prior_rows: float = 5.0
) -> AdditiveModel:
    """Fit each factor in turn to the residuals of the others (backfitting). List a factor twice to refit it.

    Each level's effect is shrunk toward zero as if it had `prior_rows` extra rows with zero residual, which
    prevents overfitting on rare levels.
    """
    effects: dict[str, DataFrame] = {}
    with ScratchSpace(df.sparkSession, "training") as scratch:
        training_df = scratch.table(df.select(target, *dict.fromkeys(factors)))
        baseline = training_df.agg(_smoothed_mean(target)).first()[0]
        if baseline is None:
            return AdditiveModel(None, effects)
        for factor in factors:
            effects.pop(factor, None)
            by_level = (
                AdditiveModel(baseline, effects).predict(training_df).groupBy(factor)
            )
            effect = _smoothed_mean(f"{target} - predicted", prior_rows).alias(
                "_effect"
            )
            effects[factor] = materialize(by_level.agg(effect), "effects")
    return AdditiveModel(baseline, effects)


def _smoothed_mean(value_expr: str, prior_rows: float = 0.0) -> Column:
    """Return the mean with `prior_rows` extra zeros. Summing as decimal makes the fit independent of row order."""
    return expr(
        f"double(sum(CAST({value_expr} AS DECIMAL(18, 9)))) / (count(*) + double({prior_rows}))"
    )
