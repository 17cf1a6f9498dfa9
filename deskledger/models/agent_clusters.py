"""Cluster agents with similar workloads into peer groups for coaching comparisons."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from deskledger.concurrency import run_concurrently
from deskledger.functions.numbers import parse_number
from deskledger.functions.times import elapsed_minutes
from deskledger.operators.cleaning import with_instants
from deskledger.schemas import IS_CALL, RATING, RESOLUTION, START
from deskledger.scratch import materialize

FEATURE_COLUMNS = ("phone_share", "mean_work_minutes", "rated_share")

# A feature whose standard deviation is at most this fraction of its mean is constant up to floating-point error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def compute_agent_features(interactions: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for each agent from the interactions with a positive work duration."""
    parsed_df = with_instants(
        interactions.filter("agent_id IS NOT NULL"), start=START, resolution=RESOLUTION
    )
    metrics_df = parsed_df.filter("start < resolution").withColumns(
        {
            "work": elapsed_minutes("start", "resolution", whole=False),
            "rating": parse_number(RATING),
        }
    )
    return metrics_df.groupBy("agent_id").agg(
        expr(f"count_if({IS_CALL}) / count(*) AS phone_share"),
        expr("avg(work) AS mean_work_minutes"),
        expr("count(rating) / count(*) AS rated_share"),
    )


def cluster_agents(
    interactions: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Return each agent's features and `cluster`, assigned by k-means on the standardised features.

    K-means can converge to a poor local optimum, so the lowest-cost model of `n_init` runs is used.
    """
    agent_features = materialize(compute_agent_features(interactions), "agent-figures")
    moments = agent_features.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURE_COLUMNS)
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
        if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE * mean
    ]
    if not standardised:
        return agent_features.withColumn("cluster", lit(0))
    training_df = agent_features.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    # The row solver, unlike the block solver, handles having fewer distinct points than clusters.
    make_kmeans = partial(
        KMeans,
        k=n_clusters,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="cluster",
    )
    models = run_concurrently(
        agent_features.sparkSession,
        [partial(make_kmeans(seed=seed).fit, training_df) for seed in range(n_init)],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_df)
        .drop("features")
    )
