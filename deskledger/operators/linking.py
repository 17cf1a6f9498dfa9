"""Group directly or transitively linked IDs into connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskledger.operators.changes import TrackedTable, all_versions
from deskledger.operators.cleaning import with_instants
from deskledger.operators.relational import group_per_key, join_on_keys
from deskledger.schemas import START
from deskledger.scratch import ScratchSpace, materialize


def build_signature_edges(
    df: DataFrame, id_column: str, signature: Sequence[str]
) -> DataFrame:
    """Build an edge from each ID (`high`) to the minimum ID (`low`) with the same signature.

    A signature with n IDs produces n - 1 edges, which give the same connectivity as all pairs would.
    """
    bounds_df = group_per_key(df, *signature).agg(
        F.min(id_column).alias("low"), F.max(id_column).alias("greatest")
    )
    shared_signatures_df = materialize(
        bounds_df.filter("low < greatest").select(*signature, "low"),
        "shared-signatures",
    )
    edges_df = join_on_keys(df, shared_signatures_df, signature).selectExpr(
        f"{id_column} AS high", "low"
    )
    return edges_df.filter("high > low").distinct()


def link_to_component_roots(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Reduce edges with `high > low` to one edge from each ID to the minimum ID in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration roughly halves path lengths.
    Each iteration replaces the previous checkpoint in shared storage, so executor loss reruns at most one iteration.
    """
    edges_df = scratch.table(edges_df)
    while True:
        previous_df = edges_df
        edges_df = scratch.table(_small_star(_large_star(edges_df)))
        scratch.release(previous_df)
        if edges_df.filter("moved").isEmpty():
            return edges_df.select("high", "low")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each linked `id` with its component's minimum ID and size. Edges must satisfy `high > low`."""
    with ScratchSpace(edges_df.sparkSession, "links") as scratch:
        edges_df = materialize(link_to_component_roots(edges_df, scratch), "groups")
    sizes_df = edges_df.groupBy("low").agg(expr("count(*) + 1 AS group_size"))
    members_df = join_on_keys(edges_df, sizes_df, ["low"]).selectExpr(
        "high AS id", "low AS group_id", "group_size"
    )
    return members_df.union(sizes_df.select("low", "low", "group_size"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's `low` vertex with that vertex's minimum neighbor, if it has a smaller one."""
    min_neighbors_df = (
        edges_df.groupBy(expr("high AS via"))
        .agg(expr("min(low) AS least"))
        .toDF("low", "least")
    )
    return join_on_keys(edges_df, min_neighbors_df, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each vertex's edge to its minimum neighbor, and reconnect its other smaller neighbors to that minimum."""
    min_neighbors_df = edges_df.groupBy("high").agg(expr("min(low) AS least"))
    relinked_df = join_on_keys(edges_df, min_neighbors_df, ["high"]).selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return relinked_df.groupBy("high", "low").agg(expr("bool_or(moved) AS moved"))


def find_rekeyed_groups(interactions: TrackedTable) -> DataFrame:
    """Group interactions that were re-entered under new IDs, including matches through later corrections.

    Two IDs are linked if any version of each has the same contact center, agent, channel and start timestamp.
    """
    match_columns = ["contact_center_id", "agent_id", "channel"]
    versions_df = all_versions(interactions.snapshot, interactions.delta)
    non_null_df = versions_df.filter(
        " AND ".join(
            f"{name} IS NOT NULL" for name in ["interaction_id", *match_columns]
        )
    )
    parsed_df = with_instants(non_null_df, start=START).filter("start IS NOT NULL")
    edges_df = build_signature_edges(
        parsed_df, "interaction_id", [*match_columns, "start"]
    )
    return connected_components(edges_df).withColumnRenamed("id", "interaction_id")
