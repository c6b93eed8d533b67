"""Scalable connected components using randomised contraction.

Each iteration merges every node into the neighbour with the lowest hash, which shrinks the graph by
a constant factor on average regardless of its diameter (Boegeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Each iteration is materialized to truncate lineage, and
its edges are released as soon as the next iteration's edges are materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import join_lookup
from duebook.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)
from duebook.sources.sizes import coalesce_if_tiny


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, a representative node id."""
    edges_df = materialize(df.toDF("node", "neighbour").dropna(), "edges")
    return _find_components(edges_df, seed=0)


def _find_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Recursively contract the graph and assign each node to its leader's component.

    A leader with no remaining edges uses its own id as the component id.
    """
    leaders_df = materialize(_choose_leaders(edges_df, seed), "leaders")
    contracted_df, edge_count = materialize_with_count(
        _contract(edges_df, leaders_df), "edges"
    )
    release_materialized(edges_df)
    if not edge_count:
        release_materialized(contracted_df)
        return leaders_df.toDF("node", "component")
    leader_components_df = _find_components(contracted_df, seed + 1).toDF(
        "leader", "component"
    )
    component = F.coalesce("component", "leader").alias("component")
    return join_lookup(leaders_df, leader_components_df, "leader").select(
        "node", component
    )


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader``: the lowest-hash node among itself and its neighbours."""
    ranked = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in edges_df.columns
    ]
    return (
        coalesce_if_tiny(edges_df)
        .select(
            F.explode(F.array(*edges_df.columns)).alias("node"),
            F.least(*ranked).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("leader"))
    )


def _contract(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    mapped_df = edges_df
    for endpoint in edges_df.columns:
        mapped_df = join_lookup(
            mapped_df,
            leaders_df.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            "inner",
            keys_from=edges_df,
        )
    endpoints = F.col("new_node"), F.col("new_neighbour")
    return (
        mapped_df.where(endpoints[0] != endpoints[1])
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )
