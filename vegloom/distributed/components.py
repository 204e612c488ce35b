"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage, stage_and_check_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of the edges ``(a, b)``, both bigint.

    A component's ID is one of its node IDs. In each iteration, every node merges into its
    neighbour with the lowest random priority, which shrinks the graph by a constant factor
    regardless of topology. Iterations use only a per-node minimum and many-to-one joins, so they
    scale to high-degree nodes and long chains. Once the remaining edge set is small enough, a
    single task labels it in memory.
    """
    edges, is_small = stage_and_check_size(edges.select("a", "b").where("a != b"))
    leader_mappings: list[DataFrame] = []
    while not (is_small or edges.isEmpty()):
        leader_mappings.append(stage(_choose_leaders(edges, seed=len(leader_mappings))))
        edges, is_small = stage_and_check_size(
            _contract_edges(edges, leader_mappings[-1])
        )
    labels = edges.coalesce(1).mapInPandas(
        _label_components_locally, "node bigint, component bigint"
    )
    for leaders in reversed(leader_mappings):
        labels = stage(
            leaders.join(
                labels.withColumnRenamed("node", "leader"), "leader", "left"
            ).select("node", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    incident_edges = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    priority_a, priority_b = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    )
    candidate_leader = F.when(priority_a < priority_b, F.col("a")).otherwise(F.col("b"))
    return incident_edges.groupBy("node").agg(
        F.min_by(candidate_leader, F.least(priority_a, priority_b)).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    return (
        edges.where(F.col("leader_a") != F.col("leader_b"))
        .select(
            F.least("leader_a", "leader_b").alias("a"),
            F.greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )


def _label_components_locally(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    edge_arrays = [batch.to_numpy() for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays), return_inverse=True
    )
    a, b = endpoint_indices.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})
