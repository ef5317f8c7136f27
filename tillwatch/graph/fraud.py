"""Fraud ring detection and fraud exposure propagation over the importance graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.graph.components import connected_components
from tillwatch.graph.network import (
    Network,
    get_node_id,
    is_customer,
    node_columns,
    importance_edges,
)
from tillwatch.operators.joins import Lookup
from tillwatch.workspace import IterationState, materialize


def fraud_rings(importance: DataFrame) -> DataFrame:
    """Return each node on a fraud-flagged edge with its ring id and ring size.

    A ring is a connected component of the flagged edges, identified by its lowest customer id.
    """
    fraud_edges = importance_edges(importance.filter(F.col("fraud") == 1))
    components = materialize(
        connected_components(fraud_edges.select("customer", "merchant"))
    )
    rings = components.groupBy("leader").agg(
        get_node_id(F.min("node")).alias("ring_id"),
        F.count_if(is_customer()).alias("ring_customers"),
        F.count_if(~is_customer()).alias("ring_merchants"),
    )
    return (
        Lookup.of(rings, ["leader"])
        .attach(components, spread_by="node")
        .select(*node_columns(), "ring_id", "ring_customers", "ring_merchants")
    )


def fraud_exposure(importance: DataFrame) -> DataFrame:
    """Compute the exposure of every node reachable from a fraud-flagged customer.

    Only weights in (0, 1] are used, and an edge's strength is its maximum weight. ``exposure`` is
    the maximum product of strengths along any path from a flagged customer. Each iteration sends
    messages only from the nodes whose exposure increased in the previous one, until convergence.
    """
    valid_edges = importance_edges(
        importance.filter((F.col("weight") > 0) & (F.col("weight") <= 1))
    )
    edges = valid_edges.groupBy("customer", "merchant").agg(
        F.max("weight").alias("strength")
    )
    seeds = (
        valid_edges.filter(F.col("fraud") == 1)
        .select(F.col("customer").alias("node"))
        .distinct()
    )
    initial_values = {
        "flagged": F.lit(True),
        "exposure": F.lit(1.0),
        "improved": F.lit(True),
    }
    visited = IterationState(seeds.withColumns(initial_values))

    current = F.max("exposure")
    best_candidate = F.max("offer")
    with Network(edges) as network:
        while not (frontier := visited.rows.filter("improved")).isEmpty():
            candidate = (F.col("exposure") * F.col("strength")).alias("offer")
            messages = network.send(frontier).select("node", candidate)
            visited.advance(
                visited.rows.unionByName(messages, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    (F.count_if("flagged") > 0).alias("flagged"),
                    F.greatest(current, best_candidate).alias("exposure"),
                    (current.isNull() | (best_candidate > current)).alias("improved"),
                )
            )
    return visited.rows.select(*node_columns(), "flagged", "exposure")
