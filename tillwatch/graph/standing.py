"""Weighted PageRank of customers and merchants in the importance graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.graph.network import Network, node_columns, importance_edges
from tillwatch.workspace import IterationState

# The query plan grows with each iteration, so the scores are checkpointed at this interval.
ITERATIONS_PER_PLAN = 5


def importance_rank(
    importance: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each node that has an edge. The scores sum to 1.

    An edge's strength is the sum of the pair's positive, finite weights. In each iteration a node
    distributes ``damping`` times its score among its neighbours in proportion to strength.
    """
    edges = (
        importance_edges(importance.filter(is_finite("weight") & (F.col("weight") > 0)))
        .groupBy("customer", "merchant")
        .agg(F.sum("weight").alias("strength"))
    )
    # Every neighbour sends in every iteration, so edge totals can be recomputed from the messages.
    edge_totals = [
        F.count("*").alias("link_count"),
        F.sum("strength").alias("total_strength"),
    ]
    contributions = F.sum(
        F.col("score") * (F.col("strength") / F.col("total_strength"))
    )
    with Network(edges) as network:
        nodes = IterationState(network.arcs.groupBy("node").agg(*edge_totals))
        uniform_score = 1 / max(1, nodes.rows.count())
        score = ((1 - damping) * uniform_score + damping * contributions).alias("score")
        scores = nodes.rows.withColumn("score", F.lit(uniform_score))
        for iteration in range(1, iterations + 1):
            scores = network.send(scores).groupBy("node").agg(*edge_totals, score)
            if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                nodes.advance(scores)
                scores = nodes.rows
    return scores.select(*node_columns(), "link_count", "score")
