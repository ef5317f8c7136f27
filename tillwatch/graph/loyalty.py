"""The k-core of the graph of repeat customers and their merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.graph.network import Network, node_columns, payment_edges
from tillwatch.workspace import IterationState


def loyal_core(
    payments: DataFrame, min_payments: int = 3, min_degree: int = 5
) -> DataFrame:
    """Return the k-core: the largest subgraph whose nodes all have at least ``min_degree`` edges.

    An edge requires at least ``min_payments`` payments between a customer and a merchant. Nodes
    below ``min_degree`` are pruned, decrementing their neighbours' degrees, until none is left.
    """
    pair_counts = payment_edges(payments).groupBy("customer", "merchant").count()
    has_min_degree = F.col("core_links") >= min_degree
    with Network(
        pair_counts.filter(F.col("count") >= min_payments).drop("count")
    ) as network:
        degrees = network.arcs.groupBy("node").agg(F.count("*").alias("link_count"))
        core = IterationState(degrees.withColumn("core_links", F.col("link_count")))
        while not (pruned := core.rows.filter(~has_min_degree)).isEmpty():
            decrements = (
                network.send(pruned).groupBy("node").agg(F.count("*").alias("lost"))
            )
            core.advance(
                core.rows.filter(has_min_degree)
                .join(decrements, "node", "left")
                .withColumn("core_links", F.col("core_links") - F.zeroifnull("lost"))
                .drop("lost")
            )
    return core.rows.select(*node_columns(), "link_count", "core_links")
