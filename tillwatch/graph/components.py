"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.graph.network import symmetrize_edges
from tillwatch.operators.joins import Lookup
from tillwatch.workspace import materialize

_ENDPOINT_COLUMNS = ("low", "high")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with its component's representative (``leader``) by randomised contraction.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours,
    then rewrites the edges to connect those leaders. The graph shrinks by a constant factor on
    average, so even a long chain converges in a logarithmic number of iterations.

    Args:
        edges_df: an edge list with two columns of the same type, one per endpoint.

    Returns:
        A DataFrame of ``node`` and ``leader`` for every node with at least one edge.
    """
    contractions: list[Lookup] = []
    edges_df = materialize(edges_df.toDF(*_ENDPOINT_COLUMNS).distinct())
    while not contractions or not edges_df.isEmpty():
        candidates_df = symmetrize_edges(edges_df, _ENDPOINT_COLUMNS).withColumn(
            "near", F.explode(F.array("node", "neighbour"))
        )
        leader = F.min_by(
            "near", F.struct(F.xxhash64(F.lit(len(contractions)), "near"), "near")
        )
        leader_lookup = Lookup.of(
            candidates_df.groupBy("node").agg(leader.alias("leader")), ["node"]
        )
        contractions.append(leader_lookup)
        for endpoint, other_endpoint in (_ENDPOINT_COLUMNS, _ENDPOINT_COLUMNS[::-1]):
            joined_df = leader_lookup.attach(
                edges_df.withColumnRenamed(endpoint, "node"), spread_by=other_endpoint
            )
            edges_df = joined_df.select(other_endpoint, F.col("leader").alias(endpoint))
        contracted_df = edges_df.select(
            F.least(*_ENDPOINT_COLUMNS), F.greatest(*_ENDPOINT_COLUMNS)
        ).toDF(*_ENDPOINT_COLUMNS)
        edges_df = materialize(
            contracted_df.filter(F.col("low") != F.col("high")).distinct()
        )

    components_df = contractions.pop().table
    for contraction in reversed(contractions):
        final_leader_lookup = Lookup.of(
            components_df.toDF("leader", "final_leader"), ["leader"]
        )
        components_df = final_leader_lookup.attach(
            contraction.table, spread_by="node", how="left"
        ).select("node", F.coalesce("final_leader", "leader").alias("leader"))
    return components_df
