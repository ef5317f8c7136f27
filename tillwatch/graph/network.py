"""The bipartite customer-merchant graph, and message passing along its edges.

A node is a customer or merchant id with a type prefix, so that equal ids of different types do
not collide. All customers sort before all merchants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import is_non_empty
from tillwatch.operators.joins import HotKeys
from tillwatch.session import estimate_num_partitions
from tillwatch.workspace import materialize

_CUSTOMER, _MERCHANT = "c", "m"


def importance_edges(importance: DataFrame) -> DataFrame:
    """Return importance rows that have both ids, with ``customer`` and ``merchant`` as nodes."""
    return payment_edges(
        importance.withColumnsRenamed({"source": "customer", "target": "merchant"})
    )


def payment_edges(payments: DataFrame) -> DataFrame:
    """Return payments that have both ids, with ``customer`` and ``merchant`` as nodes."""
    return payments.filter(
        is_non_empty("customer") & is_non_empty("merchant")
    ).withColumns(
        {
            "customer": F.concat(F.lit(_CUSTOMER), "customer"),
            "merchant": F.concat(F.lit(_MERCHANT), "merchant"),
        }
    )


def is_customer(node_col: str = "node") -> Column:
    """Return whether a node is a customer."""
    return F.col(node_col).startswith(_CUSTOMER)


def get_node_id(node: Column | str) -> Column:
    """Return a node's customer or merchant id without the type prefix."""
    return F.substr(node, F.lit(2))


def node_columns() -> list[Column]:
    """Split ``node`` into the output columns ``node_type`` and ``node_id``."""
    node_type = F.when(is_customer(), "customer").otherwise("merchant")
    return [node_type.alias("node_type"), get_node_id("node").alias("node_id")]


def symmetrize_edges(
    links: DataFrame, endpoint_cols: tuple[str, str] = ("customer", "merchant")
) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (endpoint_cols, endpoint_cols[::-1])
    ]
    return links.select(F.inline(F.array(*directed_edges)), "*").drop(*endpoint_cols)


class Network:
    """A graph of distinct ``customer``-``merchant`` edges, cached for iterative message passing.

    The edges are partitioned and sorted once and cached inside the ``with`` block, so each
    iteration shuffles only node values and messages. Edges of high-degree nodes, such as retail
    chains, are salted across partitions. A lost cache block is rebuilt from the materialized edges.

    Attributes:
        arcs: the edges in both directions; see ``symmetrize_edges``.
    """

    def __init__(self, links: DataFrame):
        spark = links.sparkSession
        self.arcs = symmetrize_edges(materialize(links))
        num_partitions = estimate_num_partitions(
            spark, self.arcs.count(), at_least=spark.sparkContext.defaultParallelism
        )
        self._hubs = HotKeys(self.arcs, ["node"])
        self._keys = ["node", *self._hubs.salts]
        self._held = (
            self._hubs.spread(self.arcs, by=["neighbour"])
            .repartition(num_partitions, *self._keys)
            .sortWithinPartitions(*self._keys)
        )

    def __enter__(self) -> "Network":
        self._held.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._held.unpersist()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Send each node's row as a message to its neighbours.

        In the result ``node`` is the receiver; the other columns come from the sender and the edge.
        """
        messages = self._held.join(
            self._hubs.replicate(node_values).hint("merge"), self._keys
        )
        return messages.drop(*self._keys).withColumnRenamed("neighbour", "node")
