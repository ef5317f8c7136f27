"""Local markets: communities of customers and merchants that mostly transact with each other."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.graph.components import connected_components
from tillwatch.graph.network import (
    symmetrize_edges,
    get_node_id,
    is_customer,
    node_columns,
    payment_edges,
)
from tillwatch.operators.joins import Lookup
from tillwatch.session import estimate_num_partitions
from tillwatch.workspace import IterationState, materialize

# Weight of a single undiscounted payment. Weights are integers so that sums are order-independent.
_EDGE_WEIGHT_SCALE = 10**6

# Maximum number of per-iteration deltas buffered before compaction into the merchant vote totals.
_MAX_PENDING_DELTAS = 8


def local_markets(payments: DataFrame) -> DataFrame:
    """Assign every customer and merchant to a market using label propagation.

    Each merchant starts in its own market. Customers and merchants then alternately move to the
    market with their highest total edge weight until no assignment changes. A market whose edge
    weight to another exceeds its internal weight is then merged with it, and propagation resumes.
    This always converges: each step either increases the total intra-market weight or breaks a
    tie in a deterministic order.

    High-degree nodes such as retail chains would collapse all markets into one, so an edge's
    weight is discounted to the extent that either endpoint exceeds its node type's median degree.

    ``community_id`` is the market's lowest merchant id, preferring merchants that mostly transact
    within it. ``inside_share`` is the fraction of a node's payments that stay within its market;
    a retail chain has a low ``inside_share`` and a high ``link_count``.
    """
    links = materialize(payment_edges(payments).groupBy("customer", "merchant").count())
    degrees = (
        symmetrize_edges(links).groupBy("node").agg(F.count("*").alias("link_count"))
    )
    nodes = Lookup.of(degrees, ["node"])
    seeds = nodes.table.filter(~is_customer()).selectExpr(
        "node AS merchant", "node AS market"
    )

    with _Propagation(
        materialize(_with_edge_weights(links, nodes)), seeds
    ) as propagation:
        propagation.settle()
        while not (merge_pairs := propagation.leaning_markets()).isEmpty():
            propagation.merge(
                connected_components(merge_pairs).toDF("market", "leader")
            )
            propagation.settle()
        members = materialize(propagation.members())

    representative_key = F.struct(is_customer(), F.col("inside_share") < 0.5, "node")
    markets = members.groupBy("market").agg(
        get_node_id(F.min_by("node", representative_key)).alias("community_id"),
        F.count_if(is_customer()).alias("community_customers"),
        F.count_if(~is_customer()).alias("community_merchants"),
    )
    assignments = Lookup.of(markets, ["market"]).attach(members, spread_by="node")
    return nodes.table.join(assignments, "node").select(
        *node_columns(), *markets.drop("market").columns, "link_count", "inside_share"
    )


def _with_edge_weights(links: DataFrame, degrees: Lookup) -> DataFrame:
    """Add the degree-discounted weight ``tie``, log-scaled so payment bursts do not dominate."""
    medians = degrees.table.groupBy(is_customer()).agg(F.median("link_count"))
    median_degree = dict(medians.collect())
    weighted = links.withColumn("tie", _EDGE_WEIGHT_SCALE * F.log2(F.col("count") + 1))
    for side, other_side in (("customer", "merchant"), ("merchant", "customer")):
        node = {"node": F.col(side)}
        discount = F.least(
            F.lit(1), median_degree.get(side == "customer", 1) / F.col("link_count")
        )
        joined = degrees.attach(
            weighted.withColumns(node), other_side, like=links.withColumns(node)
        )
        weighted = joined.withColumn("tie", F.col("tie") * discount).drop(
            "node", "link_count"
        )
    return weighted.withColumn("tie", F.ceil("tie"))


class _Propagation:
    """Incremental bipartite label propagation in which each iteration shuffles only deltas.

    Inside the ``with`` block the edges are cached and partitioned by customer, so customers'
    markets are computed within each partition. A merchant's market is chosen from its vote totals:
    the ``votes`` and payment counts (``paid``) of its customers per market. Only customers that
    change market emit deltas to those totals.
    """

    def __init__(self, links: DataFrame, start: DataFrame):
        spark = links.sparkSession
        num_partitions = estimate_num_partitions(
            spark, links.count(), at_least=spark.sparkContext.defaultParallelism
        )
        self._links = links
        self._held = links.repartition(num_partitions, "customer")
        # ``was`` is the merchant's market as of the last customer update.
        initial_state = start.selectExpr(
            "*", "string(NULL) AS was", "double(NULL) AS inside_share"
        )
        self._merchants = Lookup.of(initial_state, ["merchant"])
        self._support = IterationState(
            start.selectExpr("*", "0L AS votes", "0L AS paid").limit(0)
        )
        self._changes: list[DataFrame] = []
        self._sweeps = 0

    def __enter__(self) -> "_Propagation":
        # The planner only knows a cache's partitioning once the cache is materialized.
        self._held.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._held.unpersist()

    def settle(self) -> None:
        """Alternate customer and merchant updates until no merchant changes market."""
        while not (
            changed_merchants := self._merchants.table.filter(_market_changed())
        ).isEmpty():
            votes = self._apply(
                self._customer_moves(changed_merchants.select("merchant"))
            )
            top_markets = _select_top_market(votes, "merchant").toDF(
                "merchant", "choice", "share"
            )
            joined = self._merchants.table.join(top_markets, "merchant", "left")
            self._move(
                joined.withColumn("inside_share", F.coalesce("share", "inside_share"))
            )

    def merge(self, market_mapping: DataFrame) -> None:
        """Reassign the merchants of each ``market`` to its ``leader``."""
        lookup = Lookup.of(
            market_mapping.withColumnRenamed("leader", "choice"), ["market"]
        )
        self._move(
            lookup.attach(self._merchants.table, spread_by="merchant", how="left")
        )

    def leaning_markets(self) -> DataFrame:
        """Pair each market with its strongest neighbour, if that exceeds its internal weight."""
        votes = self._all_support().withColumnsRenamed(
            {"market": "other", "votes": "tie"}
        )
        edges = self._merchants.attach(votes, spread_by="other").select(
            "market", "other", "tie"
        )
        is_internal = F.col("node") == F.col("neighbour")
        # Symmetrizing counts intra-market edges twice, so double the others to match.
        sort_key = F.struct(
            F.when(is_internal, 1).otherwise(2) * F.col("tie"), is_internal, "neighbour"
        )
        return materialize(
            symmetrize_edges(edges, ("market", "other"))
            .groupBy("node", "neighbour")
            .agg(F.sum("tie").alias("tie"))
            .filter(F.col("tie") > 0)
            .groupBy("node")
            .agg(F.max_by("neighbour", sort_key).alias("neighbour"))
            .filter(~is_internal)
        )

    def members(self) -> DataFrame:
        """Return every ``node`` with its ``market`` and ``inside_share``."""
        labelled_edges = self._merchants.attach(
            self._held, "customer", like=self._links
        )
        votes = labelled_edges.withColumnsRenamed({"tie": "votes", "count": "paid"})
        merchants = self._merchants.table.selectExpr(
            "merchant AS node", "market", "inside_share"
        )
        return merchants.union(
            _select_top_market(_sum_votes(votes, "customer"), "customer")
        )

    def _customer_moves(self, merchants: DataFrame) -> DataFrame:
        """Recompute the markets of these merchants' customers and return the vote deltas."""
        edges = self._held
        if self._sweeps:
            affected = Lookup.of(merchants, ["merchant"]).attach(
                edges, "customer", like=self._links
            )
            customers = affected.select("customer").distinct().hint("shuffle_hash")
            edges = edges.join(customers, "customer", "left_semi")
        scored = self._merchants.attach(edges, "customer", like=self._links)
        market_cols = []
        for col_name in ("was", "market"):
            votes = F.sum("tie").over(Window.partitionBy("customer", col_name))
            scored = scored.withColumn(f"{col_name}_votes", votes)
            top_market = F.max_by(
                col_name, _vote_sort_key(f"{col_name}_votes", col_name)
            )
            market_cols.append(
                top_market.over(Window.partitionBy("customer")).alias(col_name)
            )
        return (
            scored.select("merchant", "tie", "count", *market_cols)
            .filter(_market_changed())
            .selectExpr("merchant", "stack(2, market, tie, count, was, -tie, -count)")
            .toDF(*self._support.rows.columns)
            .dropna(subset=["market"])
        )

    def _apply(self, deltas: DataFrame) -> DataFrame:
        """Apply vote deltas and return the vote totals of at least the affected merchants."""
        # Early iterations affect nearly every merchant, so a full rewrite costs little extra.
        should_compact = len(self._changes) >= min(
            self._sweeps // 3, _MAX_PENDING_DELTAS
        )
        self._sweeps += 1
        if should_compact:
            self._support.advance(
                _sum_votes(self._all_support().union(deltas), "merchant")
            )
            self._changes = []
            return self._support.rows
        self._changes.append(materialize(_sum_votes(deltas, "merchant")))
        affected = Lookup.of(
            self._changes[-1].select("merchant").distinct(), ["merchant"]
        )
        return _sum_votes(
            affected.attach(self._all_support(), spread_by="market"), "merchant"
        )

    def _all_support(self) -> DataFrame:
        return reduce(DataFrame.union, self._changes, self._support.rows)

    def _move(self, merchants: DataFrame) -> None:
        """Reassign each merchant to the market in ``choice``, unless it is null."""
        market = F.coalesce("choice", "market").alias("market")
        updated = merchants.select(
            "merchant", market, F.col("market").alias("was"), "inside_share"
        )
        self._merchants = Lookup.of(updated, ["merchant"])


def _market_changed() -> Column:
    return ~F.col("was").eqNullSafe(F.col("market"))


def _vote_sort_key(votes_col: str, market_col: str) -> Column:
    return F.struct(votes_col, F.xxhash64(market_col))


def _sum_votes(votes: DataFrame, node_col: str) -> DataFrame:
    """Sum ``votes`` and ``paid`` per node and market, dropping rows where both net to zero."""
    sums = [F.sum(name).alias(name) for name in ("votes", "paid")]
    return (
        votes.groupBy(node_col, "market").agg(*sums).filter("votes != 0 OR paid != 0")
    )


def _select_top_market(votes: DataFrame, node_col: str) -> DataFrame:
    """Return each node's highest-voted ``market`` and its ``inside_share`` in that market."""
    sort_key = _vote_sort_key("votes", "market")
    return votes.groupBy(node_col).agg(
        F.max_by("market", sort_key).alias("market"),
        (F.max_by("paid", sort_key) / F.sum("paid")).alias("inside_share"),
    )
