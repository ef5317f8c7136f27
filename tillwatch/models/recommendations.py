"""Merchant recommendations based on popularity within a customer's postal area.

The score estimates the probability that a customer in an area pays a merchant: the share of the
area's customers who do, smoothed toward the global share for small areas.
The model consists of one merchant ranking per area and one global ranking.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.text import is_non_empty, strip_single_quotes
from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import (
    explode_range,
    add_global_row_number,
    over_groups,
    place,
)
from tillwatch.session import get_shuffle_partitions
from tillwatch.workspace import materialize, scratch_scope

# Pseudo-count that smooths an area's merchant shares toward the global shares.
PRIOR_CUSTOMERS = 5

RECOMMENDATION_COUNT = 5

_PAIR_KEYS = ["customer", "merchant"]


@dataclass(frozen=True)
class Recommender:
    """A fitted merchant recommendation model.

    Attributes:
        paid: the distinct customer-merchant pairs in the training data.
        customers: each customer's ``area``, ``area_size`` and number of merchants paid.
        overall: all merchants by ``rank``, with the ``share`` of customers who paid them.
        local: the merchants paid from each ``area`` by ``rank``, with their ``score``.
    """

    paid: DataFrame
    customers: DataFrame
    overall: Lookup
    local: Lookup

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Recommender":
        """Load the model that ``fit_recommender`` saved to ``folder``."""
        return cls(
            paid=spark.read.parquet(f"{folder}/paid"),
            customers=spark.read.parquet(f"{folder}/customers"),
            overall=Lookup.open(spark, ["rank"], f"{folder}/overall"),
            local=Lookup.open(spark, ["area", "rank"], f"{folder}/local"),
        )

    def suggest(self, k: int = RECOMMENDATION_COUNT) -> DataFrame:
        """Recommend the top ``k`` merchants that each known customer hasn't paid yet."""
        ranks = self._wanted_ranks(k)
        local = self.local.attach(ranks, spread_by="customer")
        prior_score = (
            PRIOR_CUSTOMERS * F.col("share") / (F.col("area_size") + PRIOR_CUSTOMERS)
        )
        overall = self.overall.attach(ranks, spread_by="customer").withColumn(
            "score", prior_score
        )
        candidates = local.select(*_PAIR_KEYS, "score").union(
            overall.select(*_PAIR_KEYS, "score")
        )
        return self._best_unpaid(
            candidates.groupBy(*_PAIR_KEYS).agg(F.max("score").alias("score")), k
        )

    def suggest_popular(self, k: int = RECOMMENDATION_COUNT) -> DataFrame:
        """Recommend the ``k`` most popular merchants each customer hasn't paid, as a baseline."""
        candidates = self.overall.attach(self._wanted_ranks(k), spread_by="customer")
        return self._best_unpaid(candidates.withColumnRenamed("share", "score"), k)

    def _wanted_ranks(self, k: int) -> DataFrame:
        """Generate ranks 1 to ``paid_count + k`` per customer, enough for ``k`` new merchants."""
        num_partitions = get_shuffle_partitions(self.customers.sparkSession)
        return explode_range(
            self.customers, F.lit(1), F.col("paid_count") + k, "rank", num_partitions
        )

    def _best_unpaid(self, candidates: DataFrame, k: int) -> DataFrame:
        """Keep each customer's top ``k`` new merchants. Spark limits per task before shuffling."""
        window = Window.partitionBy("customer").orderBy(F.desc("score"), "merchant")
        return (
            candidates.join(self.paid, _PAIR_KEYS, "left_anti")
            .select(
                "customer",
                F.row_number().over(window).alias("place"),
                "merchant",
                "score",
            )
            .filter(F.col("place") <= k)
        )


def fit_recommender(payments: DataFrame, folder: str) -> None:
    """Fit global and per-area merchant rankings and save the model to a new ``folder``."""
    valid_payments = payments.filter(
        is_non_empty("customer") & is_non_empty("merchant")
    )
    with scratch_scope():
        pairs = materialize(
            valid_payments.select(*_PAIR_KEYS).distinct(), f"{folder}/paid"
        )
        customers = Lookup.of(
            _build_customer_features(valid_payments, pairs),
            ["customer"],
            f"{folder}/customers",
        )

        share = (F.count("*") / customers.table.count()).alias("share")
        shares = pairs.groupBy("merchant").agg(share)
        ranked, _ = add_global_row_number(shares, [-F.col("share"), "merchant"], "rank")
        overall = Lookup.of(ranked, ["merchant"], f"{folder}/overall")

        counts = (
            customers.attach(pairs, "merchant")
            .groupBy("area", "area_size", "merchant")
            .count()
        )
        smoothed_count = F.col("count") + PRIOR_CUSTOMERS * F.col("share")
        score = (smoothed_count / (F.col("area_size") + PRIOR_CUSTOMERS)).alias("score")
        scored = overall.attach(counts, spread_by="area").select(
            "area", "merchant", score
        )
        local = over_groups(
            scored, ["area"], [-F.col("score"), "merchant"], {"rank": place()}
        )
        Lookup.of(local, ["area", "rank"], f"{folder}/local")


def count_hits(recommendations: DataFrame, later_payments: DataFrame) -> int:
    """Count the recommended customer-merchant pairs that appear in ``later_payments``."""
    return recommendations.join(
        later_payments.select(*_PAIR_KEYS).distinct(), _PAIR_KEYS, "left_semi"
    ).count()


def _build_customer_features(payments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each customer's area (most frequent postal code), area size and merchant count."""
    most_frequent_zip = F.max_by("zipcodeori", F.struct("uses", "zipcodeori"))
    customer_areas = materialize(
        payments.groupBy("customer", "zipcodeori")
        .agg(F.count("zipcodeori").alias("uses"))
        .groupBy("customer")
        .agg(most_frequent_zip.alias("area"))
        .withColumn("area", strip_single_quotes("area"))
        .join(
            pairs.groupBy("customer").agg(F.count("*").alias("paid_count")), "customer"
        )
    )
    area_sizes = customer_areas.groupBy("area").agg(F.count("*").alias("area_size"))
    return Lookup.of(area_sizes, ["area"]).attach(customer_areas, spread_by="customer")
