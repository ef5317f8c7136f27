"""Customer segmentation using k-means on payment frequency, merchant count and amounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.text import is_non_empty
from tillwatch.models.parameters import load_parameters, save_parameters
from tillwatch.rules import DEFAULT_RULES

SEGMENT_COUNT = 6

# A feature with a standard deviation below this is constant, up to floating-point noise.
MIN_STDDEV = 1e-12


def compute_spending_features(payments: DataFrame) -> DataFrame:
    """Aggregate positive payments per customer: count, merchants, mean and small-payment share."""
    is_small = F.col("amount") < DEFAULT_RULES.mean_below
    return (
        payments.filter(
            is_non_empty("customer") & is_finite("amount") & (F.col("amount") > 0)
        )
        .groupBy("customer", "merchant")
        .agg(
            F.count("*").alias("paid"),
            F.sum("amount").alias("spent"),
            F.count_if(is_small).alias("small"),
        )
        .groupBy("customer")
        .agg(
            F.sum("paid").alias("payment_count"),
            F.count("merchant").alias("merchant_count"),
            (F.sum("spent") / F.sum("paid")).alias("mean_amount"),
            (F.sum("small") / F.sum("paid")).alias("small_share"),
        )
    )


def fit_segments(
    features: DataFrame, folder: str, segment_count: int = SEGMENT_COUNT, seed: int = 0
) -> None:
    """Fit k-means on materialized features and save the scaling and centres to a new ``folder``."""
    customer_count, means, stddevs = features.agg(
        F.count("*"),
        F.array(*[F.zeroifnull(F.avg(column)) for column in _feature_columns()]),
        F.array(*[F.zeroifnull(F.stddev_pop(column)) for column in _feature_columns()]),
    ).first()
    scales = [1 / stddev if stddev > MIN_STDDEV else 0.0 for stddev in stddevs]

    centres = [[0.0] * len(means)]
    if customer_count:
        training = features.select(
            array_to_vector(F.array(*_scale_features(means, scales))).alias("features")
        )
        model = KMeans(k=segment_count, seed=seed, maxIter=100, tol=0.01).fit(training)
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
    save_parameters(
        features.sparkSession, folder, means=means, factors=scales, centres=centres
    )


def assign_segments(features: DataFrame, folder: str) -> DataFrame:
    """Add the nearest cluster as ``segment``. Segment 0 has the lowest payment frequency."""
    model = load_parameters(features.sparkSession, folder)
    distances = [
        sum((F.col("point")[index] - value) ** 2 for index, value in enumerate(centre))
        for centre in model["centres"]
    ]
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return (
        features.withColumn(
            "point", F.array(*_scale_features(model["means"], model["factors"]))
        )
        .withColumn("distances", F.array(*distances))
        .select(*features.columns, nearest.cast("int").alias("segment"))
    )


def _feature_columns() -> list[Column]:
    """Return the feature columns, log-transforming the long-tailed counts and amounts."""
    long_tailed = ("payment_count", "merchant_count", "mean_amount")
    return [*[F.log1p(name) for name in long_tailed], F.col("small_share")]


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (column - mean) * scale
        for column, mean, scale in zip(_feature_columns(), means, scales)
    ]
