"""Imputation of missing importance weights.

A weight is modelled as the global mean plus additive effects for its source, target and payment
type. Each effect is fitted in turn on the residuals of the others (backfitting). Effects are
stored as tables rather than an in-memory vector, so the number of customers is not limited.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.models.parameters import load_parameters, save_parameters
from tillwatch.operators.joins import Lookup, join_lookups
from tillwatch.workspace import materialize, scratch_scope

FACTORS = ("typetrans", "source", "target")

# Pseudo-count that shrinks each effect toward zero.
PRIOR_ROWS = 1.0

FIT_ITERATIONS = 2
HOLD_OUT_ONE_IN = 5


def aggregate_weights(importance: DataFrame) -> DataFrame:
    """Compute summary statistics of the valid weights per source, target and payment type.

    Valid weights are in [0, 1]. ``held_out`` marks a deterministic 20% of the pairs as the
    holdout set, and ``has_gap`` flags groups with at least one missing or invalid weight.
    """
    valid_weight = F.when(F.col("weight").between(0, 1), F.col("weight"))
    pair_hash = F.crc32(F.concat_ws("|", "source", "target").cast("binary"))
    return (
        importance.dropna(subset=["source", "target"])
        .groupBy(*FACTORS)
        .agg(
            F.count(valid_weight).alias("weight_count"),
            F.avg(valid_weight).alias("mean_weight"),
            F.var_pop(valid_weight).alias("weight_variance"),
            (F.count(valid_weight) < F.count("*")).alias("has_gap"),
        )
        .withColumns(
            {"pair_hash": pair_hash, "held_out": pair_hash % HOLD_OUT_ONE_IN == 0}
        )
    )


def fit_weight_model(weight_stats: DataFrame, folder: str) -> None:
    """Fit on the training split of materialized ``weight_stats`` and save to a new ``folder``."""
    count = F.col("weight_count")
    training = weight_stats.filter(~F.col("held_out") & (count > 0))
    mean_expr = F.coalesce(
        F.sum(count * F.col("mean_weight")) / F.sum(count), F.lit(0.5)
    )
    mean = training.agg(mean_expr).first()[0]

    with scratch_scope():
        effects: dict[str, Lookup] = {}
        for iteration, factor in product(range(1, FIT_ITERATIONS + 1), FACTORS):
            other_effects = {
                name: table for name, table in effects.items() if name != factor
            }
            residual = F.col("mean_weight") - mean - _sum_effects(other_effects)
            effect = F.sum(count * residual) / (F.sum(count) + PRIOR_ROWS)
            fitted = (
                _join_effects(training, other_effects)
                .groupBy(factor)
                .agg(effect.alias(f"{factor}_effect"))
            )
            path = f"{folder}/{factor}" if iteration == FIT_ITERATIONS else None
            effects[factor] = Lookup.of(fitted, [factor], path)
    save_parameters(weight_stats.sparkSession, folder, mean=mean)


def predict_weights(weight_stats: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_weight`` using the model saved in ``folder``. Unseen ids have zero effect."""
    spark = weight_stats.sparkSession
    effects = {name: Lookup.open(spark, [name], f"{folder}/{name}") for name in FACTORS}
    estimate = load_parameters(spark, folder)["mean"] + _sum_effects(effects)
    clipped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate)).alias(
        "predicted_weight"
    )
    return materialize(
        _join_effects(weight_stats, effects).select(*weight_stats.columns, clipped)
    )


def compute_holdout_rmse(predictions: DataFrame) -> float | None:
    """Compute the RMSE over the valid holdout weights, or None if there are none."""
    count = F.col("weight_count")
    group_mse = (
        F.col("weight_variance")
        + (F.col("mean_weight") - F.col("predicted_weight")) ** 2
    )
    rmse = F.sqrt(F.try_divide(F.sum(count * group_mse), F.sum(count)))
    return predictions.filter("held_out").agg(rmse).first()[0]


def _join_effects(weight_stats: DataFrame, effects: Mapping[str, Lookup]) -> DataFrame:
    return join_lookups(weight_stats, effects.values(), spread_by="pair_hash")


def _sum_effects(effects: Mapping[str, Lookup]) -> Column:
    return sum((F.zeroifnull(f"{factor}_effect") for factor in effects), F.lit(0.0))
