"""Unsupervised anomaly detection for customer-merchant pairs.

Each pair gets several signals that the three patterns don't cover. The model stores upper-tail
quantiles of each signal across all pairs. A signal's score is its surprisal in bits: -log2 of the
fraction of pairs with a value at least as high. Ranks alone can't distinguish an extreme outlier
from an ordinary maximum, so within the top percent each doubling of the signal adds another bit.
Scores are summed across signals, which needs no common scale and keeps the result explainable.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import cents, is_finite
from tillwatch.functions.text import is_non_empty
from tillwatch.functions.times import day_of_step, hour_of_step
from tillwatch.models.parameters import load_parameters, save_parameters
from tillwatch.operators.activity import amount_aggregates, is_small_ticket
from tillwatch.operators.joins import Lookup
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.workspace import materialize

SIGNALS = (
    "burst",
    "unusual_amounts",
    "uniform_amounts",
    "night_payments",
    "refunds",
    "underrated",
)

# Quantiles are fitted at tail probabilities of 2**-bits, down to about one pair in 8,000.
TAIL_THRESHOLD_BITS = (0, 2, 4, 7, 10, 13)
TOP_PERCENT_BITS = 7
TAIL_ACCURACY = 20_000

NIGHT_ENDS_AT_HOUR = 6

# Added to the standard deviation of log amounts to avoid division by zero for fixed prices.
MIN_STDDEV = 0.05

_PAIR_KEYS = ["customer", "merchant"]


def compute_pair_signals(
    payments: DataFrame, importance: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per pair with its ``SIGNALS``. Higher values are more anomalous.

    * ``burst``: many payments concentrated on a single day.
    * ``unusual_amounts``: how far the pair's amounts deviate from the merchant's mean.
    * ``uniform_amounts``: how much less the pair's amounts vary than the merchant's.
    * ``night_payments`` and ``refunds``: their count, weighted by their share of payments.
    * ``underrated``: many payments despite an importance weight below the merchant's average.

    ``small_ticket`` flags pairs that already match the CHILD pattern over the full history.
    """
    weights = (
        importance.filter(F.col("weight").between(0, 1))
        .groupBy(F.col("source").alias("customer"), F.col("target").alias("merchant"))
        .agg(F.avg("weight").alias("weight"))
    )
    pairs = materialize(_aggregate_by_pair(payments).join(weights, _PAIR_KEYS, "left"))
    mean, stddev = _mean_and_stddev(
        F.sum("sized"), F.sum("size_sum"), F.sum("size_squares")
    )
    merchant_stats = pairs.groupBy("merchant").agg(
        mean.alias("usual_level"),
        stddev.alias("usual_spread"),
        F.avg("weight").alias("usual_weight"),
    )

    payment_count = F.col("transaction_count")
    amount_count = F.col("sized")
    mean, stddev = _mean_and_stddev(
        amount_count, F.col("size_sum"), F.col("size_squares")
    )
    abs_z_score = F.abs(mean - F.col("usual_level")) / F.col("usual_spread")
    signals = {
        "burst": F.col("busiest_day") ** 2
        / payment_count
        * F.log(F.col("busiest_day")),
        "unusual_amounts": abs_z_score * F.log1p(amount_count),
        "uniform_amounts": F.log(F.col("usual_spread") / stddev) * F.log(amount_count),
        "night_payments": F.col("at_night") ** 2 / payment_count,
        "refunds": F.col("refunded") ** 2 / payment_count,
        "underrated": (F.col("usual_weight") - F.col("weight")) * F.log(payment_count),
    }
    return (
        Lookup.of(merchant_stats, ["merchant"])
        .attach(pairs, spread_by="customer")
        .select(
            *_PAIR_KEYS,
            payment_count.alias("payment_count"),
            is_small_ticket(rules).eqNullSafe(True).alias("small_ticket"),
            *[F.greatest(signals[name], F.lit(0.0)).alias(name) for name in SIGNALS],
        )
    )


def fit_anomaly_model(signals: DataFrame, folder: str) -> None:
    """Fit tail quantiles to ``compute_pair_signals`` output and save them to a new ``folder``."""
    probabilities = [1 - 0.5**bits for bits in TAIL_THRESHOLD_BITS]
    aggregates = [
        F.percentile_approx(name, probabilities, TAIL_ACCURACY).alias(name)
        for name in SIGNALS
    ]
    quantiles = signals.agg(*aggregates).first()
    thresholds = {
        name: quantiles[name] or [0.0] * len(TAIL_THRESHOLD_BITS) for name in SIGNALS
    }
    save_parameters(signals.sparkSession, folder, **thresholds)


def score_pairs(signals: DataFrame, folder: str) -> DataFrame:
    """Return each pair's ``anomaly_score`` in bits and top contributor, ``main_signal``, if any."""
    thresholds = load_parameters(signals.sparkSession, folder)
    total_bits = sum(F.col("bits")[index] for index in range(len(SIGNALS)))
    max_bits = F.array_max("bits")
    main_signal = F.get(F.lit(list(SIGNALS)), F.array_position("bits", max_bits) - 1)
    bits = F.array(*[_bits(name, thresholds[name]) for name in SIGNALS])
    return signals.withColumn("bits", bits).select(
        *_PAIR_KEYS,
        "payment_count",
        total_bits.alias("anomaly_score"),
        F.when(max_bits > 0, main_signal).alias("main_signal"),
        "small_ticket",
    )


def _aggregate_by_pair(payments: DataFrame) -> DataFrame:
    log_amount = F.when(is_finite("amount") & (F.col("amount") > 0), F.log("amount"))
    valid_payments = payments.filter(
        is_non_empty("customer") & is_non_empty("merchant")
    )
    daily_counts = (
        valid_payments.dropna(subset=["step"])
        .groupBy(*_PAIR_KEYS, day_of_step())
        .count()
    )
    max_daily_counts = (
        daily_counts.filter(F.col("count") > 1).groupBy(*_PAIR_KEYS).max("count")
    )
    return (
        valid_payments.withColumns({"cents": cents(), "size": log_amount})
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count("*").alias("transaction_count"),
            *amount_aggregates(),
            F.count("size").alias("sized"),
            F.sum("size").alias("size_sum"),
            F.sum(F.col("size") * F.col("size")).alias("size_squares"),
            F.count_if(hour_of_step() < NIGHT_ENDS_AT_HOUR).alias("at_night"),
            F.count_if(F.col("amount") < 0).alias("refunded"),
        )
        .join(max_daily_counts.toDF(*_PAIR_KEYS, "busiest_day"), _PAIR_KEYS, "left")
    )


def _mean_and_stddev(
    count: Column, total: Column, sum_squares: Column
) -> tuple[Column, Column]:
    """Compute the mean and standard deviation (plus ``MIN_STDDEV``) from aggregated sums."""
    mean = F.try_divide(total, count)
    variance = F.greatest(F.try_divide(sum_squares, count) - mean * mean, F.lit(0.0))
    return mean, F.sqrt(variance) + MIN_STDDEV


def _bits(signal: str, thresholds: list[float]) -> Column:
    """Score a signal in bits: interpolate between quantile thresholds and add an outlier term."""
    value = F.col(signal)
    breakpoints = list(zip(thresholds, TAIL_THRESHOLD_BITS))
    rank_bits = F.when(value <= thresholds[0], 0.0)
    for (low, low_bits), (high, high_bits) in pairwise(breakpoints):
        if low < high:
            interpolated = low_bits + (value - low) * (
                (high_bits - low_bits) / (high - low)
            )
            rank_bits = rank_bits.when(value <= high, interpolated)
    # For very sparse signals the threshold is zero, so use a single event as the baseline.
    outlier_threshold = thresholds[TAIL_THRESHOLD_BITS.index(TOP_PERCENT_BITS)] or 1.0
    outlier_bits = F.greatest(F.log2(value / outlier_threshold), F.lit(0.0))
    return rank_bits.otherwise(TAIL_THRESHOLD_BITS[-1]) + outlier_bits
