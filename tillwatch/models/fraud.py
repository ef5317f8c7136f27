"""Payment fraud scoring using logistic regression on target-encoded payment history.

For a payment's merchant, customer, category and hour of day, the model uses the historical fraud
rate and the deviation of the log amount from its historical mean.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.times import hour_of_step
from tillwatch.models.parameters import load_parameters, save_parameters
from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import add_global_running_sum
from tillwatch.parallel import run_concurrently
from tillwatch.workspace import materialize, scratch_scope

SUBJECTS = ("merchant", "customer", "category", "hour")
FEATURES = [
    "no_amount",
    *[f"{name}_{kind}" for name in SUBJECTS for kind in ("risk", "excess")],
]

# Raw features from the history lookups. Unlike the final features, they repeat and compress well.
_FACTS = [f"{name}_{kind}" for name in SUBJECTS for kind in ("risk", "usual")]

# High-cardinality subjects may need a shuffle, so join them first while the rows are narrow.
_JOIN_ORDER = ("customer", "merchant", "category", "hour")

# Pseudo-count that smooths the fraud rate of a short history toward the overall rate.
PRIOR_PAYMENTS = 100

# Training uses out-of-fold fraud rates, so a payment's own label never leaks into them.
FOLDS = 5


def fit_fraud_model(payments: DataFrame, folder: str) -> None:
    """Train on the payments labelled 0 or 1 and save the model to a new ``folder``."""
    spark = payments.sparkSession
    # Assign folds by content hash so that duplicate payments can't leak labels across folds.
    fold = F.pmod(F.xxhash64("customer", "merchant", "step"), F.lit(FOLDS)).cast("int")
    labelled = _with_hour(payments.filter(F.col("fraud").isin(0, 1))).withColumn(
        "fold", fold
    )
    total_count, fraud_count = labelled.agg(
        F.count("*"), F.count_if(F.col("fraud") == 1)
    ).first()
    base_rate = (fraud_count + 1) / (total_count + 2)
    lookups = run_concurrently(
        spark,
        *[
            partial(_build_fraud_history_lookup, labelled, subject, folder)
            for subject in SUBJECTS
        ],
    )

    weights = {}
    intercept = math.log(base_rate / (1 - base_rate))
    if 0 < fraud_count < total_count:
        with scratch_scope():
            raw_features = _with_raw_features(labelled, lookups, base_rate).select(
                "fraud", "amount", *_FACTS
            )
            vector = array_to_vector(F.array(*FEATURES)).alias("features")
            training = _with_features(materialize(raw_features)).select("fraud", vector)
            model = LogisticRegression(labelCol="fraud", regParam=1e-5, tol=1e-4).fit(
                training
            )
        weights = dict(zip(FEATURES, model.coefficients.tolist()))
        intercept = model.intercept
    save_parameters(
        spark, folder, base_rate=base_rate, weights=weights, intercept=intercept
    )


def score_payments(payments: DataFrame, folder: str) -> DataFrame:
    """Add each payment's fraud probability as ``score``, using the model saved in ``folder``."""
    spark = payments.sparkSession
    model = load_parameters(spark, folder)
    lookups = [
        Lookup.open(spark, [subject], f"{folder}/{subject}") for subject in SUBJECTS
    ]
    inputs = _with_hour(payments).withColumn("fold", F.lit(None).cast("int"))
    terms = [F.col(feature) * weight for feature, weight in model["weights"].items()]
    score = 1 / (1 + F.exp(-sum(terms, F.lit(model["intercept"]))))
    features = _with_features(_with_raw_features(inputs, lookups, model["base_rate"]))
    return features.select(*payments.columns, score.alias("score"))


def area_under_curve(scored: DataFrame) -> float | None:
    """Compute the exact ROC AUC over the labelled rows, or None if either class is missing.

    This is the probability that a fraudulent payment outscores a legitimate one; ties count half.
    """
    counts_by_score = scored.groupBy("score").agg(
        F.count_if(F.col("fraud") == 1).alias("frauds"),
        F.count_if(F.col("fraud") == 0).alias("sound"),
    )
    ranked, negative_count = add_global_running_sum(
        counts_by_score, ["score"], F.col("sound"), "sound_through"
    )
    fraction_below = F.try_divide(
        F.col("sound_through") - F.col("sound") / 2, F.lit(negative_count)
    )
    return ranked.agg(
        F.try_divide(F.sum(F.col("frauds") * fraction_below), F.sum("frauds"))
    ).first()[0]


def _with_hour(payments: DataFrame) -> DataFrame:
    return payments.withColumn("hour", hour_of_step())


def _log_amount() -> Column:
    return F.when(is_finite("amount") & (F.col("amount") > 0), F.log1p("amount"))


def _build_fraud_history_lookup(
    labelled: DataFrame, subject: str, folder: str
) -> Lookup:
    fold_filters = [F.col("fold") == fold for fold in range(FOLDS)]
    is_fraud = F.col("fraud") == 1
    stats = F.struct(
        F.count("*").alias("payments"),
        F.count_if(is_fraud).alias("frauds"),
        F.array(*[F.count_if(in_fold) for in_fold in fold_filters]).alias(
            "payments_by_fold"
        ),
        F.array(*[F.count_if(in_fold & is_fraud) for in_fold in fold_filters]).alias(
            "frauds_by_fold"
        ),
        F.avg(_log_amount()).alias("usual_log_amount"),
    )
    history = labelled.groupBy(subject).agg(stats.alias(f"{subject}_record"))
    return Lookup.of(history, [subject], f"{folder}/{subject}")


def _with_raw_features(
    rows: DataFrame, records: Sequence[Lookup], base_rate: float
) -> DataFrame:
    """Add the ``_FACTS`` columns, reducing each history struct to two before the next join."""
    joined = rows
    for subject in _JOIN_ORDER:
        stats = F.col(f"{subject}_record")
        smoothed_frauds = (
            _out_of_fold_count(stats, "frauds") + PRIOR_PAYMENTS * base_rate
        )
        fraud_rate = smoothed_frauds / (
            _out_of_fold_count(stats, "payments") + PRIOR_PAYMENTS
        )
        raw_features = {
            f"{subject}_risk": F.log(fraud_rate / base_rate),
            f"{subject}_usual": stats["usual_log_amount"],
        }
        joined = records[SUBJECTS.index(subject)].attach(
            joined, "row_no", "left", like=rows
        )
        joined = joined.withColumns(raw_features).drop(f"{subject}_record")
    return joined


def _with_features(raw_features: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, imputing missing amount deviations as zero."""
    features = {"no_amount": F.col("log_amount").isNull().cast("double")}
    for subject in SUBJECTS:
        deviation = F.col("log_amount") - F.col(f"{subject}_usual")
        features[f"{subject}_excess"] = F.coalesce(deviation, F.lit(0.0))
    return raw_features.withColumn("log_amount", _log_amount()).withColumns(features)


def _out_of_fold_count(stats: Column, field: str) -> Column:
    in_fold_count = F.get(stats[f"{field}_by_fold"], "fold")
    return F.zeroifnull(stats[field]) - F.zeroifnull(in_fold_count)
