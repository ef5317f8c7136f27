"""Tests for model accuracy on held-out data and robustness to edge-case or sparse input."""

import logging
import math
import os
import random
import re
import sys
import zlib
from functools import partial
from itertools import pairwise
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    make_df,
    importance,
    collect_as_dict,
    paid,
    payments,
    physical_plan,
)
from tillwatch.models import anomalies, fraud, recommendations, weights
from tillwatch.parallel import run_concurrently
from tillwatch.plans import learning

# Each model's output column and its inclusive lower and upper bounds.
MODEL_OUTPUT_RANGES = {
    learning.fraud_scores: ("score", 0, 1),
    learning.predict_importance_weight: ("predicted_weight", 0, 1),
    learning.customer_segments: ("segment", 0, 5),
    learning.recommend_merchants: ("score", 0, 1),
    learning.pair_anomaly_scores: ("anomaly_score", 0, sys.float_info.max),
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path to a dataset with enough held-out rows to compare models with baselines."""
    return os.path.join(data_root, "sf0.1")


def read_payments(data_dir, *columns):
    return pd.read_parquet(f"{data_dir}/payments.parquet", columns=list(columns))


def roc_auc(scores, is_fraud):
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_fraud_model_outperforms_amount_baseline(spark, large_dir, caplog):
    caplog.set_level(logging.INFO, learning.log.name)
    scores = learning.fraud_scores(spark, large_dir).toArrow().to_pandas()
    held_out = read_payments(large_dir, "row_no", "step", "amount").query("step >= 576")
    assert sorted(scores.row_no) == sorted(held_out.row_no)

    labelled = scores.merge(held_out).query("fraud in (0, 1)")
    auc = roc_auc(labelled.score, labelled.fraud == 1)
    baseline_auc = roc_auc(labelled.amount.fillna(-math.inf), labelled.fraud == 1)
    assert auc >= max(0.7, baseline_auc + 0.02)
    assert caplog.records[-1].args == pytest.approx((auc,))


def test_fraud_history_columns_are_not_shuffled_with_payments(cramped, tmp_path):
    payments_df = payments(cramped, paid(3, fraud=0, step=1, category="food"))
    fraud.fit_fraud_model(payments_df, str(tmp_path))
    model = {
        "base_rate": 0.5,
        "intercept": 0.0,
        "weights": dict.fromkeys(fraud.FEATURES, 1.0),
    }
    with mock.patch.object(fraud, "load_parameters", return_value=model):
        plan = physical_plan(
            fraud.score_payments(payments_df, str(tmp_path))
        ).splitlines()
    shuffled = [
        child
        for node, child in pairwise(plan)
        if "Exchange" in node and "row_no" in child
    ]
    assert len(shuffled) == len(fraud.SUBJECTS)
    assert not any(re.search(r"_record#\d+[,\]]", node) for node in shuffled)


def test_fraud_score_does_not_depend_on_own_label(spark, tmp_path):
    rows = [
        {
            "merchant": f"M{n % 5}",
            "step": n,
            "amount": 1.0 + n % 7,
            "fraud": int(n % 15 == 0),
        }
        for n in range(300)
    ]
    payments_df = payments(spark, rows)
    fraud.fit_fraud_model(payments_df, str(tmp_path))
    original_scores, flipped_scores = (
        collect_as_dict(fraud.score_payments(df, str(tmp_path)), "row_no", "score")
        for df in (payments_df, payments_df.withColumn("fraud", 1 - F.col("fraud")))
    )
    assert original_scores == flipped_scores
    assert original_scores[0] > original_scores[3]


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1), (0.0, None), (1.0, 2)]
    scored_df = make_df(spark, {"score": "double", "fraud": "bigint"}, rows)
    assert fraud.area_under_curve(scored_df) == 3.5 / 4
    assert fraud.area_under_curve(scored_df.filter("fraud = 1")) is None


def test_weight_model_outperforms_mean_baseline(spark, sample_dir, caplog):
    caplog.set_level(logging.INFO, learning.log.name)
    predicted = (
        learning.predict_importance_weight(spark, sample_dir).toArrow().to_pandas()
    )
    pdf = pd.read_parquet(f"{sample_dir}/customer_importance.parquet")
    pdf = pdf.dropna(subset=["source", "target"])
    held_out = (pdf.source + "|" + pdf.target).str.encode("utf-8").map(
        zlib.crc32
    ) % 5 == 0
    is_valid = pdf.weight.between(0, 1)

    key_columns = ["source", "target", "typetrans", "held_out"]
    expected = pdf.assign(held_out=held_out)[held_out | ~is_valid][
        key_columns
    ].drop_duplicates()
    assert len(predicted) == len(expected) == len(predicted.merge(expected))
    eval_pdf = pdf[held_out & is_valid].merge(predicted)
    rmse, baseline_rmse = (
        np.sqrt(((eval_pdf.weight - prediction) ** 2).mean())
        for prediction in (
            eval_pdf.predicted_weight,
            pdf.weight[~held_out & is_valid].mean(),
        )
    )
    assert rmse <= 0.85 * baseline_rmse
    assert caplog.records[-1].args == pytest.approx((rmse,))


def test_held_out_weights_do_not_leak_into_predictions(spark, tmp_path):
    rows = [(f"C{n % 20}", f"M{n % 7}", n % 10 / 10, "Purchase") for n in range(140)]
    df = weights.aggregate_weights(importance(spark, rows))
    perturbed = F.when(F.col("held_out"), 1.0).otherwise(F.col("mean_weight"))
    predictions = []
    for name, input_df in {
        "true": df,
        "changed": df.withColumn("mean_weight", perturbed),
    }.items():
        weights.fit_weight_model(input_df, str(tmp_path / name))
        predicted_df = weights.predict_weights(df, str(tmp_path / name))
        predictions.append(
            collect_as_dict(predicted_df, "pair_hash", "predicted_weight")
        )
    assert predictions[0] == pytest.approx(predictions[1])


def test_segments_are_compact_and_non_empty(spark, sample_dir):
    result = learning.customer_segments(spark, sample_dir).toArrow().to_pandas()
    pdf = read_payments(sample_dir, "customer", "merchant", "amount")
    pdf = pdf[(pdf.amount > 0) & np.isfinite(pdf.amount) & (pdf.customer != "")]
    features = (
        pdf.assign(small=pdf.amount < 30)
        .groupby("customer")
        .agg(
            payment_count=("amount", "size"),
            merchant_count=("merchant", "nunique"),
            mean_amount=("amount", "mean"),
            small_share=("small", "mean"),
        )
    )
    result = result.set_index("customer").sort_index()
    pd.testing.assert_frame_equal(result.drop(columns="segment"), features)

    points = np.log1p(features).assign(small_share=features.small_share)
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.segment]
    assert list(centroids.index) == list(range(6))
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).to_numpy().sum()


def test_recommender_outperforms_popularity_baseline(spark, large_dir, caplog):
    caplog.set_level(logging.INFO, learning.log.name)
    result = learning.recommend_merchants(spark, large_dir).toArrow().to_pandas()
    pdf = (
        read_payments(large_dir, "customer", "merchant", "step")
        .replace("", None)
        .dropna()
    )
    train_pairs, test_pairs = (
        set(zip(split.customer, split.merchant))
        for split in (pdf[pdf.step < 576], pdf[pdf.step >= 576])
    )
    customer_counts = (
        pd.Series([merchant for _, merchant in train_pairs]).value_counts().to_dict()
    )
    popular = sorted(
        customer_counts, key=lambda merchant: (-customer_counts[merchant], merchant)
    )
    baseline = set()
    for customer in {customer for customer, _ in train_pairs}:
        unseen_pairs = (
            (customer, m) for m in popular if (customer, m) not in train_pairs
        )
        baseline.update(pair for _, pair in zip(range(5), unseen_pairs))

    recommended = set(zip(result.customer, result.merchant))
    assert (
        len(result) == len(recommended) == len(baseline)
        and not recommended & train_pairs
    )
    assert (
        result.sort_values("place")
        .groupby("customer")
        .score.is_monotonic_decreasing.all()
    )
    assert len(recommended & test_pairs) > len(baseline & test_pairs)
    assert caplog.records[-1].args == (
        len(recommended & test_pairs),
        len(baseline & test_pairs),
    )


def test_recommends_fewer_merchants_only_when_candidates_are_exhausted(
    session, tmp_path
):
    history = {"all": "0123456", "most": "01234", "one": "0"}
    rows = [row for name in history for m in history[name] for row in paid(1, name, m)]
    recommendations.fit_recommender(payments(session, rows), str(tmp_path))
    result_df = recommendations.Recommender.load(session, str(tmp_path)).suggest()
    sorted_rows = result_df.orderBy("customer", "place").collect()
    assert [(row.customer, row.merchant) for row in sorted_rows] == [
        *[("most", merchant) for merchant in "56"],
        *[("one", merchant) for merchant in "12345"],
    ]


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(8)

    def make_row(customer, step=None, amount=None):
        step = step or 24 * rng.randrange(30) + rng.randrange(8, 22)
        return paid(1, customer, amount=amount or rng.uniform(40, 80), step=step)[0]

    rows = [make_row(f"C{i}") for i in range(400) for _ in range(rng.randrange(1, 9))]
    rows += [make_row("card tester", step=3, amount=1.0) for _ in range(20)]
    rows += [make_row("refunder", step=200 + n // 3, amount=-500.0) for n in range(9)]
    signals = anomalies.compute_pair_signals(payments(spark, rows), importance(spark))
    anomalies.fit_anomaly_model(signals, str(tmp_path))
    top = (
        anomalies.score_pairs(signals, str(tmp_path))
        .orderBy(F.desc("anomaly_score"))
        .take(2)
    )
    assert [(row.customer, row.small_ticket) for row in top] == [
        ("card tester", False),
        ("refunder", False),
    ]
    assert top[1].main_signal == "refunds"


@pytest.mark.parametrize("payment_count", [0, 8, 3_000])
def test_outputs_stay_in_range_on_edge_case_and_sparse_data(
    cramped, tmp_path, payment_count
):
    data_dir = write_edge_case_tables(tmp_path, payment_count)
    results = run_concurrently(
        cramped, *[partial(plan, cramped, data_dir) for plan in MODEL_OUTPUT_RANGES]
    )
    for result_df, (column, lower, upper) in zip(results, MODEL_OUTPUT_RANGES.values()):
        predictions = result_df.toArrow()[column].to_pylist()
        assert all(
            lower <= prediction <= upper for prediction in predictions
        ), result_df.columns
        assert predictions or payment_count < 100, result_df.columns
