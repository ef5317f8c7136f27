"""ML plans: each fits and saves a model, applies the saved model and logs any evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models import anomalies, fraud, recommendations, segments, weights
from tillwatch.parallel import run_concurrently
from tillwatch.sources.tables import InputTables
from tillwatch.workspace import materialize, generate_output_path

log = logging.getLogger(__name__)

# Time-based train/test split: train on the first 24 days and evaluate on the remaining days.
FIRST_LATER_STEP = 576


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fraud model on the training period and score the payments in the test period."""
    train_df, test_df = _split_by_time(InputTables(spark, data_dir).payments)
    model_dir = generate_output_path(spark, "fraud-model")
    fraud.fit_fraud_model(train_df, model_dir)
    scored_df = materialize(
        fraud.score_payments(test_df, model_dir).select("row_no", "fraud", "score")
    )
    log.info(
        "area under the ROC curve on later payments: %s",
        fraud.area_under_curve(scored_df),
    )
    return scored_df


def predict_importance_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weights for edges that have a missing weight or are held out for evaluation."""
    weights_df = materialize(
        weights.aggregate_weights(InputTables(spark, data_dir).importance)
    )
    model_dir = generate_output_path(spark, "weight-model")
    weights.fit_weight_model(weights_df, model_dir)
    predictions_df = weights.predict_weights(
        weights_df.filter(F.col("held_out") | F.col("has_gap")), model_dir
    )
    log.info(
        "root mean squared error on held-out weights: %s",
        weights.compute_holdout_rmse(predictions_df),
    )
    return predictions_df.select(
        "source", "target", "typetrans", "held_out", "predicted_weight"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spending features and cluster the customers into six segments."""
    features_df = materialize(
        segments.compute_spending_features(InputTables(spark, data_dir).payments)
    )
    model_dir = generate_output_path(spark, "segment-model")
    segments.fit_segments(features_df, model_dir)
    return segments.assign_segments(features_df, model_dir)


def recommend_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new merchants per customer, based on payments in the training period."""
    train_df, test_df = _split_by_time(InputTables(spark, data_dir).payments)
    model_dir = generate_output_path(spark, "recommender")
    recommendations.fit_recommender(train_df, model_dir)
    model = recommendations.Recommender.load(spark, model_dir)
    recommendations_df, baseline_hits = run_concurrently(
        spark,
        lambda: materialize(model.suggest()),
        lambda: recommendations.count_hits(model.suggest_popular(), test_df),
    )
    log.info(
        "suggestions taken up later: %d, against %d for the most popular merchants",
        recommendations.count_hits(recommendations_df, test_df),
        baseline_hits,
    )
    return recommendations_df


def pair_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer-merchant pair for anomalies that the three detectors miss."""
    tables = InputTables(spark, data_dir)
    signals_df = materialize(
        anomalies.compute_pair_signals(tables.payments, tables.importance)
    )
    model_dir = generate_output_path(spark, "anomaly-model")
    anomalies.fit_anomaly_model(signals_df, model_dir)
    return anomalies.score_pairs(signals_df, model_dir)


def _split_by_time(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    in_test_period = F.col("step") >= FIRST_LATER_STEP
    return payments.filter(~in_test_period), payments.filter(in_test_period)
