"""Out-of-sample evaluation of the stored models on current customers, none of whom were in the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from repeatlens.concurrency import run_concurrently
from repeatlens.functions.numbers import logistic
from repeatlens.models import scoring, validation
from repeatlens.models.calibration import fit_calibration
from repeatlens.models.inputs import (
    REPEAT_LABEL,
    REPEAT_MODEL,
    VALUE_MODEL,
    VALUE_TARGET,
)
from repeatlens.operators import metrics, monitoring
from repeatlens.operators.profiling import preview_rows
from repeatlens.plans.loading import load_features, load_features_and_model, load_scores
from repeatlens.schemas import CUSTOMER_KEY, PROBA
from repeatlens.sources.model_store import stored_model
from repeatlens.sources.scratch import materialize
from repeatlens.sources.workspace import Workspace


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for the repeat-purchase classifier."""
    return metrics.ranking_metrics(_probabilities(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision without a global sort of the scores."""
    return metrics.approx_ranking_metrics(load_scores(spark, data_dir, REPEAT_LABEL))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on the ROC and precision-recall curves, for choosing a decision threshold."""
    return metrics.compute_threshold_curve(_probabilities(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.build_classification_report(
        scoring.with_predicted_label(_probabilities(spark, data_dir))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by actual and predicted repeat class."""
    return metrics.compute_confusion_matrix(
        scoring.with_predicted_label(_probabilities(spark, data_dir))
    )


def precision_lift_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat rate and its lift in the top 5, 10 and 20 percent of scores."""
    return metrics.compute_precision_lift_at_k(
        load_scores(spark, data_dir, CUSTOMER_KEY, REPEAT_LABEL)
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed repeat rates by score decile."""
    return metrics.compute_score_deciles(
        load_scores(spark, data_dir, CUSTOMER_KEY, REPEAT_LABEL, VALUE_TARGET)
    )


def calibrate_repeat_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the class-weighted scores with calibrated probabilities whose mean matches the observed repeat rate."""
    features_df, model = load_features_and_model(spark, data_dir)
    scored_df = materialize(
        features_df.select(
            CUSTOMER_KEY,
            REPEAT_LABEL,
            scoring.model_output(features_df, model).alias("output"),
        )
    )
    calibration = fit_calibration(scored_df, "output", REPEAT_LABEL)
    Workspace(spark, output_dir).report("calibration", **calibration._asdict())
    log_odds = col("output")
    return scored_df.select(
        CUSTOMER_KEY, logistic(log_odds).alias(PROBA), *calibration.columns(log_odds)
    )


def predict_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's actual spend and predicted CLV, on both the log and currency scales."""
    features_df, model = load_features_and_model(spark, data_dir, VALUE_MODEL)
    predictions_df = features_df.select(
        CUSTOMER_KEY,
        VALUE_TARGET,
        scoring.model_output(features_df, model).alias("predicted_log"),
    )
    return predictions_df.withColumn(
        "predicted_clv", scoring.spend_from_log(col("predicted_log"))
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value model's regression metrics on the currency scale."""
    return metrics.regression_metrics(predict_clv(spark, data_dir))


def clv_comparison(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Compare actual and predicted CLV for the first ``size`` customers by id, scoring only those customers."""
    features_df, model = load_features_and_model(spark, data_dir, VALUE_MODEL)
    return metrics.compare_actual_to_predicted(
        scoring.with_predicted_value(
            preview_rows(features_df, CUSTOMER_KEY, size), model
        ),
        size,
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss of both models by number of trees."""
    (features_df, classifier), regressor = run_concurrently(
        spark,
        lambda: load_features_and_model(spark, data_dir),
        lambda: stored_model(spark, data_dir, VALUE_MODEL),
    )
    curves = {
        REPEAT_MODEL: validation.log_loss_curve(features_df, classifier, REPEAT_LABEL),
        VALUE_MODEL: validation.squared_loss_curve(
            features_df, regressor, VALUE_TARGET
        ),
    }
    repeat_loss_df, value_loss_df = (
        curve_df.select(lit(name).alias("model_name"), "*")
        for name, curve_df in curves.items()
    )
    return repeat_loss_df.unionByName(value_loss_df)


def leakage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen candidate features for target leakage using their rank correlation with both targets."""
    return monitoring.compute_rank_correlations(load_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and score drift between earlier and recent customers."""
    return monitoring.feature_drift(_probabilities(spark, data_dir))


def _probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers without materializing the result, for metrics that aggregate the scores immediately."""
    return scoring.with_probability(*load_features_and_model(spark, data_dir))
