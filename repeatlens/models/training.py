"""Split the data, fit a model and evaluate it. Materialize the features first, as they are scanned repeatedly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from repeatlens.concurrency import run_concurrently
from repeatlens.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    fit_classifier,
    fit_log_regressor,
)
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.models.inputs import (
    REPEAT_INPUTS,
    REPEAT_LABEL,
    VALUE_INPUTS,
    VALUE_TARGET,
)
from repeatlens.models.scoring import (
    with_predicted_label,
    with_predicted_value,
    with_probability,
)
from repeatlens.operators import metrics
from repeatlens.operators.splits import (
    TEST,
    TRAIN,
    random_split,
    filter_by_split,
    summarize_splits,
    stratified_split,
)
from repeatlens.schemas import CUSTOMER_KEY, require_columns
from repeatlens.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its predictions on the train and test sets, and small tables of evaluation metrics."""

    model: TreeEnsemble
    predictions: DataFrame
    quality: dict[str, DataFrame]


def train_classifier(
    features_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    inputs: Sequence[str] = REPEAT_INPUTS,
    label: str = REPEAT_LABEL,
) -> TrainingResult:
    """Fit and evaluate a class-weighted classifier using a stratified 80/20 train/test split."""
    split_df = stratified_split(
        _select_training_columns(features_df, inputs, label), label, seed=settings.seed
    )
    model = fit_classifier(filter_by_split(split_df, TRAIN), inputs, label, settings)
    predictions_df = materialize(
        with_predicted_label(with_probability(split_df, model))
    )
    test_df = filter_by_split(predictions_df, TEST)
    ranking_df, precision_df = run_concurrently(
        test_df.sparkSession,
        lambda: metrics.ranking_metrics(test_df, label),
        lambda: metrics.compute_precision_lift_at_k(test_df, label=label),
    )
    quality = {
        "splits": summarize_splits(predictions_df, label),
        "test_ranking": ranking_df,
        "test_classification": metrics.build_classification_report(test_df, label),
        "test_confusion": metrics.compute_confusion_matrix(test_df, label),
        "test_precision_at_k": precision_df,
    }
    return TrainingResult(model, predictions_df, quality)


def train_regressor(
    features_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    inputs: Sequence[str] = VALUE_INPUTS,
) -> TrainingResult:
    """Fit the value model using a random 80/20 train/test split, and evaluate it on the original spend scale."""
    split_df = random_split(
        _select_training_columns(features_df, inputs, VALUE_TARGET), seed=settings.seed
    )
    model = fit_log_regressor(
        filter_by_split(split_df, TRAIN), inputs, VALUE_TARGET, settings
    )
    predictions_df = materialize(with_predicted_value(split_df, model))
    test_df = filter_by_split(predictions_df, TEST)
    quality = {
        "test_errors": metrics.regression_metrics(test_df),
        "test_examples": metrics.compare_actual_to_predicted(test_df),
    }
    return TrainingResult(model, predictions_df, quality)


def _select_training_columns(
    features_df: DataFrame, inputs: Sequence[str], target: str
) -> DataFrame:
    require_columns(features_df, [CUSTOMER_KEY, *inputs, target], "the feature table")
    return features_df.select(CUSTOMER_KEY, *inputs, target)
