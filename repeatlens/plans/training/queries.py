"""Train/test splits, training of the two models, and the experiments that validate their design."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from repeatlens.concurrency import map_concurrently, run_concurrently
from repeatlens.models import validation
from repeatlens.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    fit_classifier,
    fit_log_regressor,
)
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.models.inputs import (
    HISTORY_INPUTS,
    REPEAT_INPUTS,
    REPEAT_LABEL,
    REPEAT_MODEL,
    VALUE_INPUTS,
    VALUE_MODEL,
    VALUE_TARGET,
)
from repeatlens.models.refitting import refit_leaves
from repeatlens.models.scoring import with_predicted_value, with_probability
from repeatlens.models.training import train_classifier
from repeatlens.operators import features, metrics, splits
from repeatlens.operators.splits import TEST, TRAIN, filter_by_split
from repeatlens.plans import stages
from repeatlens.plans.loading import (
    load_features,
    load_features_and_model,
    load_labels,
    load_temporal_split,
)
from repeatlens.schemas import CUSTOMER_KEY, PROBA
from repeatlens.sources.scratch import materialize
from repeatlens.sources.workspace import Workspace

# The save/load round trip does not depend on ensemble size, so one training step is enough.
STORE_CHECK_SETTINGS = replace(DEFAULT_SETTINGS, trees=DEFAULT_SETTINGS.trees_per_step)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Return the classifier's reproducible 80/20 split, stratified by label."""
    return splits.stratified_split(
        materialize(load_labels(spark, data_dir)), REPEAT_LABEL, seed=seed
    )


def random_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Return the value model's reproducible, unstratified 80/20 split."""
    return splits.random_split(
        materialize(load_labels(spark, data_dir).select(CUSTOMER_KEY)), seed=seed
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and positive rate of the stratified train and test sets, and the training class weight."""
    return splits.summarize_splits(stratified_split(spark, data_dir), REPEAT_LABEL)


def train_repeat_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train, evaluate and save the repeat-purchase classifier, and return its prediction for every customer."""
    result = stages.write_repeat_model(
        stages.create_workspace_with_features(spark, data_dir, output_dir), settings
    )
    return result.predictions.select(
        CUSTOMER_KEY, REPEAT_LABEL, "split", PROBA, "predicted_label"
    )


def train_clv_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train, evaluate and save the customer value regressor, and return its prediction for every customer."""
    result = stages.write_value_model(
        stages.create_workspace_with_features(spark, data_dir, output_dir), settings
    )
    return result.predictions.select(
        CUSTOMER_KEY, VALUE_TARGET, "split", "predicted_clv"
    )


def model_store_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = STORE_CHECK_SETTINGS,
) -> DataFrame:
    """Fit, save and reload both models, and return their predictions before and after the round trip."""
    features_df = load_features(spark, data_dir)
    workspace = Workspace(spark, output_dir)

    def fit_and_reload(
        name: str, fit: Callable[[], TreeEnsemble]
    ) -> tuple[TreeEnsemble, TreeEnsemble]:
        model = fit()
        workspace.save_model(name, model)
        return model, workspace.load_model(name)

    def fit_repeat_model() -> TreeEnsemble:
        train_df = filter_by_split(
            splits.stratified_split(features_df, REPEAT_LABEL, seed=settings.seed),
            TRAIN,
        )
        return fit_classifier(train_df, REPEAT_INPUTS, REPEAT_LABEL, settings)

    def fit_value_model() -> TreeEnsemble:
        train_df = filter_by_split(
            splits.random_split(features_df, seed=settings.seed), TRAIN
        )
        return fit_log_regressor(train_df, VALUE_INPUTS, VALUE_TARGET, settings)

    classifiers, regressors = run_concurrently(
        spark,
        partial(fit_and_reload, REPEAT_MODEL, fit_repeat_model),
        partial(fit_and_reload, VALUE_MODEL, fit_value_model),
    )
    predictions_df = _with_predictions(
        features_df, ("before", "after"), classifiers, regressors
    )
    return predictions_df.select(
        CUSTOMER_KEY, "proba_before", "proba_after", "clv_before", "clv_after"
    )


def cross_validate_repeat_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return out-of-fold classifier scores for every customer, and report ranking metrics per fold."""
    features_df = load_features(spark, data_dir).select(
        CUSTOMER_KEY, *REPEAT_INPUTS, REPEAT_LABEL
    )
    scores_df = validation.out_of_fold_scores(
        features_df, REPEAT_INPUTS, REPEAT_LABEL, settings=settings
    )
    scores_df = materialize(scores_df.select(CUSTOMER_KEY, REPEAT_LABEL, "fold", PROBA))
    fold_metrics_df = metrics.ranking_metrics(scores_df, within=["fold"]).orderBy(
        "fold"
    )
    Workspace(spark, output_dir).report("cross_validation", folds=fold_metrics_df)
    return scores_df


def early_stop_repeat_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the classifier with early stopping on a 20% holdout of the train split, and save the truncated model."""
    features_df = load_features(spark, data_dir).select(
        CUSTOMER_KEY, *REPEAT_INPUTS, REPEAT_LABEL
    )
    train_df = filter_by_split(
        splits.stratified_split(features_df, REPEAT_LABEL, seed=settings.seed), TRAIN
    ).drop("split")
    inner_split_df = splits.stratified_split(
        train_df, REPEAT_LABEL, seed=settings.seed + 1
    )
    result = validation.fit_with_early_stopping(
        filter_by_split(inner_split_df, TRAIN),
        filter_by_split(inner_split_df, TEST),
        REPEAT_INPUTS,
        REPEAT_LABEL,
        settings=settings,
    )
    Workspace(spark, output_dir).save_model(REPEAT_MODEL, result.model)
    return result.curve(spark)


def leakage_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit each model with and without its leaky feature, and report how much target leakage inflates performance."""
    features_df = load_features(spark, data_dir).select(
        CUSTOMER_KEY, *REPEAT_INPUTS, "recency_days", REPEAT_LABEL, VALUE_TARGET
    )
    split_df = splits.stratified_split(features_df, REPEAT_LABEL, seed=settings.seed)
    train_df = filter_by_split(split_df, TRAIN)
    models = run_concurrently(
        spark,
        partial(fit_classifier, train_df, REPEAT_INPUTS, REPEAT_LABEL, settings),
        partial(
            fit_classifier,
            train_df,
            (*REPEAT_INPUTS, "recency_days"),
            REPEAT_LABEL,
            settings,
        ),
        partial(fit_log_regressor, train_df, VALUE_INPUTS, VALUE_TARGET, settings),
        partial(
            fit_log_regressor,
            train_df,
            (*VALUE_INPUTS, "avg_order_value"),
            VALUE_TARGET,
            settings,
        ),
    )
    proba_cols = ("proba_clean", "proba_leaky")
    clv_cols = ("clv_clean", "clv_leaky")
    predictions_df = _with_predictions(
        split_df, ("clean", "leaky"), models[:2], models[2:]
    )
    predictions_df = materialize(
        predictions_df.select(
            CUSTOMER_KEY, REPEAT_LABEL, VALUE_TARGET, "split", *proba_cols, *clv_cols
        )
    )

    test_df = filter_by_split(predictions_df, TEST)
    test_metrics = dict(
        zip(
            proba_cols,
            map_concurrently(
                spark,
                lambda col: metrics.ranking_metrics(test_df, score=col),
                proba_cols,
            ),
        )
    )
    test_metrics |= {
        col: metrics.regression_metrics(test_df, predicted=col) for col in clv_cols
    }
    Workspace(spark, output_dir).report("leakage_ablation", **test_metrics)
    return predictions_df


def forward_repeat_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    horizon_days: int = 180,
) -> DataFrame:
    """Run an out-of-time repeat-purchase backtest with pre-cutoff features and post-cutoff labels.

    The label window follows the cutoff, so recency, frequency and spend can be used as features without leakage.
    Reviews answered at or after the cutoff, or with an unparseable answer timestamp, are excluded.
    """
    history_df, future_df = load_temporal_split(spark, data_dir, horizon_days)
    labeled_df = materialize(
        features.with_return_label(features.customer_features(history_df), future_df)
    )
    result = train_classifier(
        labeled_df, settings, (*REPEAT_INPUTS, *HISTORY_INPUTS), "bought_again"
    )
    Workspace(spark, output_dir).report("forward_backtest", **result.quality)
    return result.predictions.selectExpr(
        CUSTOMER_KEY,
        "frequency",
        "monetary",
        "bought_again",
        "split",
        f"{PROBA} AS return_proba",
    )


def refit_clv_leaves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the saved value model's leaf values on current customer data, and save the result as a new model."""
    refit = refit_leaves(
        *load_features_and_model(spark, data_dir, VALUE_MODEL), VALUE_TARGET
    )
    Workspace(spark, output_dir).save_model(VALUE_MODEL, refit.model())
    return refit.leaf_report(spark)


def _with_predictions(
    df: DataFrame,
    variants: Sequence[str],
    classifiers: Sequence[TreeEnsemble],
    regressors: Sequence[TreeEnsemble],
) -> DataFrame:
    for variant, classifier, regressor in zip(
        variants, classifiers, regressors, strict=True
    ):
        df = with_predicted_value(
            with_probability(df, classifier, f"proba_{variant}"),
            regressor,
            f"clv_{variant}",
        )
    return df
