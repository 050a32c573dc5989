"""Evaluate models on held-out data: cross-validation, early stopping and loss curves."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, log1p, posexplode

from repeatlens.concurrency import map_concurrently, run_concurrently
from repeatlens.functions.numbers import logistic, softplus
from repeatlens.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    class_weight,
    fit_classifier,
    fit_classifier_stages,
)
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.models.scoring import staged_outputs, with_probability
from repeatlens.operators.bounded import collect_bounded, create_local_dataframe
from repeatlens.operators.metrics import ranking_metrics
from repeatlens.operators.splits import assign_stratified_folds
from repeatlens.schemas import BOOLEAN, DOUBLE, INT, LONG, build_schema
from repeatlens.sources.scratch import materialize

FOLDS = 5
EARLY_STOPPING_PATIENCE = 20
CURVE_STEP = 10
STOPPING_CURVE_SCHEMA = build_schema(
    n_trees=INT, n_validation=LONG, validation_ap=DOUBLE, is_best=BOOLEAN
)


def out_of_fold_scores(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    n_folds: int = FOLDS,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``fold`` and the out-of-fold predicted probability. Folds are fitted concurrently."""
    folds_df = materialize(
        assign_stratified_folds(rows, label, n_folds, seed=settings.seed)
    )

    def score_fold(fold: int) -> DataFrame:
        model = fit_classifier(
            folds_df.filter(col("fold") != fold), inputs, label, settings
        )
        return with_probability(folds_df.filter(col("fold") == fold), model)

    return reduce(
        DataFrame.unionByName,
        map_concurrently(rows.sparkSession, score_fold, range(1, n_folds + 1)),
    )


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A classifier truncated to its best iteration, and the validation average precision per evaluated iteration."""

    model: TreeEnsemble
    n_validation: int
    precisions: list[float]

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the validation curve, with one row per tree count."""
        best_size = self.model.n_trees
        rows = [
            (size, self.n_validation, ap, size == best_size)
            for size, ap in enumerate(self.precisions, start=1)
        ]
        return create_local_dataframe(spark, rows, STOPPING_CURVE_SCHEMA)


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    inputs: Sequence[str],
    label: str,
    patience: int = EARLY_STOPPING_PATIENCE,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> EarlyStoppingResult:
    """Add trees until the validation average precision has not improved for ``patience`` consecutive trees.

    The result is a prefix of the model that :func:`fit_classifier` produces from the same data and settings.
    Each boosting step is evaluated concurrently with training the next one.
    """
    class_weight(validation_df, label, purpose="validation")
    stages = fit_classifier_stages(train_df, inputs, label, settings)
    model, precisions = next(stages), []
    while True:
        new_sizes = range(len(precisions) + 1, model.n_trees + 1)
        evaluate = partial(
            staged_average_precision, validation_df, model, label, new_sizes
        )
        new_precisions, next_model = run_concurrently(
            train_df.sparkSession, evaluate, partial(next, stages, None)
        )
        precisions += new_precisions
        best_iteration, n_evaluated = stopping_point(precisions, patience)
        if n_evaluated - best_iteration >= patience or next_model is None:
            return EarlyStoppingResult(
                model.first_trees(best_iteration),
                validation_df.count(),
                precisions[:n_evaluated],
            )
        model = next_model


def stopping_point(scores: Sequence[float], patience: int) -> tuple[int, int]:
    """Return the best iteration (the earliest on ties) and the last iteration evaluated, both 1-based."""
    best_iteration = 1
    for iteration, score in enumerate(scores, start=1):
        if score > scores[best_iteration - 1]:
            best_iteration = iteration
        if iteration - best_iteration >= patience:
            return best_iteration, iteration
    return best_iteration, len(scores)


def staged_average_precision(
    rows: DataFrame, model: TreeEnsemble, label: str, sizes: Sequence[int]
) -> list[float]:
    """Compute the average precision of the model truncated to each tree count in ``sizes``."""
    outputs_df = rows.select(label, staged_outputs(rows, model, sizes).alias("outputs"))
    staged_df = outputs_df.select(label, posexplode("outputs").alias("stage", "output"))
    metrics_df = ranking_metrics(
        staged_df.withColumn("score", logistic(col("output"))),
        label,
        "score",
        within=["stage"],
    )
    return [
        row.average_precision
        for row in sorted(collect_bounded(metrics_df, len(sizes), "stages"))
    ]


def log_loss_curve(
    rows: DataFrame, classifier: TreeEnsemble, label: str, step: int = CURVE_STEP
) -> DataFrame:
    """Compute the unweighted log loss after every ``step`` trees."""
    return _loss_curve(
        rows, classifier, step, lambda output: softplus(output * (1 - 2 * col(label)))
    )


def squared_loss_curve(
    rows: DataFrame, regressor: TreeEnsemble, target: str, step: int = CURVE_STEP
) -> DataFrame:
    """Compute the mean squared error of ln(1 + ``target``) after every ``step`` trees, for non-negative targets."""
    return _loss_curve(
        rows.filter(col(target) >= 0),
        regressor,
        step,
        lambda output: (output - log1p(target)) ** 2,
    )


def _loss_curve(
    rows: DataFrame, model: TreeEnsemble, step: int, loss: Callable[[Column], Column]
) -> DataFrame:
    sizes = [*range(step, model.n_trees, step), model.n_trees]
    staged_df = rows.withColumn("_outputs", staged_outputs(rows, model, sizes))
    staged_df = staged_df.select("*", posexplode("_outputs").alias("stage", "_output"))
    loss_df = staged_df.groupBy("stage").agg(
        count("*").alias("n_customers"), avg(loss(col("_output"))).alias("loss")
    )
    tree_counts_df = create_local_dataframe(
        rows.sparkSession, enumerate(sizes), build_schema(stage=INT, n_trees=INT)
    )
    return (
        tree_counts_df.join(loss_df, "stage", "left")
        .fillna(0, ["n_customers"])
        .drop("stage")
    )
