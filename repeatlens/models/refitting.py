"""Refit the leaf values of a customer value model on new customers, keeping its splits fixed."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log1p

from repeatlens.models.binning import with_bins
from repeatlens.models.boosting import DEFAULT_SETTINGS, initialise_cells
from repeatlens.models.ensemble import LEAF, TreeEnsemble
from repeatlens.models.leaf_values import (
    MAX_LEAVES_PER_SCAN,
    SQUARED_ERROR,
    add_output,
    fit_leaf_values,
)
from repeatlens.models.scoring import input_columns
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.schemas import DOUBLE, INT, LONG, build_schema
from repeatlens.sources.scratch import rolling_checkpoint

LEAF_REPORT_SCHEMA = build_schema(
    tree_no=INT,
    node_no=INT,
    n_customers=LONG,
    new_leaf_value=DOUBLE,
    start_value=DOUBLE,
)


@dataclass(frozen=True, eq=False)
class RefitResult:
    """Mean log target (None if there are no customers), residual trees, and customer counts per leaf in node order."""

    start_value: float | None
    corrections: TreeEnsemble
    counts: np.ndarray

    def model(self) -> TreeEnsemble:
        """Return the refitted model. The original covers are kept because some leaves may now be empty."""
        return TreeEnsemble.joined([self.corrections], self.start_value or 0.0)

    def leaf_report(self, spark: SparkSession) -> DataFrame:
        """Return one row per leaf with its customer count and refitted value."""
        nodes = self.corrections.nodes
        leaves = zip(
            nodes[nodes["feature"] == LEAF].itertuples(), self.counts, strict=True
        )
        rows = [
            (
                leaf.tree_no,
                leaf.node_no,
                round(count),
                leaf.leaf_value,
                self.start_value,
            )
            for leaf, count in leaves
        ]
        return create_local_dataframe(spark, rows, LEAF_REPORT_SCHEMA)


def refit_leaves(
    features_df: DataFrame,
    model: TreeEnsemble,
    target: str,
    learning_rate: float = DEFAULT_SETTINGS.learning_rate,
) -> RefitResult:
    """Refit leaf values to ln(1 + ``target``) by boosting the trees in order, using rows with a non-negative target."""
    cells, start_value = initialise_cells(
        _group_equivalent_customers(features_df, model, target), SQUARED_ERROR
    )
    if start_value is None:
        zeros = np.zeros_like(model.leaves.values)
        return RefitResult(
            None, model.with_leaves(zeros), zeros[model.leaves.rows >= 0]
        )
    refitted, counts = [], []
    with rolling_checkpoint(cells.sparkSession) as checkpoint:
        for trees in model.in_runs(MAX_LEAVES_PER_SCAN // model.leaves.rows.shape[1]):
            cells = checkpoint(add_output(cells, refitted[-1]) if refitted else cells)
            fit = fit_leaf_values(cells, trees, SQUARED_ERROR, learning_rate)
            refitted.append(trees.with_leaves(fit.values))
            counts.append(fit.weights[trees.leaves.rows >= 0])
    return RefitResult(
        start_value, TreeEnsemble.joined(refitted), np.concatenate(counts)
    )


def _group_equivalent_customers(
    features_df: DataFrame, model: TreeEnsemble, target: str
) -> DataFrame:
    """Aggregate customers by feature bins. The output size is bounded by the thresholds, not the customer count."""
    bin_cols = [f"bin_of_{name}" for name in model.inputs]
    copies = (
        column.alias(name)
        for column, name in zip(input_columns(features_df, model), bin_cols)
    )
    labeled_df = features_df.filter(col(target) >= 0).select(
        *copies, *model.inputs, log1p(target).alias("label")
    )
    groups = with_bins(
        labeled_df, dict(zip(bin_cols, model.leaves.thresholds))
    ).groupBy(*bin_cols)
    feature_mins = (F.min(name).alias(name) for name in model.inputs)
    return groups.agg(
        *feature_mins, avg("label").alias("label"), F.count("*").alias("weight")
    ).drop(*bin_cols)
