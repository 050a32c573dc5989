"""Train gradient-boosted trees, using a random forest to select the splits.

MLlib's boosting runs one Spark job per level of each tree, 1,200 by default, so scheduling overhead dominates. Its
random forest grows many trees in the same few jobs. Each step here therefore grows a forest on the current residuals
and then fits the leaf values by boosting over its trees sequentially (see ``leaf_values``). A tree's splits are based
on slightly stale residuals, but its leaf values account for all preceding trees.

Features are binned first, as is usual for tree learners, and customers with identical bins are aggregated into one
weighted row, called a cell. Every customer contributes to every split, and the bin grid caps the cell count at about
200 million. MLlib's cost scales with cells times trees, so for large tables the forest is grown from histograms shared
across its trees (see ``histograms``).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, log1p, when

from repeatlens.concurrency import run_concurrently
from repeatlens.models.binning import equal_frequency_edges, with_bins
from repeatlens.models.blocks import is_packed, pack
from repeatlens.models.ensemble import LEAF, MAX_DEPTH, MAX_NODES, TreeEnsemble
from repeatlens.models.forests import extract_splits
from repeatlens.models.histograms import grow_histogram_forest
from repeatlens.models.leaf_values import (
    LOG_LOSS,
    MAX_LEAVES_PER_SCAN,
    SQUARED_ERROR,
    Loss,
    add_output,
    fit_leaf_values,
)
from repeatlens.schemas import require_columns
from repeatlens.sources.scratch import materialize, rolling_checkpoint

# Shared histograms need a Python round trip per tree level, which is not worth the overhead for small tables.
FEWEST_CELLS_TO_SHARE = 50_000
CELLS_PER_MLLIB_TASK = 4_000
# At every step, each task emits a histogram per node and a sum per leaf pair, regardless of its cell count.
CELLS_PER_HISTOGRAM_TASK = 150_000


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Each split samples an ``input_share`` fraction of the features, which diversifies the trees within a step. One tree
    per step with all features is standard boosting. ``min_leaf_share`` prevents overfitting to very small leaves.
    """

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    l2_penalty: float = 1.0
    min_leaf_share: float = 0.001
    bins: int = 64
    trees_per_step: int = 30
    input_share: float = 0.5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must lie between 1 and {MAX_DEPTH}")
        if (
            not 1 <= self.trees <= MAX_NODES // 2 ** (self.depth + 1)
            or self.trees_per_step < 1
        ):
            raise ValueError(
                f"a model and a step need at least one tree, and a model has at most {MAX_NODES} nodes"
            )
        max_trees_per_step = MAX_LEAVES_PER_SCAN // 2**self.depth
        if min(self.trees, self.trees_per_step) > max_trees_per_step:
            raise ValueError(
                f"at depth {self.depth}, trees_per_step can be at most {max_trees_per_step}"
            )


DEFAULT_SETTINGS = BoostingSettings()


class TrainingDataError(ValueError):
    """Raised when the data cannot be used to train or validate a model."""


def class_weight(df: DataFrame, label: str, purpose: str = "training") -> float:
    """Return the positive class weight, negatives / positives. Raise ``TrainingDataError`` if a class is missing."""
    negatives, positives = df.agg(
        count_if(col(label) == 0), count_if(col(label) == 1)
    ).first()
    if not (negatives and positives):
        raise TrainingDataError(
            f"the {purpose} rows need both classes of {label}, not {negatives} and {positives}"
        )
    return negatives / positives


def fit_classifier(
    train: DataFrame,
    inputs: Sequence[str],
    label: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> TreeEnsemble:
    """Fit the log-odds of a 0/1 ``label``, weighting the positives to balance the classes."""
    *_, model = fit_classifier_stages(train, inputs, label, settings)
    return model


def fit_classifier_stages(
    train: DataFrame,
    inputs: Sequence[str],
    label: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> Iterator[TreeEnsemble]:
    """Yield the intermediate :func:`fit_classifier` model after each boosting step. Steps run lazily."""
    require_columns(train, [*inputs, label], "the training table")
    positive_weight, edges = run_concurrently(
        train.sparkSession,
        lambda: class_weight(train, label),
        lambda: equal_frequency_edges(train, inputs, settings.bins),
    )
    weight = when(col("label") == 1, positive_weight).otherwise(1.0)
    binned_df = with_bins(train.select(*inputs, col(label).alias("label")), edges)
    cells = binned_df.groupBy(*inputs, "label").agg(
        (count("*") * weight).alias("weight")
    )
    return _boost(cells, edges, LOG_LOSS, settings)


def fit_log_regressor(
    train: DataFrame,
    inputs: Sequence[str],
    target: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> TreeEnsemble:
    """Fit ln(1 + ``target``) with squared error loss, excluding rows with a negative target such as net refunds."""
    require_columns(train, [*inputs, target], "the training table")
    valid_df = train.filter(col(target) >= 0).select(
        *inputs, log1p(target).alias("label")
    )
    edges = equal_frequency_edges(valid_df, inputs, settings.bins)
    cells = (
        with_bins(valid_df, edges)
        .groupBy(*inputs)
        .agg(avg("label").alias("label"), count("*").alias("weight"))
    )
    *_, model = _boost(cells, edges, SQUARED_ERROR, settings)
    return model


def initialise_cells(cells: DataFrame, loss: Loss) -> tuple[DataFrame, float | None]:
    """Repartition the cells and initialise ``output`` to the base score, the constant that minimises the loss.

    Returns the cells and the base score, which is None if there are no cells.
    """
    materialized_df = materialize(cells)
    n_cells, mean = materialized_df.selectExpr(
        "count(*)", "sum(weight * label) / sum(weight)"
    ).first()
    if not n_cells:
        return materialized_df, None
    # Round off floating-point error, which depends on summation order and could break ties between splits.
    base_score = round(math.log(mean / (1 - mean)) if loss == LOG_LOSS else mean, 12)
    # MLlib samples split candidates per partition, so the partitioning must depend only on the cells. This makes the
    # model reproducible regardless of core count or input partitioning.
    n_partitions = math.ceil(
        n_cells
        / (
            CELLS_PER_HISTOGRAM_TASK
            if n_cells >= FEWEST_CELLS_TO_SHARE
            else CELLS_PER_MLLIB_TASK
        )
    )
    inputs = [
        col_name
        for col_name in materialized_df.columns
        if col_name not in ("label", "weight")
    ]
    partitioned_df = materialized_df.repartition(
        n_partitions, *inputs
    ).sortWithinPartitions(*inputs, "label")
    return partitioned_df.withColumn("output", lit(base_score)), base_score


def _boost(
    cells: DataFrame,
    edges: Mapping[str, list[float]],
    loss: Loss,
    settings: BoostingSettings,
) -> Iterator[TreeEnsemble]:
    cells, base_score = initialise_cells(cells, loss)
    if base_score is None:
        raise TrainingDataError("there are no rows to train on")
    trees_per_step = settings.trees_per_step
    forests = []
    if cells.count() >= FEWEST_CELLS_TO_SHARE:
        cells = pack(cells, tuple(edges))
    with rolling_checkpoint(cells.sparkSession) as checkpoint:
        for start in range(0, settings.trees, trees_per_step):
            cells = checkpoint(add_output(cells, forests[-1]) if forests else cells)
            forest = _grow_forest(
                cells,
                edges,
                loss,
                range(settings.trees)[start : start + trees_per_step],
                settings,
            )
            leaf_fit = fit_leaf_values(
                cells, forest, loss, settings.learning_rate, settings.l2_penalty
            )
            forests.append(forest.with_leaves(leaf_fit.values, covers=leaf_fit.weights))
            yield _unbin_thresholds(TreeEnsemble.joined(forests, base_score), edges)


def _grow_forest(
    cells: DataFrame,
    edges: Mapping[str, list[float]],
    loss: Loss,
    tree_ids: range,
    settings: BoostingSettings,
) -> TreeEnsemble:
    """Grow trees without leaf values. Least squares on the Newton steps finds the splits that most reduce the loss."""
    inputs = tuple(edges)
    seed = settings.seed + tree_ids.start
    if is_packed(cells):
        tree_params = (settings.depth, settings.min_leaf_share, settings.input_share)
        return grow_histogram_forest(cells, edges, loss, tree_ids, *tree_params, seed)
    examples = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        cells
    )
    examples = examples.selectExpr(
        "features",
        f"({loss.residual}) / {loss.curvature} AS label",
        f"weight * {loss.curvature} AS weight",
    )
    forest = RandomForestRegressor(
        weightCol="weight",
        numTrees=len(tree_ids),
        maxDepth=settings.depth,
        maxBins=2 * settings.bins + 2,
        minWeightFractionPerNode=settings.min_leaf_share,
        featureSubsetStrategy=str(float(settings.input_share)),
        bootstrap=False,
        seed=seed,
    ).fit(examples)
    return extract_splits(forest, inputs, tree_ids)


def _unbin_thresholds(
    model: TreeEnsemble, edges: Mapping[str, list[float]]
) -> TreeEnsemble:
    """Convert split thresholds from bin indices to bin edges on the original feature scale.

    Missing values are in the lowest bin and always go left; a split just above that bin sends all other values right.
    """

    def lookup_edge(feature: str, bin_threshold: float) -> float:
        if feature == LEAF:
            return 0.0
        return (
            edges[feature][math.floor(bin_threshold)]
            if bin_threshold >= 0
            else -math.inf
        )

    nodes = model.nodes
    return TreeEnsemble(
        model.inputs,
        nodes.assign(
            threshold=list(map(lookup_edge, nodes["feature"], nodes["threshold"]))
        ),
    )
