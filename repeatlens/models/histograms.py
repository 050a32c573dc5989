"""Train a random forest on a large number of cells using histograms shared across trees.

All trees in a boosting step fit the same residuals, so many nodes, including every root, contain the same cells. MLlib
aggregates each cell once per tree and level. This module runs one scan per level, aggregates each cell once per
distinct node, and selects splits from the totals. It uses MLlib's split criterion and feature sampling, so the same
seed yields the same trees, except where floating-point rounding breaks a tie or MLlib's sampled split candidates miss
a rare bin.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from repeatlens.models.binning import MISSING_BIN
from repeatlens.models.blocks import unpack
from repeatlens.models.ensemble import LEAF, TreeEnsemble
from repeatlens.models.forests import sample_feature_subsets, visiting_order
from repeatlens.models.leaf_values import (
    PARTIAL_TOTALS_SCHEMA,
    Loss,
    sum_partial_totals,
)
from repeatlens.models.scoring import as_list_array

# The decision path to a node, as (feature index, last bin of the left child, goes left) tuples.
# Bins are zero-based here, and bin 0 holds missing values.
Path = tuple[tuple[int, int, bool], ...]


@dataclass
class _Node:
    tree: int
    path: Path = ()
    # Sums of weight, weight * step and weight * step ** 2, where step is the Newton step.
    moments: np.ndarray | None = None
    children: tuple["_Node", ...] = ()


def grow_histogram_forest(
    cells: DataFrame,
    edges: Mapping[str, Sequence[float]],
    loss: Loss,
    tree_numbers: range,
    max_depth: int,
    min_weight_fraction: float,
    feature_fraction: float,
    seed: int,
) -> TreeEnsemble:
    """Fit least-squares splits to the Newton steps of packed cells binned by ``edges``. Leaf values are not fitted."""
    spark, inputs = cells.sparkSession, tuple(edges)
    shape = (len(inputs), 3, max(map(len, edges.values())) + 1 - MISSING_BIN)
    feature_subsets = sample_feature_subsets(
        spark, len(inputs), math.ceil(feature_fraction * len(inputs)), seed
    )
    level = roots = [_Node(tree) for tree in range(len(tree_numbers))]
    while level:
        node_candidates = list(zip(reversed(level), feature_subsets))
        features_by_path, by_tree = defaultdict(set), defaultdict(list)
        for node, candidates in node_candidates:
            features_by_path[node.path].update(candidates)
        histograms = _build_histograms(cells, loss, features_by_path, shape)
        for node, candidates in node_candidates:
            if not node.path:
                node.moments = histograms[()][candidates[0]].sum(axis=1)
            _split_node(
                node,
                histograms[node.path],
                candidates,
                min_weight_fraction * roots[node.tree].moments[0],
            )
            by_tree[node.tree] += node.children
        children = (
            child
            for tree in visiting_order(spark, tuple(sorted(by_tree)))
            for child in by_tree[tree]
        )
        level = [
            node
            for node in children
            if len(node.path) < max_depth and not _is_pure(node)
        ]
    nodes = [
        {"tree_no": tree_numbers[root.tree], **row}
        for root in roots
        for row in _rows(_prune_tree(root), inputs)
    ]
    return TreeEnsemble.from_nodes(
        inputs, pd.DataFrame(nodes).assign(missing_left=True, leaf_value=0.0, cover=1.0)
    )


def _build_histograms(
    cells: DataFrame,
    loss: Loss,
    features_by_path: Mapping[Path, set[int]],
    shape: tuple[int, ...],
) -> dict[Path, np.ndarray]:
    """Build a (feature, moment, bin) histogram for each node. Entries for features that were not requested are 0."""
    n_bins = shape[-1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(features_by_path), *shape))
        for block in unpack(batches):
            residual, hessian = loss.of_arrays(block.label, block.output)
            step = residual / hessian
            weight = block.weight * hessian
            moments = np.array([weight, weight * step, weight * step * step])
            bins = block.bins.astype(np.intp) - MISSING_BIN
            rows_by_path = {(): np.arange(bins.shape[1])}
            for node_totals, (path, feature_indices) in zip(
                totals, features_by_path.items()
            ):
                rows = _rows_on_path(path, bins, rows_by_path)
                node_moments = moments.take(rows, axis=1)
                for feature_idx in feature_indices if len(rows) else ():
                    node_bins = bins[feature_idx].take(rows)
                    for total, moment in zip(node_totals[feature_idx], node_moments):
                        total += np.bincount(node_bins, moment, n_bins)
        totals_by_node = as_list_array(totals.reshape(len(features_by_path), -1))
        yield pa.record_batch(
            [np.arange(len(features_by_path)), totals_by_node],
            PARTIAL_TOTALS_SCHEMA.names,
        )

    return dict(
        zip(
            features_by_path,
            sum_partial_totals(
                cells.mapInArrow(aggregate_partition, PARTIAL_TOTALS_SCHEMA)
            ).reshape(-1, *shape),
        )
    )


def _rows_on_path(
    path: Path, bins: np.ndarray, rows_by_path: dict[Path, np.ndarray]
) -> np.ndarray:
    if path not in rows_by_path:
        rows, (feature_idx, split_bin, goes_left) = (
            _rows_on_path(path[:-1], bins, rows_by_path),
            path[-1],
        )
        rows_by_path[path] = rows.compress(
            (bins[feature_idx].take(rows) <= split_bin) == goes_left
        )
    return rows_by_path[path]


def _split_node(
    node: _Node,
    histograms: np.ndarray,
    candidates: Sequence[int],
    min_child_weight: float,
) -> None:
    """Split the node in place if that reduces its variance. Ties are broken in favor of the first split."""
    left = histograms[list(candidates)].cumsum(axis=2).swapaxes(0, 1)
    right = left[..., -1:] - left
    weight = left[0] + right[0]
    smaller_weight = np.minimum(left[0], right[0])
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (
            _variance(node.moments)
            - left[0] / weight * _variance(left)
            - right[0] / weight * _variance(right)
        )
    gain = np.where(
        (smaller_weight > 0) & (smaller_weight >= min_child_weight), gain, 0.0
    )
    best_idx, split_bin = map(int, np.unravel_index(gain.argmax(), gain.shape))
    if gain[best_idx, split_bin] > 0:
        node.children = tuple(
            _Node(
                node.tree,
                (*node.path, (candidates[best_idx], split_bin, side is left)),
                side[:, best_idx, split_bin],
            )
            for side in (left, right)
        )


def _variance(moments: np.ndarray) -> np.ndarray:
    weight, total, sum_squares = moments
    return (sum_squares - total * total / weight) / weight


def _is_pure(node: _Node) -> bool:
    return abs(_variance(node.moments)) < np.finfo(float).eps


def _prune_tree(node: _Node) -> _Node:
    """Recursively prune splits whose children are both leaves with the same mean."""
    node.children = tuple(map(_prune_tree, node.children))
    means = {child.moments[1] / child.moments[0] for child in node.children}
    return (
        node.children[0]
        if len(means) == 1 and not any(child.children for child in node.children)
        else node
    )


def _rows(node: _Node, inputs: tuple[str, ...], node_no: int = 0) -> Iterator[dict]:
    if not node.children:
        yield {
            "node_no": node_no,
            "feature": LEAF,
            "threshold": 0.0,
            "left_no": -1,
            "right_no": -1,
        }
        return
    left, right = 2 * node_no + 1, 2 * node_no + 2
    feature_idx, split_bin, _ = node.children[0].path[len(node.path)]
    feature = inputs[feature_idx]
    threshold = split_bin + MISSING_BIN + 0.5
    yield {
        "node_no": node_no,
        "feature": feature,
        "threshold": threshold,
        "left_no": left,
        "right_no": right,
    }
    for child, child_no in zip(node.children, (left, right)):
        yield from _rows(child, inputs, child_no)
