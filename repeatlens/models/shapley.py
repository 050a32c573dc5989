"""Exact Shapley values of a tree model's output.

The value of a coalition is the model's expected output when only its features are known. At splits on any other
feature, both branches are weighted by cover (path-dependent TreeSHAP; Lundberg et al., 2020). A shallow tree
distinguishes only a few hundred combinations of feature ranges, so the contributions are precomputed for each
combination, and explaining a row takes one lookup per tree.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType

from repeatlens.models.ensemble import Leaves, TreeEnsemble
from repeatlens.models.scoring import apply_kernel
from repeatlens.schemas import DOUBLE

MAX_EXPLAINED_INPUTS = 8
MAX_TABLE_BYTES = 256 * 2**20


def base_value(model: TreeEnsemble) -> float:
    """Return the expected output with no features known. Adding a row's Shapley values to it gives the row's output."""
    leaves = model.leaves
    return float((leaves.values * leaves.shares.prod(axis=2)).sum())


def contributions(df: DataFrame, model: TreeEnsemble) -> Column:
    """Return an array column with the Shapley value of each feature, in the model's input order."""
    leaves = model.leaves
    table = _ContributionTable.build(leaves)
    return apply_kernel(
        df, model, lambda inputs: table.look_up(leaves.bins(inputs)), ArrayType(DOUBLE)
    )


@dataclass(frozen=True, eq=False)
class _ContributionTable:
    """Per-tree Shapley value lookup table, indexed by the sum of ``steps[feature][bin, tree]`` over all features."""

    steps: list[np.ndarray]
    entries: np.ndarray

    @classmethod
    def build(cls, leaves: Leaves) -> "_ContributionTable":
        n_trees, n_slots, n_inputs = leaves.shares.shape
        by_pattern = _leaf_contributions(leaves)
        slots = np.arange(n_slots, dtype=np.uint8)
        offsets = [np.zeros(masks.shape, np.int32) for masks in leaves.reachable]
        entries, n_entries = [], 0
        for tree in range(n_trees):
            # One row per combination of ranges so far, with a bitmask per leaf of the features that match its path.
            patterns = np.zeros((1, n_slots), np.uint8)
            for feature_idx, masks in enumerate(leaves.reachable):
                range_masks, bin_to_range = np.unique(
                    masks[:, tree], return_inverse=True
                )
                if (
                    n_entries + len(patterns) * len(range_masks)
                ) * n_inputs * 8 > MAX_TABLE_BYTES:
                    raise ValueError(
                        "the model is too large to explain; use fewer or shallower trees"
                    )
                offsets[feature_idx][:, tree] = bin_to_range * len(patterns)
                matches_path = (range_masks[:, None, None] >> slots & 1).astype(
                    np.uint8
                )
                patterns = (matches_path << feature_idx | patterns).reshape(-1, n_slots)
            offsets[0][:, tree] += n_entries
            entries.append(by_pattern[tree][slots[:, None], patterns.T].sum(axis=0))
            n_entries += len(patterns)
        return cls(offsets, np.concatenate(entries))

    def look_up(self, bins: list[np.ndarray]) -> np.ndarray:
        indices = sum(
            offsets[feature_bins] for offsets, feature_bins in zip(self.steps, bins)
        )
        return self.entries.take(indices.T, axis=0).sum(axis=0)


def _leaf_contributions(leaves: Leaves) -> np.ndarray:
    """Compute each leaf's Shapley contributions, with shape (tree, slot, pattern, feature).

    A pattern is the set of features on which a row matches the leaf's path. Patterns and coalitions are both bitmasks.
    """
    n_trees, n_slots, n_inputs = leaves.shares.shape
    if n_inputs > MAX_EXPLAINED_INPUTS:
        raise ValueError(
            f"only models with at most {MAX_EXPLAINED_INPUTS} inputs can be explained"
        )
    coalitions = np.arange(2**n_inputs)
    is_member = (coalitions[:, None] >> np.arange(n_inputs) & 1).astype(bool)

    # A coalition's value is added for its members and subtracted for the other features, weighted by the fraction of
    # feature permutations in which it is part of that feature's marginal contribution.
    shapley_weights = np.array(
        [1 / (n_inputs * math.comb(n_inputs - 1, size)) for size in range(n_inputs)]
    )
    signed_weights = (
        np.where(is_member, 1, -1)
        * shapley_weights[is_member.sum(axis=1, keepdims=True) - is_member]
    )
    is_subset = coalitions[:, None] & ~coalitions == 0
    coalition_values = leaves.values[..., None] * np.where(
        is_member, 1.0, leaves.shares[:, :, None, :]
    ).prod(axis=3)
    by_pattern = coalition_values @ (
        is_subset[:, :, None] * signed_weights[:, None, :]
    ).reshape(len(coalitions), -1)
    # Terms cancel for features that are not on the path, so set their contributions to exactly zero.
    return np.where(
        leaves.tested[:, :, None, :],
        by_pattern.reshape(n_trees, n_slots, len(coalitions), n_inputs),
        0.0,
    )
