"""A boosted-tree model as a table of nodes, and the arrays that find its leaves for a batch of rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd

LEAF = "leaf"
# A model is sent to every task. Its size follows its settings, never the data, and is checked against these limits.
MAX_NODES = 100_000
MAX_DEPTH = 6

_PATH_DTYPE = np.dtype(
    [
        ("first_bin", int),
        ("last_bin", int),
        ("missing", bool),
        ("tested", bool),
        ("share", float),
    ]
)


@dataclass(frozen=True, eq=False)
class Leaves:
    """The leaves of a model, laid out by tree and by slot within the tree.

    The thresholds on an input cut its range into bins, with one more for missing values. ``reachable[input][bin,
    tree]`` has a bit set for each leaf that the bin does not rule out. Intersecting those bits over the inputs leaves
    one leaf per tree, with no walk from the root (after Lucchese et al., *QuickScorer*, 2015).
    """

    thresholds: list[np.ndarray]
    reachable: list[np.ndarray]
    # By tree and slot: the leaf's row in the node table (-1 in an unused slot), and its value.
    rows: np.ndarray
    values: np.ndarray
    # By tree, slot and input: whether the path tests the input, and the share of training weight that passed the tests.
    tested: np.ndarray
    shares: np.ndarray

    def bins(self, inputs: np.ndarray) -> list[np.ndarray]:
        """For each column of ``inputs``, the bin of every row. NaN stands for a missing value."""
        return [
            np.where(np.isnan(column), len(cuts) + 1, np.searchsorted(cuts, column))
            for cuts, column in zip(self.thresholds, inputs.T)
        ]

    def reached(self, inputs: np.ndarray) -> np.ndarray:
        """By row and tree, the slot of the leaf that the row ends in."""
        survivor = reduce(
            np.bitwise_and,
            (bits[bins] for bits, bins in zip(self.reachable, self.bins(inputs))),
        )
        return np.bitwise_count(survivor - 1)

    def values_of(self, slots: np.ndarray) -> np.ndarray:
        """By row and tree, the value of the leaf in the given slot."""
        n_trees, n_slots = self.values.shape
        return self.values.take(slots + np.arange(n_trees) * n_slots)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Trees whose leaf values add up to the model's output, and the columns they take, in order.

    ``nodes`` has the columns of ``schemas.TREE_NODES``. Node 0 is a tree's root, a value at most ``threshold`` goes
    left, and a null goes left exactly if ``missing_left``. ``cover`` is the training weight that reached the node.
    """

    inputs: tuple[str, ...]
    nodes: pd.DataFrame

    @classmethod
    def from_nodes(cls, inputs: tuple[str, ...], nodes: pd.DataFrame) -> "TreeEnsemble":
        """Build a model from nodes in any order, refusing one that is empty, too large or tests other columns."""
        if not 0 < len(nodes) <= MAX_NODES:
            raise ValueError(f"a model must have between 1 and {MAX_NODES} nodes")
        unlisted = set(nodes["feature"]) - {LEAF, *inputs}
        if unlisted:
            raise ValueError(
                f"the model tests columns that are not among its inputs: {', '.join(sorted(unlisted))}"
            )
        return cls(
            tuple(inputs), nodes.sort_values(["tree_no", "node_no"], ignore_index=True)
        )

    @classmethod
    def joined(
        cls, parts: Sequence["TreeEnsemble"], start_value: float = 0.0
    ) -> "TreeEnsemble":
        """One model from consecutive runs of trees. The leaves of the first tree also carry ``start_value``."""
        nodes = pd.concat([part.nodes for part in parts], ignore_index=True)
        first_leaves = (nodes["tree_no"] == nodes["tree_no"].min()) & (
            nodes["feature"] == LEAF
        )
        values = nodes["leaf_value"] + start_value * first_leaves
        return cls.from_nodes(parts[0].inputs, nodes.assign(leaf_value=values))

    @property
    def n_trees(self) -> int:
        """How many trees the model has."""
        return self.nodes["tree_no"].nunique()

    def first_trees(self, count: int) -> "TreeEnsemble":
        """The model as it stood after ``count`` trees."""
        return TreeEnsemble.from_nodes(
            self.inputs, self.nodes[self.nodes["tree_no"] < count]
        )

    def in_runs(self, length: int) -> list["TreeEnsemble"]:
        """The trees in consecutive runs of at most ``length``."""
        runs = self.nodes.groupby(self.nodes["tree_no"] // length)
        return [TreeEnsemble.from_nodes(self.inputs, nodes) for _, nodes in runs]

    def with_leaves(
        self, values: np.ndarray, covers: np.ndarray | None = None
    ) -> "TreeEnsemble":
        """The same splits with new leaf values, and optionally new covers, both laid out like :attr:`leaves`."""
        used = self.leaves.rows >= 0
        rows = self.leaves.rows[used]
        nodes = self.nodes.copy()
        nodes.loc[rows, "leaf_value"] = values[used]
        if covers is not None:
            cover, (left, right) = np.zeros(len(nodes)), _child_rows(nodes)
            cover[rows] = covers[used]
            for _ in range(MAX_DEPTH):
                cover = np.where(
                    nodes["feature"] == LEAF, cover, cover[left] + cover[right]
                )
            nodes["cover"] = cover
        return TreeEnsemble(self.inputs, nodes)

    @cached_property
    def leaves(self) -> Leaves:
        """The model in the form that tasks evaluate."""
        nodes = self.nodes
        thresholds = [
            np.unique(nodes["threshold"][nodes["feature"] == name])
            for name in self.inputs
        ]
        paths = _trace_paths(nodes, self.inputs, thresholds)

        leaf_rows = np.flatnonzero(nodes["feature"] == LEAF)
        by_tree = nodes.iloc[leaf_rows].groupby("tree_no")
        rows = np.full((by_tree.ngroups, by_tree.size().max()), -1)
        rows[by_tree.ngroup(), by_tree.cumcount()] = leaf_rows
        used, paths = rows >= 0, paths[rows]

        reachable = []
        for position, cuts in enumerate(thresholds):
            bins = np.arange(len(cuts) + 1)[:, None]
            bits = np.zeros(
                (len(cuts) + 2, len(rows)), np.min_scalar_type(2 ** rows.shape[1] - 1)
            )
            for slot, path in enumerate(paths[:, :, position].T):
                admitted = np.vstack(
                    [
                        (path["first_bin"] <= bins) & (bins <= path["last_bin"]),
                        path["missing"],
                    ]
                )
                bits |= (admitted & used[:, slot]).astype(bits.dtype) << slot
            reachable.append(bits)
        values = np.where(used, nodes["leaf_value"].to_numpy()[rows], 0.0)
        return Leaves(
            thresholds,
            reachable,
            rows,
            values,
            paths["tested"].copy(),
            paths["share"].copy(),
        )


def _child_rows(nodes: pd.DataFrame) -> list[np.ndarray]:
    """For every node, the rows of its left and of its right child; -1 where there is none."""
    address = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
    return [
        address.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_no", side]]))
        for side in ("left_no", "right_no")
    ]


def _trace_paths(
    nodes: pd.DataFrame, inputs: tuple[str, ...], thresholds: list[np.ndarray]
) -> np.ndarray:
    """By node and input, what the way from the root asks of the input. All trees descend a level at a time."""
    tests = pd.Index(inputs).get_indexer(nodes["feature"])
    cut = np.zeros(len(nodes), int)
    for position, cuts in enumerate(thresholds):
        cut[tests == position] = np.searchsorted(
            cuts, nodes["threshold"][tests == position]
        )
    left, right = _child_rows(nodes)
    if ((tests >= 0) & ((left < 0) | (right < 0))).any():
        raise ValueError("the model has a split with a missing child")
    cover = nodes["cover"].to_numpy()
    missing_left = nodes["missing_left"].to_numpy()

    paths = np.tile(
        np.array(
            [(0, len(cuts), True, False, 1.0) for cuts in thresholds], _PATH_DTYPE
        ),
        (len(nodes), 1),
    )
    level = np.flatnonzero(nodes["node_no"] == 0)
    for _ in range(MAX_DEPTH):
        parents = level[tests[level] >= 0]
        tested = tests[parents]
        lefts = left[parents]
        rights = right[parents]
        for children, takes_missing in (
            (lefts, missing_left[parents]),
            (rights, ~missing_left[parents]),
        ):
            paths[children] = paths[parents]
            paths["missing"][children, tested] &= takes_missing
            paths["tested"][children, tested] = True
            paths["share"][children, tested] *= cover[children] / (
                cover[lefts] + cover[rights]
            )
        paths["last_bin"][lefts, tested] = np.minimum(
            paths["last_bin"][parents, tested], cut[parents]
        )
        paths["first_bin"][rights, tested] = np.maximum(
            paths["first_bin"][parents, tested], cut[parents] + 1
        )
        level = np.concatenate([lefts, rights])
    if (tests[level] >= 0).any():
        raise ValueError(f"trees may be at most {MAX_DEPTH} splits deep")
    return paths
