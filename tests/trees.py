"""Random tree model generators and a brute-force reference evaluator."""

import math
import random
from collections.abc import Mapping, Sequence
from itertools import permutations

import pandas as pd

from repeatlens.models.ensemble import LEAF, TreeEnsemble
from repeatlens.schemas import TREE_NODES


def make_random_nodes(
    thresholds: Mapping[str, Sequence[float]], trees: int, depth: int, seed: int
) -> list[tuple]:
    """Generate random node table rows. Leaf values are multiples of 2^-20, so their sums are exact in any order."""
    rng, nodes = random.Random(seed), []

    def build_subtree(tree_no: int, node_no: int, remaining_depth: int) -> float:
        if not remaining_depth or (node_no and rng.random() < 0.15):
            cover = float(rng.randint(1, 50))
            nodes.append(
                (
                    tree_no,
                    node_no,
                    LEAF,
                    0.0,
                    -1,
                    -1,
                    False,
                    rng.randint(-(2**19), 2**19) / 2**20,
                    cover,
                )
            )
            return cover
        left = 2 * node_no + 1
        right = 2 * node_no + 2
        feature = rng.choice(list(thresholds))
        cover = build_subtree(tree_no, left, remaining_depth - 1) + build_subtree(
            tree_no, right, remaining_depth - 1
        )
        threshold = float(rng.choice(thresholds[feature]))
        nodes.append(
            (
                tree_no,
                node_no,
                feature,
                threshold,
                left,
                right,
                rng.random() < 0.5,
                0.0,
                cover,
            )
        )
        return cover

    for tree_no in range(trees):
        build_subtree(tree_no, 0, depth)
    return nodes


def make_model(inputs: Sequence[str], nodes: Sequence[tuple]) -> TreeEnsemble:
    return TreeEnsemble.from_nodes(
        tuple(inputs), pd.DataFrame(nodes, columns=TREE_NODES.names)
    )


class ReferenceModel:
    """Reference evaluator that traverses each tree from its root, one row at a time."""

    def __init__(self, model: TreeEnsemble):
        self.inputs = model.inputs
        self.trees = [
            {node.node_no: node for node in tree.itertuples()}
            for _, tree in model.nodes.groupby("tree_no")
        ]

    def leaves(self, row: Mapping) -> list:
        leaf_nodes = []
        for tree in self.trees:
            node = tree[0]
            while node.feature != LEAF:
                node = tree[_next_node(node, row)]
            leaf_nodes.append(node)
        return leaf_nodes

    def output(self, row: Mapping) -> float:
        return sum(leaf.leaf_value for leaf in self.leaves(row))

    def worth(self, row: Mapping, coalition: frozenset) -> float:
        def evaluate(tree: dict, node_no: int) -> float:
            node = tree[node_no]
            if node.feature == LEAF:
                return node.leaf_value
            if node.feature in coalition:
                return evaluate(tree, _next_node(node, row))
            return (
                sum(
                    tree[child].cover * evaluate(tree, child)
                    for child in (node.left_no, node.right_no)
                )
                / node.cover
            )

        return sum(evaluate(tree, 0) for tree in self.trees)

    def shapley_values(self, row: Mapping) -> dict[str, float]:
        perms = list(permutations(self.inputs))
        coalitions = {
            frozenset(perm[:size]) for perm in perms for size in range(len(perm) + 1)
        }
        coalition_values = {
            coalition: self.worth(row, coalition) for coalition in coalitions
        }
        contributions = dict.fromkeys(self.inputs, 0.0)
        for perm in perms:
            for i, name in enumerate(perm):
                contributions[name] += (
                    coalition_values[frozenset(perm[: i + 1])]
                    - coalition_values[frozenset(perm[:i])]
                )
        return {name: total / len(perms) for name, total in contributions.items()}


def _next_node(node, row: Mapping) -> int:
    value = row[node.feature]
    goes_left = (
        node.missing_left
        if value is None or math.isnan(value)
        else value <= node.threshold
    )
    return node.left_no if goes_left else node.right_no
