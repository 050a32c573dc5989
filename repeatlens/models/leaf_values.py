"""Fit leaf values by gradient boosting for trees with fixed splits.

Each tree fits the residuals of all preceding trees, which would normally take one scan per tree. However, an earlier
leaf's effect on a later leaf's residual can be derived from the weight of the rows they share. A single scan that
aggregates these pairwise weights can therefore fit a whole batch of trees: exactly for squared error, and to second
order for log loss.

The functions operate on *cells*: feature rows that each represent ``weight`` customers, with their mean ``label`` and
the model's current ``output``. Cells may be packed (see ``blocks``).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from repeatlens.models.blocks import Block, is_packed, map_blocks, unpack
from repeatlens.models.ensemble import Leaves, TreeEnsemble
from repeatlens.models.scoring import (
    as_list_array,
    input_columns,
    model_output,
    row_blocks,
)
from repeatlens.schemas import DOUBLE, LONG, build_schema

# A scan returns one total per pair of leaves, so this limits the result to about 8 MB.
MAX_LEAVES_PER_SCAN = 1024
_ROWS_PER_BLOCK = 2048
_FEWEST_ROWS_TO_MERGE = 5_000
PARTIAL_TOTALS_SCHEMA = build_schema(part=LONG, totals=ArrayType(DOUBLE))


class Loss(NamedTuple):
    """Per-customer negative gradient and Hessian of a loss, as SQL expressions and as an equivalent NumPy function."""

    residual: str
    curvature: str
    of_arrays: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


SQUARED_ERROR = Loss(
    "label - output", "1D", lambda label, output: (label - output, np.ones_like(output))
)
LOG_LOSS = Loss(
    "label - 1 / (1 + exp(-output))",
    "greatest(1 / (2 + 2 * cosh(output)), 1e-9)",
    lambda label, output: (
        label - 1 / (1 + np.exp(-output)),
        np.maximum(1 / (2 + 2 * np.cosh(output)), 1e-9),
    ),
)


class LeafFit(NamedTuple):
    """Fitted value and total sample weight of each leaf, indexed by tree and slot."""

    values: np.ndarray
    weights: np.ndarray


def fit_leaf_values(
    cells: DataFrame,
    trees: TreeEnsemble,
    loss: Loss,
    learning_rate: float,
    l2_penalty: float = 0.0,
) -> LeafFit:
    """Fit leaf values tree by tree as ``learning_rate`` times the Newton step. Empty leaves are set to 0."""
    pairwise_hessians, residual, weights = _aggregate_leaf_stats(cells, trees, loss)
    values = np.zeros_like(residual)
    for tree, tree_hessians in enumerate(pairwise_hessians):
        hessian = tree_hessians[:, tree].diagonal()
        np.divide(
            learning_rate * residual[tree],
            hessian + l2_penalty,
            out=values[tree],
            where=hessian > 0,
        )
        residual -= np.tensordot(values[tree], tree_hessians, axes=1)
    return LeafFit(values, weights)


def add_output(cells: DataFrame, trees: TreeEnsemble) -> DataFrame:
    """Add the raw predictions of ``trees`` to each cell's ``output``."""
    if not is_packed(cells):
        return cells.withColumn("output", col("output") + model_output(cells, trees))
    leaves = trees.leaves

    def update_block(block: Block) -> Block:
        return block._replace(
            output=block.output
            + leaves.values_of(leaves.reached(block.bins.T)).sum(axis=1)
        )

    return map_blocks(cells, update_block)


def sum_partial_totals(partials_df: DataFrame) -> np.ndarray:
    """Sum the ``PARTIAL_TOTALS_SCHEMA`` rows from all tasks by ``part``, and concatenate the sums in ``part`` order."""
    summed = vector_to_array(Summarizer.sum(array_to_vector(col("totals"))))
    totals_by_part = (
        partials_df.groupBy("part")
        .agg(summed.alias("totals"))
        .toArrow()
        .sort_by("part")
    )
    return totals_by_part["totals"].combine_chunks().flatten().to_numpy().copy()


def _aggregate_leaf_stats(
    cells: DataFrame, trees: TreeEnsemble, loss: Loss
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairwise Hessian, residual and weight sums of each leaf, indexed by tree and slot.

    Each leaf is paired only with leaves of the same tree or later trees.
    """
    leaves = trees.leaves
    (n_trees, n_slots), n_leaves = leaves.rows.shape, leaves.rows.size
    if n_leaves > MAX_LEAVES_PER_SCAN:
        raise ValueError(f"one scan can settle at most {MAX_LEAVES_PER_SCAN} leaves")
    # Each leaf stores one pairwise Hessian sum per leaf, followed by its residual and weight sums.
    width = n_leaves + 2

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aggregate(_as_matrix(block, loss) for block in unpack(batches))

    def aggregate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aggregate(
            rows
            for batch in batches
            for rows in row_blocks(batch.columns, 2 * _FEWEST_ROWS_TO_MERGE)
        )

    def aggregate(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_trees, n_slots, width))
        for stats, row_slots in (
            chunk for rows in matrices for chunk in _assign_leaf_slots(rows, leaves)
        ):
            slots = np.ascontiguousarray(row_slots.T, np.intp)
            leaf_indices = slots + n_slots * np.arange(n_trees)[:, None]
            hessian = np.tile(stats[:, 0], n_trees)
            for tree, tree_slots in enumerate(slots):
                pairs = (tree_slots * width + leaf_indices[tree:]).ravel()
                totals[tree] += np.bincount(
                    pairs, hessian[: len(pairs)], n_slots * width
                ).reshape(n_slots, width)
                totals[tree, :, -2] += np.bincount(tree_slots, stats[:, 1], n_slots)
                totals[tree, :, -1] += np.bincount(tree_slots, stats[:, 2], n_slots)
        yield pa.record_batch(
            [np.arange(n_trees), as_list_array(totals.reshape(n_trees, -1))],
            PARTIAL_TOTALS_SCHEMA.names,
        )

    if is_packed(cells):
        partials_df = cells.mapInArrow(aggregate_blocks, PARTIAL_TOTALS_SCHEMA)
    else:
        stat_exprs = {
            "curvature": loss.curvature,
            "residual": loss.residual,
            "weight": "1D",
        }
        stat_cols = (
            F.expr(f"weight * ({expr}) AS {name}") for name, expr in stat_exprs.items()
        )
        partials_df = cells.select(*stat_cols, *input_columns(cells, trees)).mapInArrow(
            aggregate_rows, PARTIAL_TOTALS_SCHEMA
        )
    totals = sum_partial_totals(partials_df).reshape(n_trees, n_slots, width)
    return (
        totals[..., :n_leaves].reshape(n_trees, n_slots, n_trees, n_slots),
        totals[..., -2],
        totals[..., -1],
    )


def _as_matrix(block: Block, loss: Loss) -> np.ndarray:
    """Return a matrix with one row per cell: weighted Hessian, weighted residual, weight, then the binned features."""
    residual, hessian = loss.of_arrays(block.label, block.output)
    return np.array(
        [block.weight * hessian, block.weight * residual, block.weight, *block.bins]
    ).T


def _assign_leaf_slots(
    rows: np.ndarray, leaves: Leaves
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (statistics, leaf slots) chunks. For large inputs, pre-aggregate cells that reach the same leaves."""
    stats, slots = rows[:, :3], leaves.reached(rows[:, 3:])
    if len(rows) >= _FEWEST_ROWS_TO_MERGE:
        n_trees = slots.shape[1]
        group_keys = pa.Array.from_buffers(
            pa.binary(n_trees), len(rows), [None, pa.py_buffer(slots.tobytes())]
        )
        group_keys = group_keys.dictionary_encode()
        group_ids = group_keys.indices.to_numpy()
        n_groups = len(group_keys.dictionary)
        stats = np.column_stack([np.bincount(group_ids, stat) for stat in stats.T])
        slots = np.frombuffer(
            group_keys.dictionary.buffers()[1], np.uint8, n_groups * n_trees
        ).reshape(-1, n_trees)
    for start in range(0, len(slots), _ROWS_PER_BLOCK):
        yield stats[start : start + _ROWS_PER_BLOCK], slots[
            start : start + _ROWS_PER_BLOCK
        ]
