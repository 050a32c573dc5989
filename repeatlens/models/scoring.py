"""Score a DataFrame with a model. Scoring is a stateless map over Arrow batches and requires no shuffle.

Thousands of nested conditions would be too large for Spark's code generation, so the trees are evaluated in NumPy.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expm1, greatest, lit
from pyspark.sql.types import ArrayType, DataType

from repeatlens.functions.numbers import logistic
from repeatlens.functions.sql import identifier, aliased_columns
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.schemas import DOUBLE, PROBA, require_columns

DECISION_THRESHOLD = 0.5
# Small enough for the intermediate (row, tree) arrays to fit in the CPU cache.
ROWS_PER_BLOCK = 256


def model_output(df: DataFrame, model: TreeEnsemble) -> Column:
    """Return the raw prediction (the sum of leaf values) for each row of ``df``."""
    leaves = model.leaves
    return apply_kernel(
        df,
        model,
        lambda inputs: leaves.values_of(leaves.reached(inputs)).sum(axis=1),
        DOUBLE,
    )


def staged_outputs(
    df: DataFrame, model: TreeEnsemble, tree_counts: Sequence[int]
) -> Column:
    """Return an array column with the raw prediction of the first n trees, for each n in ``tree_counts``."""
    leaves = model.leaves
    last_tree_indices = np.minimum(tree_counts, model.n_trees) - 1

    def predict_stages(inputs: np.ndarray) -> np.ndarray:
        return leaves.values_of(leaves.reached(inputs)).cumsum(axis=1)[
            :, last_tree_indices
        ]

    return apply_kernel(df, model, predict_stages, ArrayType(DOUBLE))


def with_probability(
    df: DataFrame, classifier: TreeEnsemble, output_col: str = PROBA
) -> DataFrame:
    """Add the probability of class 1. With class weights, it ranks customers well but overestimates the true rate."""
    return df.withColumn(output_col, logistic(model_output(df, classifier)))


def with_predicted_label(
    df: DataFrame, score_col: str = PROBA, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``predicted_label``: 1 if the score exceeds the threshold, else 0."""
    return df.withColumn("predicted_label", (col(score_col) > threshold).cast("int"))


def spend_from_log(log_spend: Column) -> Column:
    """Convert a value model's output from ln(1 + spend) back to spend, clipped at zero."""
    return greatest(expm1(log_spend), lit(0.0))


def with_predicted_value(
    df: DataFrame, regressor: TreeEnsemble, output_col: str = "predicted_clv"
) -> DataFrame:
    """Add the predicted spend."""
    return df.withColumn(output_col, spend_from_log(model_output(df, regressor)))


def apply_kernel(
    df: DataFrame,
    model: TreeEnsemble,
    kernel: Callable[[np.ndarray], np.ndarray],
    result_type: DataType,
) -> Column:
    """Apply ``kernel`` to the model's input columns as an Arrow UDF. Raise if any of them is missing from ``df``.

    The kernel maps a feature matrix to one scalar or numeric array per row.
    """

    @arrow_udf(result_type)
    def apply_trees(*columns: pa.Array) -> pa.Array:
        result = np.concatenate([kernel(block) for block in row_blocks(columns)])
        return pa.array(result) if result.ndim == 1 else as_list_array(result)

    return apply_trees(*input_columns(df, model))


def input_columns(df: DataFrame, model: TreeEnsemble) -> list[Column]:
    """Return the input columns cast to double, in the order the model expects."""
    require_columns(df, model.inputs, "the table to score")
    return aliased_columns(
        **{name: f"double({identifier(name)})" for name in model.inputs}
    )


def row_blocks(
    columns: Sequence[pa.Array], block_size: int = ROWS_PER_BLOCK
) -> Iterator[np.ndarray]:
    """Yield matrices of at most ``block_size`` rows from Arrow double columns, converting nulls to NaN."""
    matrix = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    for start in range(0, max(len(matrix), 1), block_size):
        yield matrix[start : start + block_size]


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
