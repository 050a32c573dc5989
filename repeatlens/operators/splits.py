"""Deterministic splits, folds and samples of exact size.

Rows are assigned by a seeded hash of a unique key, so the assignment is independent of customer behaviour and, unlike
``randomSplit`` or ``sampleBy``, of row order and partitioning. The input is scanned more than once, so it should be
materialized.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from repeatlens.functions.sql import (
    Expressions,
    identifier,
    inline_rows,
    string_literal,
)
from repeatlens.operators.lottery import build_split_index
from repeatlens.schemas import CUSTOMER_KEY

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str = CUSTOMER_KEY,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_share`` of each class, rounded to nearest, and ``train`` for the rest."""
    fraction = _to_fraction(test_share)
    return _with_split_label(
        df,
        build_split_index(
            df,
            key,
            seed,
            lambda size: [math.floor(size * fraction + Fraction(1, 2))],
            label_col,
        ),
    )


def random_split(
    df: DataFrame,
    key: str = CUSTOMER_KEY,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_share`` of the rows, rounded up, and ``train`` for the rest."""
    fraction = _to_fraction(test_share)
    return _with_split_label(
        df, build_split_index(df, key, seed, lambda size: [math.ceil(size * fraction)])
    )


def assign_stratified_folds(
    df: DataFrame,
    label_col: str,
    n_folds: int,
    key: str = CUSTOMER_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``, from 1 to ``n_folds``. Within a class, fold sizes differ by at most one row."""

    def get_fold_boundaries(size: int) -> list[int]:
        fold_size, remainder = divmod(size, n_folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    return df.withColumn(
        "fold", build_split_index(df, key, seed, get_fold_boundaries, label_col) + 1
    )


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)


def uniform_sample(
    df: DataFrame,
    share: float,
    at_least: int,
    key: str = CUSTOMER_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``share`` of the rows, rounded up, without replacement, with a minimum of ``at_least`` rows if available."""
    fraction = _to_fraction(share)
    return df.filter(
        build_split_index(
            df, key, seed, lambda size: [max(at_least, math.ceil(size * fraction))]
        )
        == 0
    )


def summarize_splits(df: DataFrame, label_col: str) -> DataFrame:
    """Return each split's size and positive rate, plus the class-balancing weight for the train split."""

    def build_count_exprs(split: str) -> Expressions:
        in_split = f"split = {string_literal(split)}"
        is_positive = f"{in_split} AND {identifier(label_col)} = 1"
        return {
            "split": string_literal(split),
            "n_customers": f"count_if({in_split})",
            "n_positive": f"count_if({is_positive})",
        }

    return df.select(inline_rows(map(build_count_exprs, (TRAIN, TEST)))).selectExpr(
        "*",
        "try_divide(n_positive, n_customers) AS positive_rate",
        f"CASE WHEN split = '{TRAIN}' THEN try_divide(n_customers - n_positive, n_positive) END AS positive_weight",
    )


def _with_split_label(df: DataFrame, split_index: Column) -> DataFrame:
    return df.withColumn("split", when(split_index == 0, TEST).otherwise(TRAIN))


def _to_fraction(share: float) -> Fraction:
    """Convert ``share`` to a Fraction to keep sizes exact: in floating point, ``ceil(0.07 * 100)`` is 8."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(1_000_000_000)
