"""Bin numeric features so that rows with identical bin indices can be aggregated."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from repeatlens.functions.sql import identifier
from repeatlens.operators.quantiles import (
    HistogramBin,
    unpivot_numeric_columns,
    build_histograms,
)

MISSING_BIN = -1


def equal_frequency_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute the upper edges of approximately ``bins`` equal-frequency bins per column in a single scan."""
    histograms = build_histograms(unpivot_numeric_columns(df, columns))
    return {
        col_name: _choose_edges(histograms.get(col_name, []), bins)
        for col_name in columns
    }


def with_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in ``edges`` with its bin index, the number of edges strictly below the value.

    Edges must be in ascending order. Missing values map to ``MISSING_BIN``.
    """
    for col_name, col_edges in edges.items():
        df = _with_bin(
            df, col_name, [float(edge) for edge in col_edges if math.isfinite(edge)]
        )
    return df


def _with_bin(df: DataFrame, col_name: str, edges: Sequence[float]) -> DataFrame:
    # Bucketizer intervals are left-closed but tree splits are right-closed, so negate the values and edges.
    negated_df = df.withColumn(
        "_mirrored", expr(f"nanvl(-double({identifier(col_name)}), NULL)")
    )
    if edges:
        splits = [-math.inf, *(-edge for edge in reversed(edges)), math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol="_mirrored", outputCol="_bucket"
        ).transform(negated_df)
    else:
        bucketed_df = negated_df.withColumn("_bucket", lit(0))
    bin_index = expr(
        f"if(_mirrored IS NULL, {MISSING_BIN}, {len(edges)} - int(_bucket))"
    )
    return bucketed_df.withColumn(col_name, bin_index).drop("_mirrored", "_bucket")


def _choose_edges(histogram: Sequence[HistogramBin], bins: int) -> list[float]:
    """Select bin edges from a histogram, giving any value frequent enough to fill a bin its own bin.

    This keeps rare values apart from frequent neighbours: 1.5 items per order is more informative than 1 or 2.
    """
    total = sum(bucket.size for bucket in histogram)
    return [
        bucket.high
        for bucket, next_bucket in pairwise(histogram)
        if math.isfinite(bucket.high)
        and (
            len(histogram) <= bins
            or next_bucket.size * bins >= total
            or next_bucket.start * bins // total > bucket.start * bins // total
        )
    ]
