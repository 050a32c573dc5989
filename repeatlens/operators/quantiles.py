"""Exact quantiles without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value in one task. Here the first scan builds a histogram with narrow
bins, and later scans subdivide only the bins containing a target position until its value is resolved. Only per-bin
aggregates are shuffled. Ratings need one scan, monetary amounts and probabilities usually need two, and any double
column needs at most six.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql.functions import expr

from repeatlens.functions.sql import (
    identifier,
    inline_rows,
    string_literal,
    aliased_columns,
)

# The name or index identifying the source column of an unpivoted value.
SeriesId = str | int

# Doubles span about 2,100 octaves (powers of two) on each side of zero, which bounds the bin count for any input.
BINS_PER_OCTAVE = 64
SUB_BINS_PER_BIN = 2048


class HistogramBin(NamedTuple):
    """A bin covering positions ``start`` to ``start + size - 1`` in ascending order, with its min and max values."""

    start: int
    size: int
    low: float
    high: float


def unpivot_numeric_columns(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(series, value)`` rows, dropping null and NaN values.

    ``series`` holds the source column name. Columns in ``keep`` are passed through.
    """
    unpivot_expr = inline_rows(
        {"series": string_literal(name), "value": f"double({identifier(name)})"}
        for name in columns
    )
    return df.select(*keep, unpivot_expr).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def compute_exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]]
) -> dict[str, list[float | None]]:
    """Compute the requested quantiles of each column, as defined by :func:`compute_series_quantiles`."""
    return compute_series_quantiles(
        unpivot_numeric_columns(df, probabilities), probabilities
    )


def compute_exact_median(df: DataFrame, column: str) -> float | None:
    """Return the interpolated median of ``column``."""
    return compute_exact_quantiles(df, {column: [0.5]})[column][0]


def compute_series_quantiles(
    values_df: DataFrame, probabilities: Mapping[SeriesId, Sequence[float]]
) -> dict[SeriesId, list[float | None]]:
    """Compute exact quantiles of unpivoted values, sharing scans across all series.

    Quantile q of n values lies at position q * (n - 1), interpolated linearly. It is None for an empty series.
    """
    if not all(
        0 <= q <= 1
        for series_probabilities in probabilities.values()
        for q in series_probabilities
    ):
        raise ValueError("quantile levels must lie between 0 and 1")
    histograms = build_histograms(values_df)
    # Use Fraction so that floating-point rounding cannot turn an integer position into a fractional one.
    positions = {
        series: [
            Fraction(str(q))
            * (sum(hist_bin.size for hist_bin in histograms[series]) - 1)
            for q in probabilities[series]
        ]
        for series in histograms
    }
    target_positions = {
        (series, round_fn(position))
        for series in positions
        for position in positions[series]
        for round_fn in (math.floor, math.ceil)
    }
    values_by_position = _find_values_at_positions(
        values_df, histograms, target_positions
    )

    def interpolate(series: SeriesId, position: Fraction) -> float:
        lower = values_by_position[series, math.floor(position)]
        upper = values_by_position[series, math.ceil(position)]
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    return {
        series: (
            [interpolate(series, pos) for pos in positions[series]]
            if series in histograms
            else [None] * len(series_probabilities)
        )
        for series, series_probabilities in probabilities.items()
    }


def build_histograms(values_df: DataFrame) -> dict[SeriesId, list[HistogramBin]]:
    """Build an ascending histogram for each non-empty series, using log-scale bins about one percent wide."""
    bin_exprs = expr("signum(value)"), expr(
        f"floor(log2(abs(value)) * {BINS_PER_OCTAVE})"
    )
    bin_counts = _collect_bin_counts(values_df.groupBy("series", *bin_exprs), "series")
    return {
        series: _build_sorted_bins(rows, start=0) for series, rows in bin_counts.items()
    }


def _find_values_at_positions(
    values_df: DataFrame,
    histograms: Mapping[SeriesId, list[HistogramBin]],
    target_positions: set[tuple[SeriesId, int]],
) -> dict[tuple[SeriesId, int], float]:
    values_by_position = {}
    while True:
        unresolved_bins = set()
        for series, position in target_positions - values_by_position.keys():
            hist_bin = histograms[series][
                bisect_right(
                    histograms[series], position, key=lambda hist_bin: hist_bin.start
                )
                - 1
            ]
            if position == hist_bin.start or hist_bin.low == hist_bin.high:
                values_by_position[series, position] = hist_bin.low
            elif position == hist_bin.start + hist_bin.size - 1:
                values_by_position[series, position] = hist_bin.high
            else:
                unresolved_bins.add((series, hist_bin))
        if not unresolved_bins:
            return values_by_position
        histograms = _refine_bins(values_df, sorted(unresolved_bins))


def _refine_bins(
    values_df: DataFrame, parent_bins: Sequence[tuple[SeriesId, HistogramBin]]
) -> dict[SeriesId, list[HistogramBin]]:
    """Split each parent bin into ``SUB_BINS_PER_BIN`` equal-width sub-bins and count the values in each."""

    def build_when_clause(
        parent_index: int, series: SeriesId, hist_bin: HistogramBin
    ) -> str:
        series_literal = string_literal(series) if isinstance(series, str) else series
        relative_offset = (
            f"(value - {hist_bin.low!r}D) / {hist_bin.high - hist_bin.low!r}D"
        )
        return (
            f"WHEN value >= {hist_bin.low!r}D AND value <= {hist_bin.high!r}D AND series = {series_literal} "
            f"THEN struct({parent_index} AS parent, floor({relative_offset} * {SUB_BINS_PER_BIN}) AS slice)"
        )

    when_clauses = " ".join(
        build_when_clause(parent_index, *parent)
        for parent_index, parent in enumerate(parent_bins)
    )
    binned_df = values_df.selectExpr(
        "value", f"CASE {when_clauses} END AS place"
    ).filter("place IS NOT NULL")
    bin_counts = _collect_bin_counts(
        binned_df.groupBy("place.parent", "place.slice"), "parent"
    )
    sub_bins = defaultdict(list)
    for parent_index, (series, hist_bin) in enumerate(parent_bins):
        sub_bins[series] += _build_sorted_bins(bin_counts[parent_index], hist_bin.start)
    return sub_bins


def _collect_bin_counts(
    grouped: GroupedData, key_col: str
) -> dict[SeriesId, list[Row]]:
    """Collect each bin's count, min and max to the driver, keyed by ``key_col``.

    This is safe because the number of bins is bounded regardless of data size.
    """
    bin_counts = defaultdict(list)
    for row in grouped.agg(
        *aliased_columns(size="count(*)", low="min(value)", high="max(value)")
    ).collect():
        bin_counts[row[key_col]].append(row)
    return bin_counts


def _build_sorted_bins(rows: Iterable[Row], start: int) -> list[HistogramBin]:
    bins = []
    for row in sorted(rows, key=lambda row: row.low):
        bins.append(HistogramBin(start, row.size, row.low, row.high))
        start += row.size
    return bins
