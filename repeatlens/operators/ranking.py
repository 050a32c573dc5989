"""Global ranks and running totals that avoid a single-partition window.

Rows are range-partitioned, sorted and materialized. Each partition computes its local result and adds the total of
the preceding partitions. The offsets table has one row per partition, plus one per group, and is broadcast.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from repeatlens.operators.bounded import collect_bounded, create_local_dataframe
from repeatlens.schemas import LONG, build_schema
from repeatlens.sources.scratch import materialize

MAX_SLICES = 1_000_000
MAX_SINGLE_TASK_ROWS = 100_000


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based rank as ``rank_col`` and the row count as ``<rank_col>_total``.

    ``order_by`` must not produce ties. With ``within``, rows are ranked per group. This is intended for a few groups
    of any size, such as classes, and the group keys must not be null.
    """
    with_offsets_df = _with_partition_offsets(
        _materialize_sorted_partitions(df, order_by, within), within, {rank_col: lit(1)}
    )
    rank = expr(f"_before_{rank_col} + _row - _first_row + 1")
    return with_offsets_df.select(
        *df.columns, rank.alias(rank_col), f"{rank_col}_total"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    counts: Mapping[str, Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """For each integer column in ``counts``, add its inclusive running total and its overall sum, ``<name>_total``.

    See :func:`with_rank` for ``order_by`` and ``within``.
    """
    with_offsets_df = _with_partition_offsets(
        _materialize_sorted_partitions(df, order_by, within), within, counts
    )
    window = (
        Window.partitionBy("_slice", *within)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (col(f"_before_{name}") + F.sum(column).over(window)).alias(name)
        for name, column in counts.items()
    ]
    return with_offsets_df.select(
        *df.columns, *running_totals, *(f"{name}_total" for name in counts)
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], top_n: int, rank_col: str
) -> DataFrame:
    """Return the first ``top_n`` rows with a 1-based rank. For a small ``top_n``, each task keeps only its local top N."""
    if top_n < 0:
        raise ValueError(f"a list cannot have {top_n} rows")
    if top_n > MAX_SINGLE_TASK_ROWS:
        return (
            with_rank(df, order_by, rank_col)
            .filter(col(rank_col) <= top_n)
            .drop(f"{rank_col}_total")
        )
    top_df = df.orderBy(*order_by).limit(top_n)
    # The unpartitioned window is safe because it runs after the limit.
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure both downstream reads see the same partitions.
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _with_partition_offsets(
    sorted_df: DataFrame, within: Sequence[str], counts: Mapping[str, Column | str]
) -> DataFrame:
    keys = [*within, "_slice"]
    subtotals_df = sorted_df.groupBy(*keys).agg(
        F.min("_row").alias("_first_row"),
        *(F.sum(column).alias(name) for name, column in counts.items()),
    )
    totals = defaultdict(lambda: [0] * len(counts))
    partition_offsets = []
    for row in sorted(
        collect_bounded(subtotals_df, MAX_SLICES, "slices and groups"),
        key=lambda row: row["_slice"],
    ):
        group = row[: len(within)]
        partition_offsets.append(
            (group, row["_slice"], row["_first_row"], totals[group])
        )
        totals[group] = [
            offset + row[name] for offset, name in zip(totals[group], counts)
        ]
    offset_cols = [
        "_first_row",
        *(f"_before_{name}" for name in counts),
        *(f"{name}_total" for name in counts),
    ]
    offsets_df = create_local_dataframe(
        sorted_df.sparkSession,
        [
            (*group, partition_id, first_row, *offsets, *totals[group])
            for group, partition_id, first_row, offsets in partition_offsets
        ],
        build_schema(
            *(sorted_df.schema[key] for key in keys), **dict.fromkeys(offset_cols, LONG)
        ),
    )
    return sorted_df.join(broadcast(offsets_df), keys)
