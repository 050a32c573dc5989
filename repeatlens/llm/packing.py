"""Pack documents into training sequences of several allowed lengths using variable-size bin packing.

The algorithm is best fit decreasing with bin costs (Crainic et al. 2011). Chunks are processed longest first, and each
goes into the open bin, of any size, that it leaves with the least free space. If none fits, a new bin is opened in the
size with the lowest cost per token that can hold it. Finally, each bin shrinks to the cheapest size that still fits.

Only lengths are shuffled, never texts. Chunks are hash-partitioned into pools of bounded size that are packed
independently. Each pool is a representative sample of the corpus, so this wastes little more than one bin per pool.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, pmod, xxhash64

from repeatlens.functions.sql import aliased_columns
from repeatlens.llm.support.joins import shuffle_partitions
from repeatlens.sources.scratch import materialize

POOL_CHUNKS = 16_384
_COPIES_PER_ROW = 1 << 16
_PLACEMENT_SCHEMA = "bin_id long, bin_offset long, bin_capacity long, bin_tokens long"


def sequence_costs(
    sizes: Iterable[int], overhead: float = 128, attention_crossover: float = 32_768
) -> dict[int, float]:
    """Return the training cost of each sequence size, in units of one token's feed-forward compute.

    Each sequence has a fixed ``overhead``, and attention doubles the compute at a length of ``attention_crossover``.
    With the defaults, the cost per token is lowest at a length of 2,048.
    """
    return {size: overhead + size + size**2 / attention_crossover for size in sizes}


DEFAULT_COSTS = sequence_costs([512, 1024, 2048, 4096, 8192])


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_chunks: int = POOL_CHUNKS,
) -> DataFrame:
    """Pack all tokens of the documents, given as ``doc_id`` and ``n_tokens``, into bins of the sizes in ``costs``.

    Only documents longer than the largest size are split, into chunks of that size plus a remainder. The result has one
    row per chunk: ``doc_id``, ``copy``, ``token_start`` within the document, ``n_tokens``, and its assigned ``bin_id``,
    ``bin_offset``, ``bin_capacity`` and ``bin_tokens``. It is independent of input order and partitioning.

    A null or negative length is treated as 0; such a document still gets a row and a bin. Null ids are packed like any
    other. Duplicate rows are all packed, with a 0-based ``copy`` index. Ties go to the smaller id, the earlier bin and
    the smaller size. Other columns are ignored, and empty input returns no rows.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0 or pool_chunks < 1:
        raise ValueError(
            "packing needs at least one size, and sizes, costs and pools must be positive"
        )
    chunks = materialize(_split_into_chunks(lengths, max(costs)))
    n_pools = max(1, math.ceil(chunks.count() / pool_chunks))
    pooled = chunks.withColumn(
        "pool", pmod(xxhash64(*chunks.columns), lit(n_pools)).cast("int")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "copy", "token_start")
        ]
        pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
        bin_ids, *placement_columns = best_fit(pool["n_tokens"].to_pylist(), costs)
        columns = [(pool["pool"][0].as_py() << 32) + bin_ids, *placement_columns]
        for name, column in zip(
            ("bin_id", "bin_offset", "bin_capacity", "bin_tokens"), columns
        ):
            pool = pool.append_column(name, pa.array(column))
        return pool.drop_columns("pool")

    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in chunks.dtypes), _PLACEMENT_SCHEMA]
    )
    partitioned = pooled.repartitionById(
        min(n_pools, shuffle_partitions(pooled)), "pool"
    )
    return partitioned.groupBy("pool").applyInArrow(pack_pool, schema)


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Pack ``lengths`` in order, returning each item's bin id and offset, and its bin's final capacity and load."""
    sizes_by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, size))
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    bins_by_free_space: list[tuple[int, int]] = []
    loads, bin_ids, offsets = [], [], []
    for length in lengths:
        best_index = bisect_left(bins_by_free_space, (length, 0))
        if best_index < len(bins_by_free_space):
            free_space, bin_id = bins_by_free_space.pop(best_index)
        else:
            free_space = next(size for size in sizes_by_unit_cost if size >= length)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        insort(bins_by_free_space, (free_space - length, bin_id))
    capacities = [
        next(size for size in sizes_by_cost if size >= load) for load in loads
    ]
    bin_ids, offsets, capacities, loads = (
        np.array(values, np.int64) for values in (bin_ids, offsets, capacities, loads)
    )
    return bin_ids, offsets, capacities[bin_ids], loads[bin_ids]


def _split_into_chunks(lengths: DataFrame, max_length: int) -> DataFrame:
    """Split documents into chunks. Duplicate rows get distinct ``copy`` indices so that they spread across pools."""
    counts = lengths.groupBy(
        "doc_id", greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    ).count()
    copies = counts.withColumn(
        "first", expr(f"explode(sequence(0L, count - 1, {_COPIES_PER_ROW}))")
    ).withColumn(
        "copy",
        expr(f"explode(sequence(first, least(first + {_COPIES_PER_ROW}, count) - 1))"),
    )
    chunks = copies.withColumn(
        "token_start",
        expr(f"explode(sequence(0L, greatest(length - 1, 0), {max_length}))"),
    )
    return chunks.select(
        "doc_id",
        "copy",
        "token_start",
        *aliased_columns(n_tokens=f"least(length - token_start, {max_length})"),
    )
