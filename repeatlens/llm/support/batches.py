"""Utilities for processing a task's Arrow batches in slices of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 6 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that crosses this limit, so leave headroom for it to fit in one slice.
BATCH_BYTES = 5 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about one slice, unless the session already configures a size.

    Spark's default suits short rows. A batch of texts would take tens of megabytes, with several copies held off-heap.
    The setting is not restored because plans execute lazily. It does not affect results or split oversized rows.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_by_bytes[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield the rows in order as zero-copy slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        step = math.ceil(len(rows) / math.ceil(rows.nbytes / max_bytes))
        for start in range(0, len(rows), step):
            yield from slice_by_bytes(rows.slice(start, step), max_bytes)
    elif len(rows):
        yield rows


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the integer columns ``keys``, yielding each key and an iterator over its batches."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(key_values[start].tolist()), batch[start:end]

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def task_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func_factory`` once per task and applies the returned function to each slice."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield from map(func, slice_by_bytes(batch))

    return arrow_udf(apply, return_type)


def value_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return task_udf(
        lambda: lambda values: pa.array(map(func, values.to_pylist()), arrow_type),
        return_type,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, inverting :func:`to_list_array`. Null lists count as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
