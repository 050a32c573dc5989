"""Pack thousands of cells into each binary row, for tables that are scanned repeatedly from Python.

Transferring cells to Python as individual rows costs several times as much as the computation itself.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from repeatlens.functions.sql import identifier
from repeatlens.schemas import build_schema

_PACKED_SCHEMA = build_schema(amounts=BinaryType(), bins=BinaryType())


class Block(NamedTuple):
    """A batch of cells as NumPy arrays. ``bins`` has shape ``(n_features, n_cells)``."""

    label: np.ndarray
    weight: np.ndarray
    output: np.ndarray
    bins: np.ndarray


def pack(cells: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Pack each Arrow batch of cells into a single row. The ``inputs`` columns must contain bin indices."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, weight, output, *bins = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            yield _as_row(Block(label, weight, output, np.array(bins, np.int32)))

    return cells.select(
        "label", "weight", "output", *map(identifier, inputs)
    ).mapInArrow(pack_batches, _PACKED_SCHEMA)


def is_packed(cells: DataFrame) -> bool:
    """Return whether ``cells`` has the schema produced by :func:`pack`."""
    return cells.schema == _PACKED_SCHEMA


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise a partition of packed rows into blocks."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        label, weight, output = np.frombuffer(row["amounts"]).reshape(3, -1)
        yield Block(
            label,
            weight,
            output,
            np.frombuffer(row["bins"], np.int32).reshape(-1, len(label)),
        )


def map_blocks(packed_df: DataFrame, func: Callable[[Block], Block]) -> DataFrame:
    """Apply ``func`` to each block and repack the results."""
    return packed_df.mapInArrow(
        lambda batches: (_as_row(func(block)) for block in unpack(batches)),
        _PACKED_SCHEMA,
    )


def _as_row(block: Block) -> pa.RecordBatch:
    values = np.array([block.label, block.weight, block.output], np.float64)
    return pa.record_batch(
        [[values.tobytes()], [block.bins.tobytes()]], _PACKED_SCHEMA.names
    )
