"""Single-writer Parquet tables that are appended to in batches.

Each batch has its own directory and becomes visible only once committed. An interrupted write therefore leaves the
table unchanged, and retrying a batch overwrites the partial output instead of duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repeatlens.functions.sql import identifier, aliased_columns
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.sources import files
from repeatlens.sources.stages import write_stage

_BATCH_PREFIX = "batch-"


class BatchTable:
    """A table whose batches are appended in batch ID order."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the sorted IDs of the committed batches. Only the latest batch can be incomplete."""
        names = files.list_names(self.spark, self.folder)
        batch_ids = sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )
        return (
            batch_ids
            if not batch_ids or self.has_batch(batch_ids[-1])
            else batch_ids[:-1]
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.is_complete(self.spark, self.path(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed, so that replays after a stream restart are idempotent."""
        if not self.has_batch(batch_id):
            write_stage(self.typed(df), self.path(batch_id))

    def typed(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""
        cast_exprs = {
            f.name: f"CAST({identifier(f.name)} AS {f.dataType.simpleString()})"
            for f in self.schema
        }
        return df.select(*aliased_columns(**cast_exprs))

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path, batch_ids))

    def path(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return files.join_path(self.folder, f"{_BATCH_PREFIX}{batch_id:08d}")
