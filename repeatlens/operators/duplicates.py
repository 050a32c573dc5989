"""Full-row deduplication and duplicate count metrics."""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from repeatlens.functions.sql import identifier, aliased_columns

COPY_COUNT_COLUMN = "_copies"


def distinct_rows(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Pass ``row_id`` as the key if rows that share it are identical.

    In batch queries, Spark deduplicates map-side before the shuffle. In streaming it does not, so each Arrow batch is
    deduplicated first. Otherwise, every copy of a heavily duplicated row would be shuffled to one task.
    """
    if df.isStreaming:
        df = df.mapInArrow(_deduplicate_batches, df.schema)
    return df.dropDuplicates([row_id] if row_id else None)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.cast(batch.schema).to_batches()


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``COPY_COUNT_COLUMN``."""
    return df.groupBy(*map(identifier, df.columns)).agg(
        count("*").alias(COPY_COUNT_COLUMN)
    )


class DuplicateCounter:
    """Counts dropped duplicates with observed metrics, which avoids shuffling the tables a second time.

    The counts are for reporting only: a stage that is retried after an executor loss may be double-counted.
    """

    def __init__(self) -> None:
        self._steps: list[tuple[Observation, DataFrame]] = []
        self._left_out: list[tuple[str, DataFrame]] = []

    def drop_duplicates(
        self, df: DataFrame, table_predicates: Mapping[str, str]
    ) -> DataFrame:
        """Drop and count duplicates. ``table_predicates`` maps each table in ``df`` to a SQL predicate for its rows."""
        counted = count_copies(df)
        observation = Observation()
        metrics = aliased_columns(
            **{
                name: f"coalesce(sum(if({predicate}, {COPY_COUNT_COLUMN} - 1, 0)), 0)"
                for name, predicate in table_predicates.items()
            }
        )
        self._steps.append((observation, counted.agg(*metrics)))
        return counted.observe(observation, *metrics).drop(COPY_COUNT_COLUMN)

    def count_left_out(self, excluded_rows: DataFrame, table: str) -> None:
        """Count duplicates among the rows of ``table`` that the plan never reads, using a separate aggregation."""
        self._left_out.append(
            (table, count_copies(excluded_rows).agg(F.sum(col(COPY_COUNT_COLUMN) - 1)))
        )

    def dropped(self) -> dict[str, int]:
        """Return the number of duplicates dropped per table. Call only after an action has executed the plan."""
        counts = Counter()
        for observation, fallback_counts in self._steps:
            counts.update(
                _get_observed_metrics(observation) or fallback_counts.first().asDict()
            )
        for table, duplicate_count in self._left_out:
            counts[table] += duplicate_count.first()[0] or 0
        return dict(counts)


def _get_observed_metrics(observation: Observation) -> dict[str, int]:
    """Return the observed metrics, or an empty dict if Spark pruned the branch (e.g. a join to an empty table)."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}
