"""Tables hash-bucketed by key, so that per-batch reads and rewrites scale with batch size rather than table size."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.operators.sieve import split_by_bloom_filter
from repeatlens.schemas import BOOLEAN, LONG, build_schema
from repeatlens.sources import files
from repeatlens.sources.batch_tables import BatchTable
from repeatlens.sources.scratch import ID_CODEC, materialize, scratch_scope
from repeatlens.sources.stages import write_stage

BUCKETS_SETTING = "spark.repeatlens.store.buckets"
ROWS_PER_BUCKET = 500_000
SEGMENTS_PER_BUCKET = 16
MAX_PUSHED_KEYS = 1_000
_BUCKET_COLUMN = "_bucket"

# For each bucket, the IDs of the batches whose directories contain its current rows.
Segments = list[list[int]]


class LookupTable:
    """A static table, materialized once in scratch space in key-sorted buckets of about ``ROWS_PER_BUCKET`` rows."""

    def __init__(self, df: DataFrame, key: str):
        materialized_df = materialize(df, codec=ID_CODEC)
        self._key = key
        self._n_buckets = max(1, math.ceil(materialized_df.count() / ROWS_PER_BUCKET))
        self._rows = materialize(
            _rebalance_by_bucket(materialized_df, key, self._n_buckets),
            partition_by=[_BUCKET_COLUMN],
            codec=ID_CODEC,
        )

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows matching a key in the materialized ``batch_df``, possibly with a few false positives."""
        buckets_agg = collect_set(_bucket(self._key, self._n_buckets))
        affected_buckets, approx_key_count = batch_df.agg(
            buckets_agg, approx_count_distinct(self._key)
        ).first()
        pruned_df = self._rows.filter(col(_BUCKET_COLUMN).isin(affected_buckets)).drop(
            _BUCKET_COLUMN
        )
        if approx_key_count <= 2 * MAX_PUSHED_KEYS:
            # Also push small key sets down to the scan to enable data skipping within the sorted files.
            keys = [
                row[0]
                for row in batch_df.select(self._key)
                .distinct()
                .take(MAX_PUSHED_KEYS + 1)
            ]
            if len(keys) <= MAX_PUSHED_KEYS:
                return pruned_df.filter(col(self._key).isin(keys))
        # Large key sets hit every bucket, so prefilter to keep the downstream join from shuffling the full table per batch.
        return split_by_bloom_filter(pruned_df, batch_df, self._key)[0]


class BucketedTable:
    """A single-writer bucketed table written in batches. A batch becomes visible only once committed.

    A batch adds a segment to each affected bucket. A bucket that already has ``SEGMENTS_PER_BUCKET`` segments is
    compacted into the new segment, which caps the segments read per bucket. The first batch fixes the bucket count:
    ``BUCKETS_SETTING`` if set, otherwise the session's number of shuffle partitions.

    Superseded segments are deleted one batch later, but only if this instance wrote them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        self._spark = spark
        self._schema = schema
        self._key = key
        self.batches = BatchTable(spark, folder, schema)
        self._written: set[tuple[int, int]] = set()

    def read(
        self, keys: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the batches with IDs below ``before``, pruning to the buckets that contain ``keys`` if given."""
        segments = self._segments(before)
        if keys is None or not any(segments):
            return self._read(segments, range(len(segments)))
        return self._read(
            segments, _get_affected_buckets(keys, self._key, len(segments))
        )

    def write(
        self,
        number: int,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write the latest batch, overwriting any with the same ID. ``compact`` may drop rows when a bucket is compacted.

        ``df`` is scanned more than once, so it must be materialized.
        """
        segments = self._segments(number)
        self._expire(segments, number)
        with scratch_scope(self._spark):
            df = self.batches.typed(df)
            affected_buckets = _get_affected_buckets(df, self._key, len(segments))
            buckets_to_compact = {
                bucket
                for bucket in affected_buckets
                if len(segments[bucket]) >= SEGMENTS_PER_BUCKET
            }
            if buckets_to_compact:
                needs_compaction = _bucket(self._key, len(segments)).isin(
                    buckets_to_compact
                )
                merged_df = self._read(segments, buckets_to_compact).unionByName(
                    df.filter(needs_compaction)
                )
                df = df.filter(~needs_compaction).unionByName(
                    compact(merged_df) if compact else merged_df
                )
                df = materialize(df, codec=ID_CODEC)
                affected_buckets = _get_affected_buckets(df, self._key, len(segments))
            updated_segments = [
                [] if bucket in buckets_to_compact else list(batch_ids)
                for bucket, batch_ids in enumerate(segments)
            ]
            for bucket in affected_buckets:
                updated_segments[bucket].append(number)
            files.write_json(self._spark, self._listing(number), updated_segments)
            df = _rebalance_by_bucket(df, self._key, len(segments))
            write_stage(
                df,
                self.batches.path(number),
                partition_by=_BUCKET_COLUMN,
                codec=ID_CODEC,
            )
        self._written |= {(number, bucket) for bucket in affected_buckets}

    def _segments(self, before: float) -> Segments:
        latest_batch_id = max(
            (batch_id for batch_id in self.batches.batches() if batch_id < before),
            default=None,
        )
        if latest_batch_id is not None:
            return files.read_json(self._spark, self._listing(latest_batch_id))
        conf = self._spark.conf
        return [
            []
            for _ in range(
                int(conf.get(BUCKETS_SETTING, conf.get("spark.sql.shuffle.partitions")))
            )
        ]

    def _read(self, segments: Segments, buckets: Iterable[int]) -> DataFrame:
        paths = [
            self._segment(batch_id, bucket)
            for bucket in buckets
            for batch_id in segments[bucket]
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _expire(self, segments: Segments, before: int) -> None:
        for batch_id, bucket in list(self._written):
            if batch_id < before and batch_id not in segments[bucket]:
                file_system, path = files.resolve_hadoop_path(
                    self._spark, self._segment(batch_id, bucket)
                )
                file_system.delete(path, True)
                self._written.remove((batch_id, bucket))

    def _segment(self, number: int, bucket: int) -> str:
        return files.join_path(self.batches.path(number), f"{_BUCKET_COLUMN}={bucket}")

    def _listing(self, number: int) -> str:
        return files.join_path(self.batches.folder, "segments", f"{number:08d}.json")


class KeyedTable:
    """A :class:`BucketedTable` with one row per key that supports batched inserts, updates and deletes.

    Uses merge-on-read: a batch stores only the changed rows, and readers select the latest row for each key.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        self.schema, self.key = schema, key
        self._changes = BucketedTable(
            spark, folder, build_schema(*schema, _deleted=BOOLEAN, _batch=LONG), key
        )

    def next_batch(self) -> int:
        """Return the batch ID that follows the latest committed batch."""
        return max(self._changes.batches.batches(), default=-1) + 1

    def upsert(
        self, df: DataFrame, deleted: DataFrame | None = None, number: int | None = None
    ) -> None:
        """Atomically upsert ``df`` by key and delete the keys in ``deleted``.

        This is a no-op if batch ``number`` is already committed, as when a stream replays a batch.
        """
        number = self.next_batch() if number is None else number
        changes_df = df.select(*self.schema.names, lit(False).alias("_deleted"))
        if deleted is not None:
            tombstones_df = deleted.select(self.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if not self._changes.batches.has_batch(number):
            with scratch_scope(df.sparkSession):
                changes_df = self._changes.batches.typed(
                    changes_df.withColumn("_batch", lit(number))
                )
                self._changes.write(
                    number, materialize(changes_df, codec=ID_CODEC), self._newest
                )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys`` using null-safe equality."""
        changes_df = self._changes.read(keys)
        if keys is not None:
            changes_df = semi_join_keys(changes_df, keys, self.key)
        return self._newest(changes_df).select(*self.schema.names)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_batch"))
        )
        return (
            changes_df.withColumn("_age", version_rank)
            .filter("_age = 1 AND NOT _deleted")
            .drop("_age")
        )


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Null-safe semi-join ``df`` with the materialized ``keys``, using a Bloom filter to reduce the shuffle."""
    lookup_keys_df = keys.select(col(key).alias("_wanted")).distinct()
    return split_by_bloom_filter(df, keys, key)[0].join(
        lookup_keys_df, col(key).eqNullSafe(col("_wanted")), "left_semi"
    )


def _bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def _get_affected_buckets(df: DataFrame, key: str, n_buckets: int) -> list[int]:
    return [row[0] for row in df.select(_bucket(key, n_buckets)).distinct().collect()]


def _rebalance_by_bucket(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Rebalance so that each bucket is normally written as one file, or several if it is skewed by a hot key."""
    bucketed_df = df.withColumn(_BUCKET_COLUMN, _bucket(key, n_buckets))
    return bucketed_df.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
        _BUCKET_COLUMN, key
    )
