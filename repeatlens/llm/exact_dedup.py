"""Exact deduplication using an extendible hash index (Fagin et al. 1979) on shared storage, without UDFs.

Each text is keyed by a 64-bit hash. A directory maps key prefixes to buckets. An overflowing bucket splits on its next
bit, doubling the directory if its local depth equals the global depth. One task processes each bucket's key range: it
compares texts with the same key byte for byte, chains hash collisions, and writes the bucket's file.

Texts with a unique key need no comparison, so they are never shuffled to a bucket's task. Duplicates are salted and
pre-aggregated before that shuffle, so no single task receives all rows of a large group.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    lower,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from repeatlens.functions.sql import aliased_columns
from repeatlens.llm.support.documents import (
    split_join_candidates,
    apply_dedup_decisions,
    text_digest,
    text_or_empty,
)
from repeatlens.llm.support.joins import SALT_COLUMN, salted_join, shuffle_partitions
from repeatlens.operators.bounded import collect_bounded
from repeatlens.sources import files
from repeatlens.sources.scratch import materialize, new_scratch_path

MAX_DEPTH = 20
_SPARE_DEPTH = 3
_ENTRY_BYTES = 64
_BUCKET_SCHEMA = (
    "key long, link int, digest binary, keep_id long, group_size long, bucket int"
)


@dataclass(frozen=True)
class IndexSettings:
    """Tuning options for the hash index. Neither affects which texts are considered duplicates.

    A bucket overflows when its task would process more than ``bucket_bytes`` of entries and texts, or more than an
    even share across the session's shuffle partitions. Fewer ``key_bits`` produce longer collision chains.
    """

    bucket_bytes: int = 64 << 20
    key_bits: int = 64

    def __post_init__(self) -> None:
        if self.bucket_bytes < 1 or not 1 <= self.key_bits <= 64:
            raise ValueError("buckets need a positive size, and keys 1 to 64 bits")


def exact_duplicates(
    documents: DataFrame,
    index_path: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts of any length are compared byte for byte, with null treated as empty. Exactly one row per duplicate group is
    marked as kept: the one with the largest id (nulls last), even if several rows share that id.
    Other columns are ignored, and empty input returns no rows. The index is written to ``index_path``, which must be
    a new location, or to scratch space by default.
    """
    row_number = F.row_number().over(
        Window.partitionBy("digest", "doc_id").orderBy("link")
    )
    return _dedup_decisions(documents, index_path, settings).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("kept") & (row_number == 1)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` marks as kept, with all their columns."""
    return apply_dedup_decisions(documents, _dedup_decisions(documents, None, settings))


def grow_directory(
    loads: Mapping[int, int], max_depth: int, capacity: int
) -> list[int]:
    """Split overflowing buckets and return each directory slot's bucket, given the load per ``max_depth``-bit prefix.

    Buckets at ``max_depth`` are never split, even if they exceed ``capacity``.
    """
    cumulative_loads = [
        0,
        *accumulate(loads.get(prefix, 0) for prefix in range(1 << max_depth)),
    ]
    slots, global_depth, n_buckets = [0], 0, 1
    stack = [(0, 0, 0)]
    while stack:
        bucket, prefix, local_depth = stack.pop()
        free_bits = max_depth - local_depth
        if (
            not free_bits
            or cumulative_loads[(prefix + 1) << free_bits]
            - cumulative_loads[prefix << free_bits]
            <= capacity
        ):
            continue
        if local_depth == global_depth:
            slots, global_depth = [
                slot_bucket for slot_bucket in slots for _ in range(2)
            ], global_depth + 1
        upper_prefix = 2 * prefix + 1
        span = 1 << (global_depth - local_depth - 1)
        slots[upper_prefix * span : (upper_prefix + 1) * span] = [n_buckets] * span
        stack += [
            (bucket, upper_prefix - 1, local_depth + 1),
            (n_buckets, upper_prefix, local_depth + 1),
        ]
        n_buckets += 1
    return slots


class HashIndex:
    """A hash index stored as two tables: ``directory``, with one row per slot, and ``buckets``, partitioned by bucket.

    A bucket has one entry per distinct text. Entries with the same key form a collision chain, numbered by ``link``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._buckets = files.join_path(path, "buckets")
        self.directory = spark.read.schema("slot int, bucket int").parquet(
            files.join_path(path, "directory")
        )
        last_slot, last_bucket = self.directory.agg(
            F.max("slot"), F.max("bucket")
        ).first()
        self.depth = last_slot.bit_length()
        self.n_buckets = last_bucket + 1

    @classmethod
    def create(cls, spark: SparkSession, path: str, slots: list[int]) -> "HashIndex":
        """Create a new index by writing its directory table."""
        buckets = from_json(lit(json.dumps(slots)), "array<int>")
        directory = spark.range(1, numPartitions=1).select(
            posexplode(buckets).alias("slot", "bucket")
        )
        directory.write.parquet(files.join_path(path, "directory"))
        return cls(spark, path)

    def route(self, df: DataFrame) -> DataFrame:
        """Add each ``key``'s ``bucket`` via a broadcast join with the directory (at most ``2 ** MAX_DEPTH`` slots)."""
        return (
            df.withColumn("slot", _key_prefix(self.depth))
            .join(broadcast(self.directory), "slot")
            .drop("slot")
        )

    def fill(self, partial_entries: DataFrame) -> None:
        """Repartition by bucket, merge entries with identical text, chain hash collisions and write each bucket."""
        partitioned = self.route(partial_entries).repartitionById(
            self.n_buckets, "bucket"
        )
        merged = partitioned.groupBy("bucket", "key", "digest", "text").agg(
            *aliased_columns(keep_id="max(keep_id)", group_size="sum(group_size)")
        )
        chain_position = (
            F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest"))
            - 1
        )
        chained = merged.select(
            "key",
            chain_position.alias("link"),
            "digest",
            "keep_id",
            "group_size",
            "bucket",
        )
        chained.write.partitionBy("bucket").parquet(self._buckets)

    def entries(self) -> DataFrame:
        """Return all index entries. Filters on ``bucket`` benefit from partition pruning."""
        return self._spark.read.schema(_BUCKET_SCHEMA).parquet(self._buckets)


def _dedup_decisions(
    documents: DataFrame, index_path: str | None, settings: IndexSettings
) -> DataFrame:
    spark = documents.sparkSession
    key = shiftleft(xxhash64(text_or_empty()), 64 - settings.key_bits)
    texts = documents.select(
        col("doc_id").cast("long"), key.alias("key"), text_or_empty().alias("text")
    )
    doc_hashes = materialize(
        texts.select(
            "doc_id",
            "key",
            text_digest().alias("digest"),
            *aliased_columns(size="octet_length(text)"),
        )
    )
    agg_exprs = aliased_columns(
        holders="count(*)",
        keep_id="max(doc_id)",
        digest="max(digest)",
        size="max(size)",
    )
    key_stats = materialize(doc_hashes.groupBy("key").agg(*agg_exprs))
    index = HashIndex.create(
        spark,
        index_path or new_scratch_path(spark),
        _build_directory(key_stats, settings.bucket_bytes),
    )

    unique_entries = key_stats.filter("holders = 1").select(
        "key", "digest", "keep_id", col("holders").alias("group_size")
    )
    duplicate_keys = key_stats.filter("holders > 1").select("key", "holders")
    candidates, _ = split_join_candidates(texts, duplicate_keys, "key")
    matched = salted_join(
        candidates, duplicate_keys, ["key"], "holders", "doc_id", wide_rows=True
    )
    pre_aggregated = matched.groupBy("key", SALT_COLUMN, "text").agg(
        *aliased_columns(keep_id="max(doc_id)", group_size="count(*)")
    )
    index.fill(
        unique_entries.unionByName(
            pre_aggregated.drop(SALT_COLUMN).withColumn("digest", text_digest()),
            allowMissingColumns=True,
        )
    )
    # Equality was already decided by comparing bytes; the digest only locates a row's entry in the collision chain.
    joined = salted_join(
        index.route(doc_hashes),
        index.entries(),
        ["bucket", "key", "digest"],
        "group_size",
        "doc_id",
    )
    return joined.withColumn("kept", expr("doc_id <=> keep_id"))


def _build_directory(key_stats: DataFrame, bucket_bytes: int) -> list[int]:
    load_expr = F.sum(expr(f"{_ENTRY_BYTES}L + if(holders > 1, size, 0)"))
    total_bytes = key_stats.agg(load_expr).first()[0] or 0
    capacity = min(
        bucket_bytes, max(_ENTRY_BYTES, total_bytes // shuffle_partitions(key_stats))
    )
    depth = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + _SPARE_DEPTH)
    loads = collect_bounded(
        key_stats.groupBy(_key_prefix(depth)).agg(load_expr), 1 << depth, "key prefixes"
    )
    return grow_directory(dict(map(tuple, loads)), depth, capacity)


def _key_prefix(bits: int) -> Column:
    return shiftrightunsigned("key", 64 - bits).cast("int") if bits else lit(0)
