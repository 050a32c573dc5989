"""Join helpers that handle data skew and avoid shuffling document text where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

BROADCAST_ROWS_SETTING = "spark.repeatlens.llm.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
SALT_COLUMN = "piece"
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_SALT_BUCKET_ROWS = 16


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum number of narrow rows the session allows in a broadcast."""
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small. Otherwise its join shuffles."""
    return broadcast(df) if df.count() <= broadcast_limit(df) else df


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: str,
    wide_rows: bool = False,
) -> DataFrame:
    """Inner join ``df`` to ``groups``, a materialized table with one row per key and its row count in ``count_col``.

    A group larger than a quarter of an average partition is split by a hash of ``salt_by`` into salt buckets of that
    size, numbered in ``SALT_COLUMN``. There are at most four such hot keys per partition, so they are safe to
    broadcast. For ``wide_rows``, which are expensive to shuffle, all of ``groups`` is broadcast if it is small.
    """
    total_rows = groups.agg(F.sum(count_col)).first()[0] or 0
    rows_per_bucket = max(
        _MIN_SALT_BUCKET_ROWS,
        total_rows // (_SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df)) + 1,
    )
    n_buckets = ceil(col(count_col) / rows_per_bucket)
    hot_keys = groups.filter(col(count_col) > rows_per_bucket).select(
        *keys, n_buckets.alias("_pieces")
    )
    salted = df.join(broadcast(hot_keys), list(keys), "left")
    salted = salted.withColumn(
        SALT_COLUMN, pmod(xxhash64(salt_by), coalesce("_pieces", lit(1)))
    ).drop("_pieces")
    replicated_groups = groups.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), n_buckets - 1))
    )
    return salted.join(
        broadcast_if_small(replicated_groups) if wide_rows else replicated_groups,
        [*keys, SALT_COLUMN],
    )
