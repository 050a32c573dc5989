"""Salted left joins for skewed data.

Adaptive query execution cannot split the right side of a left join, or any join whose other side comes directly from
an aggregation, and these jobs have both. Hot keys are therefore detected up front and salted explicitly. Other keys,
and joins without hot keys, are unaffected.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from repeatlens.functions.sql import identifier, aliased_columns

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[str | float | None, int]

ROWS_PER_SALT_BUCKET_SETTING = "spark.repeatlens.skew.rowsPerPiece"
DEFAULT_ROWS_PER_SALT_BUCKET = 50_000
_SAMPLES_PER_SALT_BUCKET = 50
_TYPICAL_ROW_BYTES = 100


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Sample ``df`` to find the values of ``key`` that have too many rows for one task.

    A key is hot if its rows exceed both one salt bucket and a quarter of an average shuffle partition.
    The estimate only affects how work is distributed, never the result of a join.
    """
    return find_all_hot_keys((df, key))[0]


def find_all_hot_keys(*df_key_pairs: tuple[DataFrame, str]) -> list[HotKeys]:
    """Run :func:`find_hot_keys` for several (DataFrame, key) pairs in one job. The keys must have the same type.

    The job is skipped if every DataFrame would fit in a single salt bucket.
    """
    conf = df_key_pairs[0][0].sparkSession.conf
    rows_per_bucket = int(
        conf.get(ROWS_PER_SALT_BUCKET_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET))
    )
    max_buckets = get_max_salt_buckets(df_key_pairs[0][0])
    samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, rows_per_bucket)
    hot_keys = [{} for _ in df_key_pairs]
    if all(
        _estimate_size_bytes(df) <= rows_per_bucket * _TYPICAL_ROW_BYTES
        for df, _ in df_key_pairs
    ):
        return hot_keys

    key_dfs = (
        df.select(*aliased_columns(search=index, value=identifier(key)))
        for index, (df, key) in enumerate(df_key_pairs)
    )
    sample_df = reduce(DataFrame.union, key_dfs).sample(
        samples_per_bucket / rows_per_bucket, seed=0
    )
    grouped = sample_df.groupingSets(
        [("search", "value"), ("search",)], "search", "value"
    )
    counts_df = grouped.agg(
        *aliased_columns(n="count(*)", is_total="grouping(value) = 1")
    )
    # The window sees at most one row per bucket, and fewer than ``max_buckets`` keys per input can pass the threshold.
    candidates_df = counts_df.filter(f"n > {samples_per_bucket}").withColumn(
        "total", expr("max(n) OVER (PARTITION BY search)")
    )
    hot_keys_df = candidates_df.filter(
        f"NOT is_total AND n * {max_buckets} > total"
    ).select("search", "value", "n")
    for pair_index, value, n in hot_keys_df.collect():
        hot_keys[pair_index][value] = min(
            max_buckets, math.ceil(n / samples_per_bucket)
        )
    return hot_keys


def get_max_salt_buckets(df: DataFrame) -> int:
    """Return the maximum number of salt buckets, N. A key with more than 1/N of the rows is hot."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``left.join(right, key, "left")``, salting hot keys to spread them across tasks.

    A key that is hot on one side is salted there, and its rows on the other side are replicated to every salt
    bucket. ``left_hot`` is computed from ``left`` by default; pass it if it can be derived from a cheaper table.
    ``right_hot`` is needed only if ``right`` can have duplicate keys, and must be computed from ``right``'s rows.
    If ``left`` was already salted by :func:`with_salt`, its salt column is reused and kept.
    """
    if left_hot is None:
        left_hot = find_hot_keys(left, key)
    right_hot = {
        value: n_buckets
        for value, n_buckets in (right_hot or {}).items()
        if value is not None
    }
    join_keys, temp_cols = [key], []
    if left_hot:
        salt_col = get_salt_column_name(key)
        if salt_col not in left.columns:
            left = with_salt(left, key, left_hot)
            temp_cols.append(salt_col)
        right = _replicate_across_salts(
            right, _get_salt_bucket_count(key, left_hot), salt_col
        )
        join_keys.append(salt_col)
    if not right_hot:
        return left.join(right, join_keys, "left").drop(*temp_cols)

    n_buckets = _get_salt_bucket_count(key, right_hot)
    right = right.withColumns(
        {"_right_piece": spark_partition_id() % n_buckets, "_matched": lit(True)}
    )
    joined_df = _replicate_across_salts(left, n_buckets, "_right_piece").join(
        right, [*join_keys, "_right_piece"], "left"
    )
    # A replicated row always matches in some bucket. Drop replicas that hit an empty one so they don't appear unmatched.
    return joined_df.filter(col("_matched") | (n_buckets == 1)).drop(
        "_matched", "_right_piece", *temp_cols
    )


def with_salt(
    df: DataFrame, key: str, hot_keys: HotKeys, by: str | None = None
) -> DataFrame:
    """Add a salt column for hot keys, which several steps can reuse to share a shuffle.

    Rows of a key with the same ``by`` value get the same salt. Without ``by``, the salt comes from the partition id,
    which spreads even identical rows and, unlike a random number, is stable across task retries.
    """
    if not hot_keys:
        return df
    salt_source = F.hash(by) if by else spark_partition_id()
    return df.withColumn(
        get_salt_column_name(key),
        pmod(salt_source, _get_salt_bucket_count(key, hot_keys)),
    )


def partition_for_join(
    df: DataFrame, key: str, hot_keys: HotKeys, by: str
) -> DataFrame:
    """Repartition as a salted join on ``key`` would, so deduplicating before the join needs no extra shuffle."""
    return with_salt(df, key, hot_keys, by).repartition(
        key, *([get_salt_column_name(key)] if hot_keys else [])
    )


def get_salt_column_name(key: str) -> str:
    """Return the name of the column that :func:`with_salt` adds when there are hot keys."""
    return f"_{key}_piece"


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``. Only ``keys_df`` may have hot keys.

    If there are few enough distinct keys for Spark to broadcast, ``df`` is scanned but not shuffled.
    """
    return df.join(keys_df.select(key).distinct(), key, "left_semi")


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _replicate_across_salts(
    df: DataFrame, n_buckets: Column, salt_col: str
) -> DataFrame:
    return df.withColumn(salt_col, explode(sequence(lit(0), n_buckets - 1)))


def _get_salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    n_buckets = when(isnull(key), hot_keys.get(None, 1))
    values = [value for value in hot_keys if value is not None]
    if values:
        buckets_by_key = map_from_arrays(
            lit(values), lit([hot_keys[value] for value in values])
        )
        n_buckets = n_buckets.when(col(key).isin(values), buckets_by_key[col(key)])
    return n_buckets.otherwise(1)
