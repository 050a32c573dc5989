"""Column expressions and deduplication helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from repeatlens.functions.sql import aliased_columns
from repeatlens.llm.support.joins import broadcast_if_small, broadcast_limit
from repeatlens.sources.scratch import materialize

MAX_BITMAP_BYTES = 64 << 20
# The number of bits in one Spark bitmap.
_BLOCK_BITS = 32_768
_BITS_PER_KEY = 32


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return the text's 32-byte SHA-256. With ``doc_id`` it identifies a row, even if ids are null or duplicated."""
    return unhex(sha2(text_or_empty(), 256))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def split_join_candidates(
    documents: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in the materialized ``lookup`` table and those that can skip the join.

    Keys too numerous to broadcast are hashed into a bitmap of at most ``MAX_BITMAP_BYTES``, which is broadcast instead.
    All rows are candidates if ``lookup`` is small enough to broadcast, or has more keys than the bitmap has bits.
    """
    n_keys = lookup.count()
    if not broadcast_limit(lookup) < n_keys <= 8 * MAX_BITMAP_BYTES:
        return documents, documents.filter(lit(False))
    n_bits = min(8 * MAX_BITMAP_BYTES, _BITS_PER_KEY * n_keys)
    position = pmod(xxhash64(col(key).cast(lookup.schema[key].dataType)), lit(n_bits))
    block = floor(position / _BLOCK_BITS)
    bit = position % _BLOCK_BITS
    bitmap_col = unique_column_name(documents, "sieve")
    blocks = lookup.groupBy(block.alias("block")).agg(
        bitmap_construct_agg(bit).alias("bits")
    )
    blocks = broadcast(blocks.select(struct("block", "bits").alias(bitmap_col)))
    with_bitmap = documents.join(blocks, block == col(bitmap_col)["block"], "left")
    byte = substring(col(bitmap_col)["bits"], floor(bit / 8).cast("int") + 1, 1)
    is_set = getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
    return with_bitmap.filter(is_set).drop(bitmap_col), with_bitmap.filter(
        ~is_set
    ).drop(bitmap_col)


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` using ``decisions``, which has ``doc_id``, ``digest`` and ``kept`` for each row.

    Kept rows are also deduplicated by id and text. No text is shuffled when few rows are dropped; otherwise, only the
    candidates from :func:`split_join_candidates` are shuffled.
    """
    decisions_by_key = decisions.groupBy("doc_id", "digest").agg(
        *aliased_columns(kept="max(kept)", copies="count(*)")
    )
    affected_keys = materialize(
        decisions_by_key.filter("NOT kept OR copies > 1").drop("copies")
    )
    candidates, non_candidates = split_join_candidates(
        documents, affected_keys, "doc_id"
    )

    def join_candidates(keys: DataFrame, how: str) -> DataFrame:
        row_key_col = unique_column_name(documents, "row_name")
        row_keys = keys.select(struct("doc_id", "digest").alias(row_key_col))
        join_condition = struct("doc_id", text_digest().alias("digest")) == col(
            row_key_col
        )
        return candidates.join(broadcast_if_small(row_keys), join_condition, how)

    unaffected = join_candidates(affected_keys, "left_anti").union(non_candidates)
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    row_number_col = unique_column_name(documents, "copy")
    dedup_window = Window.partitionBy("doc_id", text_digest()).orderBy(
        xxhash64(to_json(struct("*")))
    )
    ranked = join_candidates(duplicate_keys, "left_semi").withColumn(
        row_number_col, row_number().over(dedup_window)
    )
    return unaffected.union(
        ranked.filter(col(row_number_col) == 1).drop(row_number_col)
    )
