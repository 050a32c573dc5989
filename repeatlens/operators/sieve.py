"""Bloom filtering that separates rows with no possible join match, without shuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from repeatlens.functions.sql import identifier

# The filter is broadcast as one row per 64-bit word. Exceeding its capacity only raises the false positive rate.
MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 5


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the materialized table ``keys`` and rows whose key definitely is not.

    The Bloom filter has a false positive rate of one to two percent. Null is treated as a regular key.
    """
    n_words = min(MAX_WORDS, keys.count() // _KEYS_PER_WORD + 1)
    key_hash = f"xxhash64(try_cast({identifier(key)} AS {df.schema[key].dataType.simpleString()}))"
    word_index = f"pmod({key_hash}, {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_df = broadcast(
        keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
    )
    might_contain = expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0")
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
