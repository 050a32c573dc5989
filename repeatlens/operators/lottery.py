"""Reproducible random splits of exact size, without a global sort or a full shuffle.

Rows are assigned to splits in the order of a seeded hash of their unique key (the ``ticket`` column), so only the
boundary row that starts each split is needed. Boundaries are found by counting rows per hash bucket and refining only
the buckets that contain one. This takes two scans for ten million rows, and one more per further factor of a thousand.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from repeatlens.operators.bounded import collect_bounded

MAX_STRATA = 100
MAX_BUCKET_ROWS = 10_000
_HASH_BITS = 64
_BITS_PER_SCAN = 10

# Maps a stratum's row count to the start offsets of its second and subsequent splits.
SplitBoundaryFn = Callable[[int], Iterable[int]]


class _BucketPosition(NamedTuple):
    """The position of a boundary row in a bucket of ``size`` rows that share a hash prefix."""

    stratum: Hashable
    bucket: int
    size: int
    position: int


def build_split_index(
    df: DataFrame,
    key: str,
    seed: int,
    boundary_fn: SplitBoundaryFn,
    within: str | None = None,
) -> Column:
    """Build a column with each row's zero-based split index. ``df`` must be materialized.

    If ``within`` is given, the split is stratified by that column.
    """
    key_hash = xxhash64(lit(seed), key)
    stratum = col(within) if within else lit(0)
    hashed_df = df.select(
        stratum.alias("stratum"), key_hash.alias("ticket"), col(key).alias("key")
    )
    split_index = lit(0)
    for boundary in _find_boundary_rows(hashed_df, boundary_fn):
        is_at_or_after = (key_hash > boundary.ticket) | (
            (key_hash == boundary.ticket) & (col(key) >= boundary.key)
        )
        split_index += (stratum.eqNullSafe(boundary.stratum) & is_at_or_after).cast(
            "int"
        )
    return split_index


def _find_boundary_rows(
    hashed_df: DataFrame, boundary_fn: SplitBoundaryFn
) -> list[Row]:
    shift, locations = _HASH_BITS - _BITS_PER_SCAN, []
    for stratum, sizes in _count_rows_per_bucket(hashed_df, shift).items():
        total = sum(sizes.values())
        locations += [
            _locate_bucket_position(stratum, sizes, position)
            for position in boundary_fn(total)
            if position < total
        ]
    if not locations:
        return []

    while shift > _BITS_PER_SCAN and any(
        loc.size > MAX_BUCKET_ROWS for loc in locations
    ):
        child_sizes = _count_rows_per_bucket(
            _filter_to_buckets(hashed_df, locations, shift), shift - _BITS_PER_SCAN
        )
        shift -= _BITS_PER_SCAN
        locations = [
            _locate_bucket_position(
                loc.stratum,
                _get_child_buckets(loc.bucket, child_sizes[loc.stratum]),
                loc.position,
            )
            for loc in locations
        ]

    rows_by_bucket = defaultdict(list)
    sorted_df = _filter_to_buckets(hashed_df, locations, shift).orderBy("ticket", "key")
    for row in collect_bounded(
        sorted_df,
        MAX_BUCKET_ROWS * len(locations),
        "rows around the cuts; keys must be unique",
    ):
        rows_by_bucket[row.stratum, row.ticket >> shift].append(row)
    return [rows_by_bucket[loc.stratum, loc.bucket][loc.position] for loc in locations]


def _count_rows_per_bucket(
    hashed_df: DataFrame, shift: int
) -> dict[Hashable, dict[int, int]]:
    counts = hashed_df.groupBy("stratum", shiftright("ticket", shift)).count()
    sizes = defaultdict(dict)
    for stratum, bucket, size in collect_bounded(
        counts, MAX_STRATA << _BITS_PER_SCAN, "buckets; use fewer strata"
    ):
        sizes[stratum][bucket] = size
    return sizes


def _locate_bucket_position(
    stratum: Hashable, sizes: dict[int, int], position: int
) -> _BucketPosition:
    for bucket, size in sorted(sizes.items()):
        if position < size:
            return _BucketPosition(stratum, bucket, size, position)
        position -= size
    raise ValueError("the table changed between two scans")


def _get_child_buckets(parent: int, sizes: dict[int, int]) -> dict[int, int]:
    return {
        bucket: size
        for bucket, size in sizes.items()
        if bucket >> _BITS_PER_SCAN == parent
    }


def _filter_to_buckets(
    hashed_df: DataFrame, locations: Sequence[_BucketPosition], shift: int
) -> DataFrame:
    bucket = shiftright("ticket", shift)
    predicate = lit(False)
    for loc in locations:
        predicate |= (bucket == loc.bucket) & col("stratum").eqNullSafe(loc.stratum)
    return hashed_df.filter(predicate)
