"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within a Hamming radius of each other exactly when some variant is within half that radius of both.
Each distinct fingerprint is exploded into its half-radius Hamming ball, the variants are shuffled, and fingerprints
that share a variant are connected.

The shuffle has no hot keys, regardless of the corpus. Exact duplicates share one fingerprint, and the number of
distinct fingerprints per variant is bounded by the ball size: 65 for a radius of 2. They are connected to a single hub
rather than pairwise, which yields the same components with fewer edges.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    lower,
    lpad,
)

from repeatlens.functions.sql import aliased_columns
from repeatlens.llm.support.batches import value_udf
from repeatlens.llm.support.components import component_roots
from repeatlens.llm.support.documents import (
    apply_dedup_decisions,
    text_digest,
    text_or_empty,
)
from repeatlens.llm.support.joins import salted_join, shuffle_partitions
from repeatlens.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
# Above this distance, the half-radius Hamming ball has over 40,000 variants.
MAX_DISTANCE = 4
_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the document's connected component, and is null only if all ids in the component are null. Null or
    blank text has fingerprint zero and is matched like any other. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    hex_digits = lpad(lower(F.hex("fingerprint")), BITS // 4, "0")
    rows = _with_group_representatives(documents, shingle_words, max_distance)
    return rows.select(
        "doc_id",
        hex_digits.alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the smallest SHA-256 of the text.
    """
    rows = _with_group_representatives(documents, shingle_words, max_distance)
    return apply_dedup_decisions(
        documents,
        rows.withColumn(
            "kept", expr("doc_id <=> leader.doc_id AND digest = leader.digest")
        ),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of the full text as a signed integer: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint_edges(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build ``high``-to-``low`` edges that give the same components as all fingerprint pairs within ``max_distance``.

    An odd distance splits into two unequal radii. Each variant's hub is then chosen from the fingerprints within the
    inner radius, which are close enough to every fingerprint within the outer radius.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(outer_radius + 1)
        for bits in combinations(range(BITS), n)
    ]
    hamming_ball = from_json(
        lit(str(np.array(flip_masks, np.uint64).view(np.int64).tolist())), "array<long>"
    )
    # Repartition before the explode, since adaptive query execution cannot anticipate the growth in row count.
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        shuffle_partitions(distinct_fingerprints), "fingerprint"
    )
    variants = repartitioned.withColumn("flip", explode(hamming_ball)).select(
        *aliased_columns(variant="fingerprint ^ flip", flip="flip")
    )
    hub = F.min(
        expr(f"if(bit_count(flip) <= {inner_radius}, variant ^ flip, NULL)")
    ).over(Window.partitionBy("variant"))
    hub_edges = variants.select(
        expr("variant ^ flip AS member"), hub.alias("hub")
    ).filter("member != hub")
    edges = hub_edges.select(
        *aliased_columns(high="greatest(member, hub)", low="least(member, hub)")
    ).distinct()
    return edges.filter(f"bit_count(high ^ low) <= {max_distance}")


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, digest and fingerprint, with its group representative's id and digest in ``leader``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = value_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprint_col = fingerprint_udf(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    rows = materialize(
        documents.select("doc_id", text_digest().alias("digest"), fingerprint_col)
    )
    first_row_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, digest))"
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            *aliased_columns(copies="count(*)", first_row=first_row_expr)
        )
    )

    roots = component_roots(
        fingerprint_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = materialize(
        with_roots.groupBy("root").agg(
            *aliased_columns(members="count(*)", leader="min(first_row)")
        )
    )
    with_groups = salted_join(with_roots, groups, ["root"], "members", "fingerprint")
    representatives = materialize(with_groups.select("fingerprint", "copies", "leader"))
    return salted_join(rows, representatives, ["fingerprint"], "copies", "doc_id")
