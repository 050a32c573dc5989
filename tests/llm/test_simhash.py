"""Tests for SimHash near-duplicate grouping, using an all-pairs comparison as the reference."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from repeatlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_edges,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    edge_case_texts,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_words]
        for start in range(max(1, len(words) - shingle_words + 1))
        if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        (value for _, value in fingerprints),
        find_near_duplicate_pairs((value for _, value in fingerprints), 2),
    )
    rows_by_id_desc = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_component = {
        components[value]: doc_id for doc_id, value in rows_by_id_desc
    }
    return [
        (doc_id, f"{value:016x}", min_id_by_component.get(components[value]))
        for doc_id, value in fingerprints
    ]


def make_near_duplicate_chain() -> list[tuple[int, str]]:
    """Build a chain of texts, each one word apart from the previous, whose ends are connected only transitively."""
    words, rows = generate_text(0, 900).split(), []
    for i in range(60):
        words[13 * i] = "changed"
        rows.append((500 - i, " ".join(words)))
    return rows


ROWS = [
    *make_edge_case_documents(),
    *make_near_duplicate_chain(),
    *((doc_id, generate_text(1).upper()) for doc_id in range(100, 160)),
]


@given(edge_case_texts, st.integers(1, 4))
def test_fingerprint_matches_reference(text, shingle_words):
    assert fingerprint(text.encode(), shingle_words) % 2**64 == reference_fingerprint(
        text, shingle_words
    )


@pytest.mark.parametrize("distance", range(5))
def test_edges_are_within_hamming_distance_and_preserve_connected_components(
    spark, distance
):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63), *(rng.getrandbits(63) for _ in range(5))]
    for _ in range(100):
        bits = rng.sample([0, 1, 2, 17, 31, 32, 40, 55, 62, 63], rng.randint(1, 5))
        flipped = rng.choice(fingerprints) ^ sum(1 << bit for bit in bits)
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    edges = fingerprint_edges(
        table(spark, zip(set(fingerprints)), "fingerprint long"), distance
    ).collect()
    edges, expected = [
        (edge.low, edge.high) for edge in edges
    ], find_near_duplicate_pairs(fingerprints, distance)
    assert len(edges) == len(set(edges)) and set(edges) <= set(expected)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_groups_match_reference_for_edge_case_rows_and_near_duplicate_chain(
    spark, as_on_a_cluster
):
    expected = reference_groups(ROWS)
    assert (
        len(
            {
                value
                for _, value, component in expected
                if component == expected[len(make_edge_case_documents())][2]
            }
        )
        > 3
    )
    assert_same_rows(
        near_duplicate_groups(with_conflicting_columns(table(spark, ROWS))), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    documents_df = with_conflicting_columns(table(spark, ROWS))
    deduplicated_df = drop_near_duplicates(documents_df)
    representatives = {
        (doc_id, value)
        for doc_id, value, component in reference_groups(ROWS)
        if doc_id == component
    }
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        [
            (row.doc_id, f"{reference_fingerprint(row.text):016x}")
            for row in deduplicated_df.collect()
        ],
        representatives,
    )


def test_rejects_max_distance_above_limit(spark):
    with pytest.raises(ValueError, match="max_distance"):
        fingerprint_edges(table(spark, [], "fingerprint long"), 5)
