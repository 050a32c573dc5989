"""Tests for the helpers shared by the corpus operators."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from repeatlens.llm.support.batches import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    limit_arrow_batch_size,
    group_consecutive_rows,
    slice_by_bytes,
)
from repeatlens.llm.support.components import component_roots
from repeatlens.llm.support.documents import split_join_candidates
from repeatlens.llm.support.joins import (
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    salted_join,
)
from repeatlens.llm.support.words import WordCache, split_words
from tests.llm.corpora import edge_case_texts, get_physical_plan, table


def test_slice_by_bytes_respects_limit_without_splitting_large_rows():
    texts = pa.array(["a" * 10] * 20 + ["b" * 500, "c"])
    parts = list(slice_by_bytes(texts, 100))
    assert pa.concat_arrays(parts) == texts
    assert all(part.nbytes <= 100 or len(part) == 1 for part in parts)


def test_arrow_batches_respect_byte_limit_without_splitting_texts(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]})
            for batch in batches
        )

    limit_arrow_batch_size(spark)
    texts_df = spark.range(2_001, numPartitions=1).selectExpr(
        f"repeat('a', if(id = 0, {2 * SLICE_BYTES}, 10000)) AS text"
    )
    largest_size, *other_sizes = (
        row.size for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    )
    assert largest_size == 2 * SLICE_BYTES
    assert max(other_sizes) <= SLICE_BYTES
    assert sum(other_sizes) == 2_000 * 10_000


def test_session_batch_size_is_not_overridden(spark, configure):
    configure(BATCH_BYTES_SETTING, "1234567")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "1234567"


def test_groups_consecutive_rows_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [
        (key, sum(map(len, group)))
        for key, group in group_consecutive_rows(batches, ["key"])
    ] == [((1,), 2), ((2,), 3), ((3,), 1)]


@given(st.lists(edge_case_texts, max_size=5))
def test_split_words_is_lossless(texts):
    words, offsets = split_words(pa.array(["skipped", *texts])[1:])
    assert [
        "".join(words[start:end].to_pylist())
        for start, end in zip(offsets, offsets[1:])
    ] == texts


@pytest.mark.parametrize(
    ("max_bytes", "computed"), [(1_000, ["a", "bb", "c"]), (0, ["a", "bb", "c", "bb"])]
)
def test_word_cache_recomputes_only_after_eviction(max_bytes, computed):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_length(words),
        max_bytes,
    )
    assert cache(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert cache(pa.array(["c", "bb"])).to_pylist() == [1, 2]
    assert cache_misses == computed


def test_salted_join_distributes_skewed_key_without_losing_rows(spark, as_on_a_cluster):
    skewed_df = spark.range(4_000).withColumn("key", expr("if(id % 2 = 0, -1, id)"))
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", "id"
    )
    result_pdf = joined_df.select(
        "id", "count", spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(result_pdf["id"]) == list(range(4_000))
    assert (
        result_pdf["count"]
        == result_pdf["id"].map(lambda row_id: 1 if row_id % 2 else 2_000)
    ).all()
    assert result_pdf["task"].value_counts().max() < 1_000


def test_broadcasts_only_tables_within_row_limit(spark, as_on_a_cluster, configure):
    configure(BROADCAST_ROWS_SETTING, "5")
    assert "Broadcast" in get_physical_plan(
        spark.range(9).join(broadcast_if_small(spark.range(5)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(9).join(broadcast_if_small(spark.range(6)), "id")
    )


def test_join_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, as_on_a_cluster, configure
):
    configure(BROADCAST_ROWS_SETTING, "100")
    documents_df = spark.range(30_000).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "'theirs' AS sieve"
    )
    keys_df = spark.range(0, 30_000, 10).selectExpr("nullif(id, 0) AS doc_id")
    candidates_df, unmatched_df = split_join_candidates(documents_df, keys_df, "doc_id")
    candidate_ids, unmatched_ids = (
        {row.doc_id for row in df.collect()} for df in (candidates_df, unmatched_df)
    )
    assert {None, *range(10, 30_000, 10)} <= candidate_ids and len(
        candidate_ids
    ) < 4_200
    assert (
        candidate_ids.isdisjoint(unmatched_ids)
        and len(candidate_ids | unmatched_ids) == 30_000
    )
    assert candidates_df.columns == unmatched_df.columns == documents_df.columns
    assert "BroadcastHashJoin" in get_physical_plan(
        unmatched_df
    ) and "SortMergeJoin" not in get_physical_plan(unmatched_df)
    assert [
        df.count()
        for df in split_join_candidates(documents_df, keys_df.limit(100), "doc_id")
    ] == [30_000, 0]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-150, 150), 300)
    edges = [*zip(path, path[1:]), *((2_000, leaf) for leaf in range(1_000, 1_400))]
    edges += [tuple(rng.sample(range(3_000, 3_300), 2)) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots = component_roots(
        table(spark, [(max(edge), min(edge)) for edge in edges], "high long, low long")
    ).collect()
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(map(tuple, roots)) == sorted(expected)
