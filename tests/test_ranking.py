"""Tests for ranks, running totals, splits and sampling across multiple partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number, xxhash64

from repeatlens.operators import lottery, splits
from repeatlens.operators.bounded import collect_bounded
from repeatlens.operators.ranking import get_top_rows, with_rank, with_running_totals
from repeatlens.plans.training import queries
from tests.comparing import assert_same_rows, get_reference_result

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def customers(spark, num_rows, num_partitions=5):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "string(id) AS customer_unique_id",
        "int(id % 30 = 0) AS label",
        "if(id % 3 = 0, 0, id % 101) AS score",
    )


def get_split_customer_ids(df, split=splits.TEST):
    return {
        row.customer_unique_id for row in splits.filter_by_split(df, split).collect()
    }


@pytest.mark.parametrize("within", [[], ["label"]])
def test_ranks_and_running_totals_match_window_functions(spark, within):
    df = customers(spark, 3_000)
    order_by = [desc("score"), "customer_unique_id"]
    window = Window.partitionBy(*within)
    expected_ranks = df.select(
        "*", row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert_same_rows(with_rank(df, order_by, within=within), expected_ranks)
    expected_totals = df.select(
        "*", F.sum("score").over(window.orderBy(*order_by)), F.sum("score").over(window)
    )
    assert_same_rows(
        with_running_totals(df, order_by, {"so_far": "score"}, within), expected_totals
    )


def test_get_top_rows_assigns_ranks_and_rejects_negative_limit(spark):
    assert_same_rows(
        get_top_rows(spark.range(100), [desc("id")], 2, "place"), [(99, 1), (98, 2)]
    )
    assert get_top_rows(spark.range(100), ["id"], 0, "place").count() == 0
    with pytest.raises(ValueError, match="-1 rows"):
        get_top_rows(spark.range(100), ["id"], -1, "place")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(10), 10, "numbers")) == 10
    with pytest.raises(ValueError, match="at most 9 numbers"):
        collect_bounded(spark.range(10), 9, "numbers")


def test_stratified_split_holds_out_20_percent_per_class_rounded_to_nearest(spark):
    counts_df = (
        splits.stratified_split(customers(spark, 390), "label")
        .groupBy("label", "split")
        .count()
    )
    assert_same_rows(
        counts_df,
        [(1, "test", 3), (1, "train", 10), (0, "test", 75), (0, "train", 302)],
    )


@pytest.mark.parametrize(("size", "test_size"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_random_split_holds_out_20_percent_rounded_up(spark, size, test_size):
    assert (
        len(get_split_customer_ids(splits.random_split(customers(spark, size))))
        == test_size
    )


def test_split_assignment_depends_on_seed_not_partitioning(spark):
    df = customers(spark, 20_000)
    test_ids = get_split_customer_ids(splits.stratified_split(df, "label"))
    assert (
        get_split_customer_ids(
            splits.stratified_split(
                df.repartition(3).sortWithinPartitions("score"), "label"
            )
        )
        == test_ids
    )
    assert len(
        get_split_customer_ids(splits.stratified_split(df, "label", seed=43)) & test_ids
    ) < 0.25 * len(test_ids)
    counts_by_id_range = Counter(int(customer_id) // 5_000 for customer_id in test_ids)
    assert all(900 <= count <= 1_100 for count in counts_by_id_range.values())


@pytest.mark.parametrize("bucket_rows", [1, lottery.MAX_BUCKET_ROWS])
def test_split_index_matches_full_sort_by_hash(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(lottery, "MAX_BUCKET_ROWS", bucket_rows)
    df = customers(spark, 9_000).withColumn(
        "label", expr("if(score = 0, NULL, score % 2)")
    )
    split_index = lottery.build_split_index(
        df,
        "customer_unique_id",
        5,
        lambda size: [0, 7, 7, size // 2, size],
        within="label",
    )
    ranked_df = df.selectExpr(
        "customer_unique_id",
        "row_number() OVER (PARTITION BY label ORDER BY xxhash64(5, customer_unique_id)) AS draw",
        "count(*) OVER (PARTITION BY label) AS size",
    )
    expected = ranked_df.selectExpr(
        "customer_unique_id", "1 + 2 * int(draw > 7) + int(draw > size DIV 2)"
    )
    assert_same_rows(df.select("customer_unique_id", split_index), expected)


def test_random_split_rejects_heavily_duplicated_key(spark):
    with pytest.raises(ValueError, match="keys must be unique"):
        splits.random_split(customers(spark, 20_000), key="label", test_share=0.5)


def test_folds_differ_by_at_most_one_row_per_class(spark):
    folds_df = splits.assign_stratified_folds(customers(spark, 390), "label", 5)
    fold_sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    assert [fold_sizes[1, fold] for fold in range(1, 6)] == [3, 3, 3, 2, 2]
    assert [fold_sizes[0, fold] for fold in range(1, 6)] == [76, 76, 75, 75, 75]


@pytest.mark.parametrize(
    ("size", "expected"), [(30, 30), (51, 50), (1_000, 50), (10_001, 101)]
)
def test_uniform_sample_has_exact_size_and_smallest_hashes(spark, size, expected):
    df = customers(spark, size)
    expected_sample = df.orderBy(
        xxhash64(lit(splits.SEED), "customer_unique_id")
    ).limit(expected)
    assert_same_rows(
        splits.uniform_sample(df, share=0.01, at_least=50), expected_sample
    )


def test_both_split_queries_cover_every_customer_once(spark, messy_shop):
    expected = get_reference_result(messy_shop, "customer_features").select(
        "customer_unique_id", "repeat_purchase"
    )
    assert_same_rows(
        queries.stratified_split(spark, messy_shop).drop("split"), expected.fetchall()
    )
    expected_ids = expected.select("customer_unique_id").fetchall()
    assert_same_rows(
        queries.random_split(spark, messy_shop).drop("split"), expected_ids
    )
