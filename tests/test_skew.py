"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from repeatlens.operators.duplicates import distinct_rows
from repeatlens.operators.skew import (
    ROWS_PER_SALT_BUCKET_SETTING,
    find_hot_keys,
    filter_by_keys,
    salted_left_join,
)
from repeatlens.plans.cleaning.queries import master_orders
from repeatlens.plans.loading import load_master
from repeatlens.sources.workspace import Workspace
from repeatlens.streaming.base import read_table_stream
from tests import shops
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_result


@pytest.fixture(autouse=True)
def small_pieces(configure, as_on_a_cluster):
    configure(ROWS_PER_SALT_BUCKET_SETTING, "20")


def make_skewed_df(spark, num_rows, hot_key, value_col):
    """Build a DataFrame where every third row has ``hot_key`` and the rest are keyed by row ID."""
    return spark.range(0, num_rows, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id)) AS key", f"id AS {value_col}"
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_only_hot_keys(spark):
    assert find_hot_keys(make_skewed_df(spark, 300, "'hot'", "a"), "key") == {"hot": 5}
    assert find_hot_keys(make_skewed_df(spark, 300, "NULL", "a"), "key") == {None: 5}
    assert find_hot_keys(make_skewed_df(spark, 30, "'hot'", "a"), "key") == {}


def test_many_hot_keys_all_get_salt_buckets(spark, configure):
    configure("spark.sql.shuffle.partitions", "200")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot_keys_df = spark.range(0, 700 * 40, 1, 2).selectExpr("string(id % 700) AS key")
    assert find_hot_keys(hot_keys_df, "key") == {str(key): 2 for key in range(700)}


def test_hot_key_threshold_depends_on_shuffle_partitions(spark, configure):
    one_percent_null_df = spark.range(10_000).selectExpr(
        "if(id % 100 = 0, NULL, string(id)) AS key"
    )
    assert find_hot_keys(one_percent_null_df, "key") == {}
    configure("spark.sql.shuffle.partitions", "32")
    assert find_hot_keys(one_percent_null_df, "key") == {None: 5}


@pytest.mark.parametrize(
    ("left_key", "right_key"),
    [("'1'", "'2'"), ("'1'", "'1'"), ("NULL", "NULL"), ("'unmatched'", "'unused'")],
)
def test_salted_join_matches_unsalted_join(spark, left_key, right_key):
    left = make_skewed_df(spark, 300, left_key, "a")
    right = make_skewed_df(spark, 200, right_key, "b")
    salted = salted_left_join(left, right, "key", right_hot=find_hot_keys(right, "key"))
    assert_same_rows(salted, left.join(right, "key", "left"))


def test_empty_right_salt_buckets_add_no_unmatched_rows(spark):
    left = make_skewed_df(spark, 30, "'1'", "a")
    right = make_skewed_df(spark, 20, "'2'", "b").coalesce(1)
    assert_same_rows(
        salted_left_join(left, right, "key", {}, {"2": 7}),
        left.join(right, "key", "left"),
    )


@pytest.mark.parametrize(
    ("left_key", "right_key"),
    [("'1'", "string(id)"), ("NULL", "string(id)"), ("string(id)", "'1'")],
)
def test_salted_join_reduces_partition_skew(spark, configure, left_key, right_key):
    configure("spark.sql.shuffle.partitions", "32")
    left = make_skewed_df(spark, 6_000, left_key, "a")
    right = make_skewed_df(spark, 6_000, right_key, "b")
    assert max_partition_fraction(left.join(right, "key", "left")) > 0.25
    assert (
        max_partition_fraction(
            salted_left_join(left, right, "key", right_hot=find_hot_keys(right, "key"))
        )
        < 0.12
    )


def test_filter_by_keys_does_not_duplicate_rows(spark):
    assert_same_rows(
        filter_by_keys(spark.range(5), spark.range(9).selectExpr("id % 2 AS id"), "id"),
        [(0,), (1,)],
    )


def test_stream_deduplicates_before_shuffle(spark, tmp_path):
    payments = shops.small_shop()["raw_payments"]
    shops.write_table(
        tmp_path / "new" / "1.parquet", "raw_payments", [*payments, *[(None,)] * 5_000]
    )
    deduplicated_df = distinct_rows(
        read_table_stream(spark, str(tmp_path / "new"), "raw_payments")
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.start(str(tmp_path / "out"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(set(payments)) + 1
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_master_orders_with_hot_keys_on_all_join_sides(spark, messy_shop):
    assert_matches_sql(
        load_master(spark, messy_shop),
        get_reference_result(messy_shop, "master_orders"),
    )


@pytest.mark.parametrize("order_id", ["o2", None])
def test_master_orders_with_skewed_order_id(spark, tmp_path, order_id):
    tables = shops.messy_shop()
    skewed_orders = [
        (order_id, "c0", "delivered", f"2024-05-{1 + i % 25:02d} 08:00:00")
        for i in range(275)
    ]
    data_dir = shops.write_tables(
        tmp_path / "in",
        {**tables, "raw_orders": [*tables["raw_orders"], *skewed_orders]},
    )
    assert_matches_sql(
        master_orders(spark, data_dir, str(tmp_path / "out")),
        get_reference_result(data_dir, "master_orders"),
    )

    rows_by_table = {name: tables[name] for name in ("raw_order_items", "raw_payments")}
    rows_by_table["raw_orders"] = get_reference_result(
        data_dir, "dated_orders"
    ).fetchall()
    duplicate_counts = Workspace(spark, tmp_path / "out").read_report("master_orders")[
        "repeats_dropped"
    ]
    assert duplicate_counts == {
        name: len(rows) - len(set(rows)) for name, rows in rows_by_table.items()
    }


def test_duplicate_orders_are_reported_regardless_of_status(spark, tmp_path):
    orders = [
        ("o1", "c1", status, "2024-05-01 08:00:00")
        for status in ("delivered", "canceled", "Delivered", None)
    ]
    orders += [("o2", "c1", "canceled", None)]
    data_dir = shops.write_tables(
        tmp_path / "in", {**shops.small_shop(), "raw_orders": orders * 3}
    )
    master_orders(spark, data_dir, str(tmp_path / "out"))
    assert (
        Workspace(spark, tmp_path / "out").read_report("master_orders")[
            "repeats_dropped"
        ]["raw_orders"]
        == 8
    )
