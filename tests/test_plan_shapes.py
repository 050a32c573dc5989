"""Tests for scans and shuffles in physical plans when no table is small enough to broadcast."""

import contextlib
import io
import re

import pytest

from repeatlens.models.scoring import with_probability
from repeatlens.operators.duplicates import DuplicateCounter
from repeatlens.operators.explanations import with_churn_reason
from repeatlens.operators.features import aggregate_customer_totals
from repeatlens.operators.orders import MASTER_INPUTS, master_orders
from repeatlens.operators.skew import ROWS_PER_SALT_BUCKET_SETTING
from repeatlens.operators.splits import stratified_split
from repeatlens.plans.cleaning.queries import reconcile_order_totals
from repeatlens.plans.loading import load_features_and_model, load_labels, load_master
from repeatlens.sources.tables import read_tables
from tests import shops
from tests.comparing import assert_matches_sql, get_reference_result

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def get_scanned_columns(df):
    return {
        name
        for line in re.findall("ReadSchema: (.*)", get_physical_plan(df))
        for name in re.findall(r"(\w+):", line)
    }


def test_deduplication_adds_no_shuffle(spark, small_shop):
    master_df = load_master(spark, small_shop)
    # Orders and customers shuffle on customer_id; then orders, reviews and the items/payments union on order_id.
    assert count_shuffles(master_df) == 5
    assert count_shuffles(aggregate_customer_totals(master_df)) == 6
    assert count_shuffles(reconcile_order_totals(spark, small_shop)) == 1


def test_salting_skewed_customer_key_adds_no_shuffle(spark, configure, tmp_path):
    configure(ROWS_PER_SALT_BUCKET_SETTING, "20")
    tables = shops.small_shop()
    skewed_orders = [
        (f"r{i % 700}", "c1", "delivered", "2018-01-02 10:00:00") for i in range(900)
    ]
    data_dir = shops.write_tables(
        tmp_path, {**tables, "raw_orders": [*tables["raw_orders"], *skewed_orders]}
    )
    master_df = load_master(spark, data_dir)
    assert "_customer_id_piece" in get_physical_plan(master_df)
    assert count_shuffles(master_df) == 5
    assert_matches_sql(master_df, get_reference_result(data_dir, "master_orders"))


def test_skewed_order_key_is_not_shuffled_to_one_partition(
    spark, configure, messy_shop
):
    configure(ROWS_PER_SALT_BUCKET_SETTING, "40")
    assert "REPARTITION_BY_COL" not in get_physical_plan(
        reconcile_order_totals(spark, messy_shop)
    )


def test_feature_scans_use_predicate_pushdown_and_column_pruning(spark, small_shop):
    totals_df = aggregate_customer_totals(load_master(spark, small_shop))
    assert "EqualTo(order_status,delivered)" in get_physical_plan(totals_df)
    assert not get_scanned_columns(totals_df) & {
        "review_comment_message",
        "review_id",
        "customer_city",
    }
    assert get_scanned_columns(load_labels(spark, small_shop)) == {
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "customer_unique_id",
    }


def test_counting_duplicates_preserves_status_filter_pushdown(spark, small_shop):
    master_df = master_orders(
        read_tables(spark, small_shop, MASTER_INPUTS), tally=DuplicateCounter()
    )
    assert "EqualTo(order_status,delivered)" in get_physical_plan(master_df)
    assert count_shuffles(master_df) == 5


def test_splitting_scoring_and_explaining_require_no_shuffle(spark, small_shop):
    features_df, model = load_features_and_model(spark, small_shop)
    assert (
        count_shuffles(
            with_churn_reason(
                with_probability(
                    stratified_split(features_df, "repeat_purchase"), model
                ),
                model,
            )
        )
        == 0
    )
