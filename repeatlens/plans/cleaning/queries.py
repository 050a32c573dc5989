"""Queries that clean the raw exports and check their joins for dropped or duplicated rows."""

from pyspark.sql import DataFrame, SparkSession

from repeatlens.concurrency import run_concurrently
from repeatlens.operators import cleaning, orders, quality
from repeatlens.plans import stages
from repeatlens.schemas import CLEAN_ORDERS
from repeatlens.sources.tables import read_table, read_tables
from repeatlens.sources.workspace import Workspace


def master_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table: delivered orders with their customer, item totals, payment total and review score."""
    return stages.write_master(
        Workspace(spark, output_dir), read_tables(spark, data_dir, orders.MASTER_INPUTS)
    )


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write parsed, deduplicated orders of every status, and quarantine those without a valid purchase timestamp."""
    raw_orders_df = read_table(spark, data_dir, "raw_orders")
    deduplicated_df = (
        cleaning.dated_orders(raw_orders_df)
        .dropDuplicates()
        .select(*CLEAN_ORDERS.names)
    )
    workspace = Workspace(spark, output_dir)
    written_df, _ = run_concurrently(
        spark,
        lambda: workspace.write("clean_orders", deduplicated_df),
        lambda: workspace.write(
            "quarantined_orders", cleaning.orders_with_invalid_date(raw_orders_df)
        ),
    )
    return written_df


def impute_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews, with missing scores flagged and imputed with the overall median."""
    reviews_df = read_table(spark, data_dir, "raw_reviews").select(
        "review_id", "order_id", "review_score"
    )
    return cleaning.impute_median(reviews_df, "review_score", flag="was_missing")


def fill_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products, with missing categories set to ``unknown``."""
    return cleaning.fill_categories(read_table(spark, data_dir, "raw_products"))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's item and payment totals and the difference between them."""
    items_df, payments_df = read_tables(
        spark, data_dir, ["raw_order_items", "raw_payments"]
    ).values()
    return orders.reconcile_payments(
        orders.aggregate_order_totals(items_df, payments_df)
    )


def validate_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, orphaned and duplicate join keys for each relationship between the raw tables."""
    return quality.validate_keys(read_tables(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and added at each step from raw orders to customers."""
    return quality.compute_cleaning_funnel(
        **read_tables(spark, data_dir, ["raw_orders", "raw_customers", "raw_reviews"])
    )
