"""Data profiling queries for the raw exports and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from repeatlens.models.inputs import REPEAT_LABEL
from repeatlens.operators import features, orders, profiling
from repeatlens.operators.cleaning import dated_orders
from repeatlens.plans.loading import load_features, load_labels
from repeatlens.schemas import CUSTOMER_KEY
from repeatlens.sources.tables import read_table, read_tables

TABLES_WITH_NUMERIC_COLUMNS = (
    "raw_order_items",
    "raw_payments",
    "raw_reviews",
    "raw_products",
)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column types and non-null counts of the six raw tables."""
    return profiling.build_table_overview(read_tables(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column in the raw tables."""
    return profiling.numeric_summary(
        read_tables(spark, data_dir, TABLES_WITH_NUMERIC_COLUMNS)
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles for every numeric column in the raw tables in a single scan."""
    return profiling.estimate_numeric_quartiles(
        read_tables(spark, data_dir, TABLES_WITH_NUMERIC_COLUMNS)
    )


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null count, distinct count and mode of every string column in the raw tables."""
    return profiling.categorical_summary(read_tables(spark, data_dir))


def approx_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and most frequent values of the raw string columns to detect hot keys cheaply."""
    return profiling.approx_categorical_summary(read_tables(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each raw table."""
    return profiling.count_duplicates(read_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for raw columns that contain nulls and for every column of the feature table."""
    tables = read_tables(spark, data_dir)
    feature_nulls_df = profiling.count_nulls(
        {"customer_features": features.customer_features(orders.master_orders(tables))}
    )
    return profiling.count_nulls(tables, only_affected=True).unionByName(
        feature_nulls_df
    )


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with a valid date by status, most frequent first. Duplicate rows are included."""
    counts_df = profiling.value_counts(
        dated_orders(read_table(spark, data_dir, "raw_orders")), "order_status"
    )
    return counts_df.select(
        "order_status", "n_rows", col("rank").cast("int").alias("status_rank")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rare repeat buyers are."""
    return profiling.class_balance(load_labels(spark, data_dir), REPEAT_LABEL)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric features and both targets."""
    return profiling.numeric_summary(
        {"customer_features": load_features(spark, data_dir)}
    ).drop("table_name")


def feature_preview(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows of the feature table, ordered by customer ID."""
    return profiling.preview_rows(load_features(spark, data_dir), CUSTOMER_KEY, size)
