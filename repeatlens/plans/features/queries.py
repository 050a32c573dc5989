"""Customer feature queries: full builds, monthly backfills and incremental merges."""

from pyspark.sql import DataFrame, SparkSession

from repeatlens.incremental.feature_store import MERGED_COLUMNS, FeatureStore
from repeatlens.operators import cohorts, features, targeting
from repeatlens.operators.orders import MASTER_INPUTS
from repeatlens.plans import stages
from repeatlens.plans.loading import load_customer_orders, load_features, load_master
from repeatlens.sources.scratch import materialize
from repeatlens.sources.tables import read_tables
from repeatlens.sources.workspace import Workspace

INCREMENT_DAYS = 30


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table, then derive and write the features and training targets per customer."""
    workspace = Workspace(spark, output_dir)
    stages.write_master(workspace, read_tables(spark, data_dir, MASTER_INPUTS))
    return stages.write_features(workspace, workspace.read("master_orders"))


def customer_features_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features at order grain, including how much the default review grain overstates spend."""
    return features.build_order_grain_features(
        load_master(spark, data_dir, grain="order")
    )


def customer_rfm_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, spend and tenure as of every month end."""
    return features.compute_monthly_rfm(load_master(spark, data_dir))


def cohort_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-, 90- and 180-day repeat-purchase rates for each monthly acquisition cohort."""
    return cohorts.repeat_rates(load_customer_orders(spark, data_dir))


def top_one_time_spenders(
    spark: SparkSession, data_dir: str, top_n: int = targeting.TOP_N
) -> DataFrame:
    """Return the highest-spending one-time customers. Does not require a model."""
    return targeting.get_top_one_time_spenders(load_features(spark, data_dir), top_n)


def merge_feature_increment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = INCREMENT_DAYS,
) -> DataFrame:
    """Publish the features as of ``days`` days ago, then incrementally merge the later orders.

    ``merge_action`` indicates whether a customer was inserted, updated or carried forward.
    """
    master_df = materialize(load_master(spark, data_dir).select(*MERGED_COLUMNS))
    history_df, increment_df = features.split_history(master_df, days)
    store = FeatureStore(spark, Workspace(spark, output_dir).path("feature_store"))
    store.merge(history_df)
    store.publish()
    store.merge(increment_df)
    return store.publish()
