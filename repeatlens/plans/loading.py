"""Shared loaders for the queries. Each builds a single lazy plan where possible, so Spark can prune unused columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from repeatlens.concurrency import run_concurrently
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.models.inputs import REPEAT_INPUTS, REPEAT_MODEL, VALUE_TARGET
from repeatlens.models.scoring import with_probability
from repeatlens.operators import features, orders
from repeatlens.operators.cleaning import filter_before_cutoff
from repeatlens.operators.explanations import with_churn_reason
from repeatlens.schemas import CUSTOMER_KEY, PROBA, PURCHASED_AT, SERVED_CUSTOMER
from repeatlens.sources.model_store import stored_model
from repeatlens.sources.scratch import materialize
from repeatlens.sources.tables import read_tables


def load_master(
    spark: SparkSession, data_dir: str, grain: orders.Grain = "review"
) -> DataFrame:
    """Lazily build the master table from the raw exports in ``data_dir``."""
    return orders.master_orders(
        read_tables(spark, data_dir, orders.MASTER_INPUTS), grain
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the master table columns needed for features, for reuse in time-based splits."""
    return materialize(load_master(spark, data_dir).select(*features.MASTER_COLUMNS))


def load_master_before(spark: SparkSession, data_dir: str, cutoff: Column) -> DataFrame:
    """Lazily build the point-in-time master table as of ``cutoff``.

    Only reviews answered before the cutoff are used, including for median imputation.
    """
    tables = read_tables(spark, data_dir, orders.MASTER_INPUTS)
    pre_cutoff_tables = {
        "raw_orders": filter_before_cutoff(tables["raw_orders"], PURCHASED_AT, cutoff),
        "raw_reviews": filter_before_cutoff(
            tables["raw_reviews"], "review_answer_timestamp", cutoff
        ),
    }
    return orders.master_orders(tables | pre_cutoff_tables)


def load_temporal_split(
    spark: SparkSession, data_dir: str, days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the master table as of ``days`` days before the snapshot, and the customer orders placed since."""
    orders_df = materialize(
        load_customer_orders(spark, data_dir).select(CUSTOMER_KEY, PURCHASED_AT)
    )
    cutoff = features.get_cutoff_time(orders_df, days)
    return load_master_before(spark, data_dir, cutoff), orders_df.filter(
        col(PURCHASED_AT) >= cutoff
    )


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily build each customer's ``repeat_purchase`` label from only the orders and customers tables."""
    return features.build_repeat_labels(load_customer_orders(spark, data_dir))


def load_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily load delivered orders with their customer and purchase time."""
    return orders.build_customer_orders(
        **read_tables(spark, data_dir, ["raw_orders", "raw_customers"])
    )


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table. The underlying means are materialized, so repeated scans are cheap."""
    return features.customer_features(load_master(spark, data_dir))


def load_features_and_model(
    spark: SparkSession, data_dir: str, model_name: str = REPEAT_MODEL
) -> tuple[DataFrame, TreeEnsemble]:
    """Load the feature table and a stored model concurrently."""
    features_df, model = run_concurrently(
        spark,
        lambda: load_features(spark, data_dir),
        lambda: stored_model(spark, data_dir, model_name),
    )
    return features_df, model


def load_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given feature columns and every customer's repeat probability for repeated scans."""
    return materialize(
        with_probability(*load_features_and_model(spark, data_dir)).select(
            *columns, PROBA
        )
    )


def load_explainable_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TreeEnsemble]:
    """Run :func:`compute_explainable_scores` with the stored classifier, and return the scores and the classifier."""
    features_df, model = load_features_and_model(spark, data_dir)
    return compute_explainable_scores(features_df, model), model


def compute_explainable_scores(
    features_df: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Materialize every customer's ID, spend, model inputs and repeat probability for repeated scans.

    Churn reasons are omitted because most queries need them for only a few customers and add them after filtering.
    """
    columns = dict.fromkeys(
        (CUSTOMER_KEY, VALUE_TARGET, *REPEAT_INPUTS, *model.inputs, PROBA)
    )
    return materialize(with_probability(features_df, model).select(*columns))


def load_served_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily score every customer and select the columns served by lookups and exports, including the churn reason."""
    features_df, model = load_features_and_model(spark, data_dir)
    return with_churn_reason(with_probability(features_df, model), model).select(
        *SERVED_CUSTOMER.names
    )
