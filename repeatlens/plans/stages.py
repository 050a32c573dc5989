"""Pipeline stages. Each writes its output to the workspace, reports metrics, and returns the written result."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from repeatlens.concurrency import map_concurrently, run_concurrently
from repeatlens.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.models.inputs import REPEAT_LABEL, REPEAT_MODEL, VALUE_MODEL
from repeatlens.models.scoring import with_probability
from repeatlens.models.training import TrainingResult, train_classifier, train_regressor
from repeatlens.operators import explanations, features, orders, profiling, targeting
from repeatlens.operators.duplicates import DuplicateCounter
from repeatlens.operators.messaging import TextWriter, with_validated_email
from repeatlens.operators.skew import filter_by_keys
from repeatlens.plans.loading import load_master
from repeatlens.schemas import CUSTOMER_KEY, RAW_TABLES
from repeatlens.sources import csv_exports
from repeatlens.sources.model_store import model_nodes, stored_model
from repeatlens.sources.scratch import materialize
from repeatlens.sources.tables import read_table
from repeatlens.sources.workspace import Workspace

_DRAFT_METRIC_EXPRS = (
    "count(*) AS n_drafted",
    "count(error) AS n_replaced_by_template",
    "min(error) AS example_error",
)


def load_exports(
    workspace: Workspace, records_df: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write CSV records to six typed tables and a quarantine table. Return the typed tables and a per-file summary.

    The tables follow the input directory layout, so the workspace can serve as ``data_dir`` for any other job.
    """
    validated_df = materialize(
        csv_exports.validate_records(records_df),
        partition_by=csv_exports.VALIDATED_PARTITION_COLUMNS,
    )
    outputs = {
        f"{name}.parquet": csv_exports.build_typed_table(validated_df, name)
        for name in RAW_TABLES
    }
    outputs |= {
        "quarantine": csv_exports.build_quarantine(validated_df),
        "file_accounts": csv_exports.file_accounts(validated_df),
    }
    *typed_tables, _, file_summary_df = map_concurrently(
        workspace.spark, lambda output: workspace.write(*output), outputs.items()
    )
    return dict(zip(RAW_TABLES, typed_tables)), file_summary_df


def write_master(
    workspace: Workspace, tables: Mapping[str, DataFrame], file_format: str = "parquet"
) -> DataFrame:
    """Clean and join the raw tables into ``master_orders``, and report how many duplicate rows were dropped."""
    duplicate_counter = DuplicateCounter()
    master_df = workspace.write(
        "master_orders",
        orders.master_orders(tables, tally=duplicate_counter),
        file_format,
    )
    workspace.report("master_orders", repeats_dropped=duplicate_counter.dropped())
    return master_df


def write_features(workspace: Workspace, master: DataFrame) -> DataFrame:
    """Aggregate the master table into ``customer_features``; report the snapshot time, class balance and null counts."""
    features_df, snapshot_time = features.build_features_from_totals(
        features.aggregate_customer_totals(master)
    )
    written_df = workspace.write("customer_features", features_df)
    workspace.report(
        "customer_features",
        snapshot_time=snapshot_time,
        class_balance=profiling.class_balance(written_df, REPEAT_LABEL),
        remaining_nulls=profiling.count_nulls({"customer_features": written_df}).drop(
            "table_name"
        ),
    )
    return written_df


def create_workspace_with_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Workspace:
    """Create a workspace with the feature table for downstream stages. The master table is not written."""
    workspace = Workspace(spark, output_dir)
    write_features(workspace, load_master(spark, data_dir))
    return workspace


def prepare_workspace_and_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> tuple[Workspace, TreeEnsemble]:
    """Run :func:`create_workspace_with_features` and load the classifier stored in ``data_dir`` concurrently."""
    workspace, model = run_concurrently(
        spark,
        lambda: create_workspace_with_features(spark, data_dir, output_dir),
        lambda: stored_model(spark, data_dir, REPEAT_MODEL),
    )
    return workspace, model


def write_repeat_model(
    workspace: Workspace, settings: BoostingSettings = DEFAULT_SETTINGS
) -> TrainingResult:
    """Train the repeat-purchase classifier on ``customer_features``, save it and report its test metrics."""
    return _save_trained_model(
        workspace,
        REPEAT_MODEL,
        train_classifier(workspace.read("customer_features"), settings),
    )


def write_value_model(
    workspace: Workspace, settings: BoostingSettings = DEFAULT_SETTINGS
) -> TrainingResult:
    """Train the customer value regressor on ``customer_features``, save it and report its test metrics."""
    return _save_trained_model(
        workspace,
        VALUE_MODEL,
        train_regressor(workspace.read("customer_features"), settings),
    )


def write_models(
    workspace: Workspace, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train both models concurrently, and also write them as a ``model_nodes`` table for downstream scoring jobs."""
    classifier_result, regressor_result = run_concurrently(
        workspace.spark,
        lambda: write_repeat_model(workspace, settings),
        lambda: write_value_model(workspace, settings),
    )
    nodes_df = model_nodes(
        workspace.spark,
        {REPEAT_MODEL: classifier_result.model, VALUE_MODEL: regressor_result.model},
    )
    return workspace.write("model_nodes.parquet", nodes_df)


def copy_stored_models(workspace: Workspace, data_dir: str) -> None:
    """Copy the classifier and regressor from ``data_dir``, if present, so that the workspace is self-contained."""
    nodes_df = read_table(workspace.spark, data_dir, "model_nodes")
    for name in (REPEAT_MODEL, VALUE_MODEL):
        if not nodes_df.filter(col("model_name") == name).isEmpty():
            workspace.save_model(name, stored_model(workspace.spark, data_dir, name))


def write_reasons(workspace: Workspace, model: TreeEnsemble) -> DataFrame:
    """Write ``churn_reasons`` for every customer in ``customer_features``, and report feature importance."""
    features_df = workspace.read("customer_features")
    importance = Observation()
    reasons_df = workspace.write(
        "churn_reasons",
        explanations.with_churn_reason(features_df, model, importance=importance),
    )
    workspace.report("churn_reasons", mean_abs_shap=importance.get)
    return reasons_df


def write_scored(workspace: Workspace, model: TreeEnsemble) -> DataFrame:
    """Score ``customer_features``, join ``churn_reasons`` and write the result as ``scored_customers``."""
    scored_df = with_probability(workspace.read("customer_features"), model)
    return workspace.write(
        "scored_customers",
        scored_df.join(workspace.read("churn_reasons"), CUSTOMER_KEY, "left"),
    )


def write_campaign(
    workspace: Workspace,
    scored_df: DataFrame,
    top_n: int = targeting.TOP_N,
    writer: TextWriter | None = None,
) -> DataFrame:
    """Draft an email for each of the top at-risk customers and write ``retention_campaign`` as CSV.

    Recipients are selected first from the materialized ``scored_df``, so the ``churn_reasons`` lookup and the
    ``writer`` calls cover only those customers. If the writer fails, the email falls back to the template.
    """
    cutoffs = targeting.compute_exact_cutoffs(scored_df)
    recipients_df, segment_summary = run_concurrently(
        workspace.spark,
        lambda: materialize(
            targeting.top_at_risk(scored_df.drop("churn_reason"), top_n, cutoffs)
        ),
        lambda: targeting.risk_thresholds(scored_df, cutoffs).first(),
    )
    explained_df = recipients_df.join(
        filter_by_keys(workspace.read("churn_reasons"), recipients_df, CUSTOMER_KEY),
        CUSTOMER_KEY,
        "left",
    )
    draft_metrics = Observation()
    drafts_df = with_validated_email(explained_df, writer).observe(
        draft_metrics, *map(expr, _DRAFT_METRIC_EXPRS)
    )
    campaign_df = workspace.write(
        "retention_campaign", drafts_df.sortWithinPartitions("segment_rank"), "csv"
    )
    workspace.report(
        "retention_campaign",
        segment=[segment_summary.asDict()],
        drafts=draft_metrics.get,
    )
    return campaign_df


def _save_trained_model(
    workspace: Workspace, name: str, training: TrainingResult
) -> TrainingResult:
    workspace.save_model(name, training.model)
    workspace.report(f"{name}_model", inputs=training.model.inputs, **training.quality)
    return training
