"""Ad hoc queries on a completed run. They read its saved tables and models, never the raw exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from repeatlens.models.inputs import (
    REPEAT_LABEL,
    REPEAT_MODEL,
    VALUE_MODEL,
    VALUE_TARGET,
)
from repeatlens.models.scoring import with_predicted_value
from repeatlens.operators import explanations, metrics, serving, targeting
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.operators.messaging import TextWriter
from repeatlens.operators.skew import filter_by_keys
from repeatlens.schemas import (
    CUSTOMER_KEY,
    LOOKUP_REQUESTS,
    PROBA,
    SERVED_CUSTOMER,
    build_schema,
)
from repeatlens.sources.workspace import Workspace

QUESTIONS = (
    "ranking_metrics",
    "regression_metrics",
    "risk_cutoff_sweep",
    "explain_requested_customers",
)
_REQUEST_SCHEMA = build_schema(
    LOOKUP_REQUESTS["request_id"], LOOKUP_REQUESTS[CUSTOMER_KEY]
)


def get_at_risk_customers(
    workspace: Workspace, top_n: int = targeting.TOP_N
) -> DataFrame:
    """Return the highest-spending at-risk customers in rank order."""
    top_df = targeting.top_at_risk(workspace.read("scored_customers"), top_n)
    return top_df.orderBy("segment_rank").select(*SERVED_CUSTOMER.names)


def get_customer_details(
    workspace: Workspace, customer_ids: Sequence[str]
) -> DataFrame:
    """Return the spend, score and churn reason of the given customers in request order. Unknown ids are flagged."""
    return (
        serving.lookup_customers(*_load_requested_customers(workspace, customer_ids))
        .orderBy("request_id")
        .drop("request_id")
    )


def draft_customer_emails(
    workspace: Workspace, customer_ids: Sequence[str], writer: TextWriter | None = None
) -> DataFrame:
    """Draft a retention email for each given customer, regardless of risk. Unknown ids are flagged."""
    return serving.draft_requested_emails(
        *_load_requested_customers(workspace, customer_ids), writer
    ).drop("request_id")


def get_customer_results(
    workspace: Workspace, feature_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the run's results for each customer, along with ``feature_cols``."""
    scored_df = workspace.read("scored_customers")
    emails_df = workspace.read("retention_campaign", "csv").select(
        CUSTOMER_KEY, "retention_email"
    )
    predictions_df = with_predicted_value(scored_df, workspace.load_model(VALUE_MODEL))
    columns = (
        CUSTOMER_KEY,
        *feature_cols,
        REPEAT_LABEL,
        VALUE_TARGET,
        PROBA,
        "predicted_clv",
        "churn_reason",
    )
    results_df = predictions_df.select(
        *columns, targeting.compute_exact_cutoffs(scored_df).met().alias("at_risk")
    )
    return results_df.join(emails_df, CUSTOMER_KEY, "left")


def compute_question_metrics(
    workspace: Workspace, question: str, requests_df: DataFrame | None = None
) -> DataFrame:
    """Compute the metrics for one of ``QUESTIONS`` as rows of ``question``, ``subject``, ``measure`` and ``value``.

    ``requests_df`` lists the customers to explain. Raises if the run is missing a required table or model.
    """
    scored_df = workspace.read("scored_customers")
    subject_expr = "'all'"
    match question:
        case "ranking_metrics":
            metrics_df = metrics.ranking_metrics(scored_df)
            metric_cols = ["roc_auc", "average_precision"]
        case "regression_metrics":
            predictions_df = with_predicted_value(
                scored_df, workspace.load_model(VALUE_MODEL)
            )
            metrics_df = metrics.regression_metrics(predictions_df)
            metric_cols = ["mae", "rmse", "r2"]
        case "risk_cutoff_sweep":
            metrics_df = targeting.sweep_cutoffs(scored_df)
            metric_cols = ["n_at_risk", "total_spend"]
            subject_expr = "concat(value_percent, '/', proba_percent)"
        case "explain_requested_customers" if requests_df is not None:
            features_df = filter_by_keys(
                workspace.read("customer_features"), requests_df, CUSTOMER_KEY
            )
            factors_df = explanations.ranked_factors(
                features_df, workspace.load_model(REPEAT_MODEL)
            )
            shap_df = factors_df.select(
                lit(question), CUSTOMER_KEY, "feature", "shap_value"
            )
            return shap_df.toDF("question", "subject", "measure", "value")
        case _:
            raise ValueError(
                f"ask one of {', '.join(QUESTIONS)}; the last needs the customers to explain"
            )
    wide_df = metrics_df.withColumns(
        {"question": lit(question), "subject": expr(subject_expr)}
    )
    return wide_df.unpivot(["question", "subject"], metric_cols, "measure", "value")


def build_requests_for_ids(
    workspace: Workspace, customer_ids: Sequence[str]
) -> DataFrame:
    """Build one sequentially numbered request per customer id."""
    return create_local_dataframe(
        workspace.spark, enumerate(customer_ids), _REQUEST_SCHEMA
    )


def _load_requested_customers(
    workspace: Workspace, customer_ids: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the scored rows for these ids, read with predicate pushdown, and one request per id."""
    scored_df = workspace.read("scored_customers").filter(
        col(CUSTOMER_KEY).isin(list(customer_ids))
    )
    return scored_df, build_requests_for_ids(workspace, customer_ids)
