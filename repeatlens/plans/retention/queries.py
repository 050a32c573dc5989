"""Queries for the at-risk segment, score-based lookups and reports, and retention emails."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from repeatlens.concurrency import map_concurrently, run_concurrently
from repeatlens.incremental.audience import Audience
from repeatlens.incremental.drafts import DraftStore
from repeatlens.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.models.inputs import REPEAT_MODEL, VALUE_TARGET
from repeatlens.models.scoring import with_probability
from repeatlens.operators import (
    exposure,
    features,
    last_orders,
    messaging,
    serving,
    splits,
    targeting,
    uplift,
)
from repeatlens.operators.explanations import with_churn_reason
from repeatlens.operators.messaging import TextWriter
from repeatlens.operators.skew import filter_by_keys
from repeatlens.operators.targeting import TOP_N
from repeatlens.plans import answers, stages
from repeatlens.plans.loading import (
    compute_explainable_scores,
    load_customer_orders,
    load_explainable_scores,
    load_features_and_model,
    load_history,
    load_master,
    load_master_before,
    load_scores,
)
from repeatlens.plans.runs import RetentionRun
from repeatlens.schemas import CUSTOMER_KEY, PROBA, PURCHASED_AT
from repeatlens.sources.chat_model import URL_SETTING, ChatModelWriter
from repeatlens.sources.model_store import stored_model
from repeatlens.sources.scratch import materialize
from repeatlens.sources.tables import read_table, read_tables
from repeatlens.sources.workspace import Workspace

REFRESH_DAYS = 30
BACKTEST_DAYS = 180
HOLDOUT_FRACTION = 0.1
# Cap concurrent requests because hosted models are rate-limited.
CHAT_CONCURRENCY = 4


def scored_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's features, repeat probability and churn reason for reports, lookups and campaigns."""
    workspace, model = stages.prepare_workspace_and_classifier(
        spark, data_dir, output_dir
    )
    stages.write_reasons(workspace, model)
    return stages.write_scored(workspace, model)


def retention_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = TOP_N,
    writer: TextWriter | None = None,
) -> DataFrame:
    """Write the campaign table, with an email for each of the highest-spending at-risk customers.

    Emails use templates unless a ``writer``, such as a ``ChatModelWriter``, is provided.
    """
    workspace, model = stages.prepare_workspace_and_classifier(
        spark, data_dir, output_dir
    )
    scored_df, _ = run_concurrently(
        spark,
        lambda: compute_explainable_scores(workspace.read("customer_features"), model),
        lambda: stages.write_reasons(workspace, model),
    )
    return stages.write_campaign(workspace, scored_df, top_n, writer)


def model_written_emails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = TOP_N,
    writer: TextWriter | None = None,
) -> DataFrame:
    """Generate each campaign email with a hosted language model and store it with its prompt for review.

    ``writer`` defaults to the model configured in ``spark.repeatlens.chat``. If none is configured, or generation or
    validation fails, the email falls back to the template. ``written_by`` records the source and ``error`` the cause.
    """
    scored_df, model = load_explainable_scores(spark, data_dir)
    recipients_df = with_churn_reason(targeting.top_at_risk(scored_df, top_n), model)
    writer = writer or ChatModelWriter.from_settings(spark)
    drafts_df = messaging.with_validated_email(recipients_df, writer, CHAT_CONCURRENCY)
    if writer is None:
        fallback_reason = lit(f"no model was asked, because {URL_SETTING} is not set")
        drafts_df = messaging.with_prompt(drafts_df).withColumn(
            "error", fallback_reason
        )
    written_by_expr = "if(error IS NULL, 'model', 'template') AS written_by"
    columns = (
        CUSTOMER_KEY,
        VALUE_TARGET,
        PROBA,
        "churn_reason",
        "retention_email",
        written_by_expr,
        "error",
        "prompt",
    )
    return Workspace(spark, output_dir).write(
        "model_written_emails", drafts_df.selectExpr(*columns)
    )


def retention_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline, including model training, and return the per-customer results."""
    workspace = Workspace(spark, output_dir)
    RetentionRun(data_dir, workspace, training=settings).run()
    return answers.get_customer_results(workspace)


def answers_from_saved_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume a run with the stored models, then compute each question's metrics from the run's saved outputs."""
    workspace = Workspace(spark, output_dir)
    RetentionRun(data_dir, workspace).resume()
    requests_df = read_table(spark, data_dir, "lookup_requests")
    metric_dfs = map_concurrently(
        spark,
        lambda question: answers.compute_question_metrics(
            workspace, question, requests_df
        ),
        answers.QUESTIONS,
    )
    return reduce(DataFrame.unionByName, metric_dfs)


def risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact spend and probability cutoffs that define high-value, at-risk customers."""
    return targeting.risk_thresholds(load_scores(spark, data_dir, VALUE_TARGET))


def risk_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign size for different spend and probability cutoffs."""
    return targeting.sweep_cutoffs(load_scores(spark, data_dir, VALUE_TARGET))


def at_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high-value customers who are unlikely to buy again, ranked by spend."""
    scored_df, model = load_explainable_scores(spark, data_dir)
    segment_df = with_churn_reason(targeting.rank_at_risk_segment(scored_df), model)
    return segment_df.select(
        CUSTOMER_KEY, "segment_rank", VALUE_TARGET, PROBA, "churn_reason"
    )


def approx_at_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with an ``at_risk`` flag based on approximate cutoffs."""
    scored_df = load_scores(spark, data_dir, CUSTOMER_KEY, VALUE_TARGET)
    cutoffs = targeting.estimate_cutoffs(scored_df)
    return scored_df.select(
        CUSTOMER_KEY,
        VALUE_TARGET,
        PROBA,
        *cutoffs.columns(),
        cutoffs.met().alias("at_risk"),
    )


def top_at_risk(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Return the highest-spending at-risk customers, computing churn reasons for those rows only."""
    scored_df, model = load_explainable_scores(spark, data_dir)
    top_df = with_churn_reason(targeting.top_at_risk(scored_df, top_n), model)
    return top_df.select(
        CUSTOMER_KEY,
        "segment_rank",
        VALUE_TARGET,
        PROBA,
        "avg_review_score",
        "tenure_days",
        "churn_reason",
    )


def at_risk_report(
    spark: SparkSession,
    data_dir: str,
    top_n: int = TOP_N,
    display_headings: bool = False,
) -> DataFrame:
    """Build a report of the top at-risk customers, with rounded values and optional display headings."""
    scored_df = load_scores(
        spark, data_dir, CUSTOMER_KEY, VALUE_TARGET, "avg_review_score", "tenure_days"
    )
    report_df = serving.build_at_risk_report(targeting.top_at_risk(scored_df, top_n))
    return serving.with_display_headings(report_df) if display_headings else report_df


def customer_cards(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Build the display strings for each customer in the at-risk report."""
    return serving.build_customer_cards(top_at_risk(spark, data_dir, top_n))


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the batch of customer lookups in ``lookup_requests``, flagging unknown IDs."""
    return serving.lookup_customers(
        *_load_requested_customers(spark, data_dir, serving.CUSTOMER_ROUTE)
    )


def emails_for_customers(
    spark: SparkSession, data_dir: str, writer: TextWriter | None = None
) -> DataFrame:
    """Process the batch of email requests in ``lookup_requests`` for any known customer."""
    return serving.draft_requested_emails(
        *_load_requested_customers(spark, data_dir, serving.EMAIL_ROUTE), writer
    )


def retention_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top churn reason and the messaging angle for their retention email."""
    explained_df = with_churn_reason(
        *load_features_and_model(spark, data_dir), reasons=1
    )
    return messaging.with_angle(explained_df).select(
        CUSTOMER_KEY, "top_reason", "top_feature", "angle"
    )


def retention_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email prompt for every at-risk customer, along with the formatted values used in it."""
    prompts_df = messaging.with_prompt(
        messaging.with_angle(_load_segment_with_reasons(spark, data_dir))
    )
    text_columns = (
        "spend_text",
        "order_value_text",
        "review_text",
        "tenure_text",
        "likelihood_text",
        "top_reason",
    )
    return prompts_df.select(CUSTOMER_KEY, *text_columns, "prompt")


def segment_emails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    writer: TextWriter = messaging.template_writer,
    concurrency: int | None = None,
) -> DataFrame:
    """Draft and store an email for every at-risk customer. Reruns on the same ``output_dir`` draft only missing emails.

    ``concurrency`` limits concurrent writer calls and defaults to one per core.
    """
    segment_df = materialize(_load_segment_with_reasons(spark, data_dir))
    draft_store = DraftStore(spark, Workspace(spark, output_dir).path("segment_emails"))
    draft_store.draft_missing(segment_df, writer, concurrency)
    return draft_store.read(segment_df)


def personal_emails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an email for every at-risk customer, personalized with details of their last order."""
    master_df = materialize(
        load_master(spark, data_dir).select(*features.MASTER_COLUMNS)
    )
    model = stored_model(spark, data_dir, REPEAT_MODEL)
    segment_df = targeting.at_risk(
        compute_explainable_scores(features.customer_features(master_df), model)
    )
    angles_df = materialize(
        messaging.with_angle(with_churn_reason(segment_df, model)).select(
            CUSTOMER_KEY, "angle"
        )
    )
    item_tables = read_tables(spark, data_dir, ["raw_order_items", "raw_products"])
    emails_df = last_orders.with_personalized_email(
        last_orders.with_last_order(angles_df, master_df, **item_tables)
    )
    return Workspace(spark, output_dir).write("personal_emails", emails_df)


def campaign_uplift(
    spark: SparkSession, data_dir: str, days: int = uplift.WINDOW_DAYS
) -> DataFrame:
    """Estimate uplift per angle, with a confidence interval, from the later orders of emailed and holdout customers."""
    return uplift.compute_uplift_by_angle(
        **read_tables(spark, data_dir, ["campaign_sends", "later_orders"]), days=days
    )


def campaign_holdout(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_FRACTION, seed: int = 1
) -> DataFrame:
    """Assign a random holdout group, stratified by email angle, so that campaign uplift can be measured.

    Use a new ``seed`` for every campaign; otherwise the same customers are held out each time.
    """
    angles_df = messaging.with_angle(_load_segment_with_reasons(spark, data_dir))
    segment_df = materialize(angles_df.select(CUSTOMER_KEY, "angle", VALUE_TARGET))
    split_df = splits.stratified_split(segment_df, "angle", test_share=share, seed=seed)
    return split_df.selectExpr(
        *segment_df.columns, f"if(split = '{splits.TEST}', 'holdout', 'email') AS arm"
    )


def spend_at_risk_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate at-risk spend by top churn reason and email angle."""
    return exposure.aggregate_spend_by_reason(
        _load_segment_with_reasons(spark, data_dir)
    )


def spend_at_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by product category to show which categories depend most on at-risk customers."""
    items_df, products_df = read_tables(
        spark, data_dir, ["raw_order_items", "raw_products"]
    ).values()
    scored_df, baskets_df = run_concurrently(
        spark,
        lambda: load_scores(spark, data_dir, CUSTOMER_KEY, VALUE_TARGET),
        lambda: materialize(exposure.build_category_baskets(items_df, products_df)),
    )
    return exposure.aggregate_spend_by_category(
        load_customer_orders(spark, data_dir), baskets_df, targeting.at_risk(scored_df)
    )


def merge_at_risk_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = REFRESH_DAYS,
) -> DataFrame:
    """Store the audience as of ``days`` days ago, merge the current segment, and return who entered, stayed or left."""
    master_df, model = _load_history_and_classifier(spark, data_dir)
    history_df, _ = features.split_history(master_df, days)
    previous_df, current_df = map_concurrently(
        spark,
        lambda df: targeting.at_risk(_score_from_master(df, model)),
        (history_df, master_df),
    )
    audience = Audience(spark, Workspace(spark, output_dir).path("audience"))
    audience.refresh(previous_df)
    return audience.refresh(current_df)


def segment_outcomes(
    spark: SparkSession, data_dir: str, days: int = BACKTEST_DAYS
) -> DataFrame:
    """Backtest targeting by comparing repeat purchases between the segment as of ``days`` days ago and other customers.

    The segment is selected from point-in-time data, so reviews answered after the cutoff cannot leak the outcome.
    """
    master_df, model = _load_history_and_classifier(spark, data_dir)
    cutoff = features.get_cutoff_time(master_df, days)
    scored_df = _score_from_master(load_master_before(spark, data_dir, cutoff), model)
    return targeting.compute_segment_outcomes(
        scored_df, master_df.filter(col(PURCHASED_AT) >= cutoff)
    )


def _load_history_and_classifier(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TreeEnsemble]:
    master_df, model = run_concurrently(
        spark,
        lambda: load_history(spark, data_dir),
        lambda: stored_model(spark, data_dir, REPEAT_MODEL),
    )
    return master_df, model


def _score_from_master(master_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    scored_df = with_probability(features.customer_features(master_df), model)
    return materialize(scored_df.select(CUSTOMER_KEY, VALUE_TARGET, PROBA))


def _load_segment_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df, model = load_explainable_scores(spark, data_dir)
    return with_churn_reason(targeting.at_risk(scored_df), model)


def _load_requested_customers(
    spark: SparkSession, data_dir: str, route: str
) -> tuple[DataFrame, DataFrame]:
    """Score and explain only the customers requested on ``route``, and return them along with the requests."""
    features_df, model = load_features_and_model(spark, data_dir)
    requests_df = serving.get_route_requests(
        read_table(spark, data_dir, "lookup_requests"), route
    )
    return (
        with_churn_reason(
            with_probability(
                filter_by_keys(features_df, requests_df, CUSTOMER_KEY), model
            ),
            model,
        ),
        requests_df,
    )
