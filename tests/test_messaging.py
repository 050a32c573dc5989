"""Tests for retention angles, emails and text writers, using synthetic customers, writers and drafts."""

import re
import uuid

import pytest

from repeatlens.incremental.drafts import DraftStore
from repeatlens.operators import messaging, serving
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.operators.messaging import EMAIL_TEMPLATES
from repeatlens.plans.retention import queries
from repeatlens.schemas import DOUBLE, SERVED_CUSTOMER, build_schema
from tests.comparing import (
    assert_same_rows,
    database,
    get_reference_result,
    get_sample_data_dir,
)

ANGLE_BY_REASON = {
    "avg_review_score=1.0 (-0.000); tenure_days=3.0 (0.000)": "apology",
    "avg_review_score=5.0 (+0.400); avg_freight=9.0 (-0.300)": "general",
    "avg_freight=30.0 (-0.720)": "shipping_offer",
    "avg_freight=-3.0 (0.000)": "general",
    "tenure_days=10.0 (-0.100)": "loyalty",
    "avg_order_value=10.0 (+0.100)": "loyalty",
    "avg_items_per_order=nan (-0.900)": "general",
    None: "general",
}


@pytest.fixture
def customers(spark):
    rows = [
        (f"u{days}", 90.0, 0.2, 4.0, days, reason, 45.0)
        for days, reason in enumerate(ANGLE_BY_REASON)
    ]
    return create_local_dataframe(
        spark, rows, build_schema(*SERVED_CUSTOMER, avg_order_value=DOUBLE)
    )


@pytest.mark.parametrize("writer", [None, messaging.template_writer])
def test_email_angle_depends_on_top_factor_and_its_sign(customers, writer):
    drafts_df = messaging.with_email(customers, writer).select(
        "churn_reason", "angle", "retention_email", "error"
    )
    expected = [
        (reason, angle, EMAIL_TEMPLATES[angle], None)
        for reason, angle in ANGLE_BY_REASON.items()
    ]
    assert_same_rows(drafts_df, expected)
    assert_same_rows(
        messaging.with_validated_email(customers, writer).select(*drafts_df.columns),
        expected,
    )


@pytest.mark.parametrize("angle", EMAIL_TEMPLATES)
def test_templates_meet_word_limit_and_omit_internal_metrics(angle):
    email = EMAIL_TEMPLATES[angle]
    assert 0 < len(email.split()) < 120
    assert not re.search(r"\d|_|score|probab", email)
    assert bool(re.search("sorry|apolog", email)) == (angle == "apology")


@pytest.mark.parametrize(
    ("draft", "error"),
    [
        ("word\n" * 119, None),
        ("word\n" * 120, "not under 120 words"),
        ("Your avg_freight was high.", "mentions internal figures"),
        ("Probability says you are gone.", "mentions internal figures"),
        ("Get back in shape with 10% off.", None),
        ("", "the writer returned no text"),
    ],
)
def test_invalid_draft_falls_back_to_template(customers, draft, error):
    drafts_df = messaging.with_validated_email(
        customers.filter("tenure_days = 0"), lambda prompt: draft, concurrency=2
    )
    emails_df = drafts_df.select("retention_email", "error")
    assert_same_rows(
        emails_df, [(EMAIL_TEMPLATES["apology"] if error else draft, error)]
    )


def test_draft_store_records_errors_and_retries_only_failed_drafts(
    spark, customers, tmp_path
):
    def flaky_writer(prompt):
        if "1 days" in prompt:
            raise TimeoutError
        return " " if "2 days" in prompt else f"first {uuid.uuid4()}"

    store = DraftStore(spark, str(tmp_path))
    assert (
        store.draft_missing(
            customers.filter("tenure_days < 6"), flaky_writer, drafts_per_wave=3
        )
        == 6
    )
    before = {row.customer_unique_id: row for row in store.read().collect()}
    failures = {
        customer_id: (row.retention_email, row.error)
        for customer_id, row in before.items()
        if row.error
    }
    assert failures == {
        "u1": (None, "TimeoutError: "),
        "u2": (None, "the writer returned no text"),
    }

    assert (
        DraftStore(spark, str(tmp_path)).draft_missing(
            customers, lambda prompt: "second"
        )
        == 4
    )
    after = store.read().collect()
    assert len(after) == 8 and not any(row.error for row in after)
    changed_ids = {
        row.customer_unique_id
        for row in after
        if row != before.get(row.customer_unique_id)
    }
    assert changed_ids == {"u1", "u2", "u6", "u7"}
    assert store.draft_missing(customers, lambda prompt: "third") == 0


def test_segment_emails_cover_every_at_risk_customer(spark, messy_shop):
    segment, angles = (
        get_reference_result(messy_shop, name)
        for name in ("at_risk_customers", "retention_angles")
    )
    expected = (
        segment.join(angles, "customer_unique_id")
        .select("customer_unique_id", "angle")
        .fetchall()
    )
    drafts_df = queries.segment_emails(spark, messy_shop)
    assert_same_rows(
        drafts_df,
        [
            (customer_id, angle, EMAIL_TEMPLATES[angle], None)
            for customer_id, angle in expected
        ],
    )


def test_campaign_holdout_is_ten_percent_per_angle(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assignments_df = queries.campaign_holdout(spark, data_dir)
    segment = get_reference_result(data_dir, "at_risk_customers").select(
        "customer_unique_id", "clv_target"
    )
    assert_same_rows(assignments_df.select(*segment.columns), segment.fetchall())
    for _, n_emailed, n_holdout in (
        assignments_df.groupBy("angle")
        .pivot("arm", ["email", "holdout"])
        .count()
        .fillna(0)
        .collect()
    ):
        assert n_holdout == (n_emailed + n_holdout + 5) // 10


def test_any_known_customer_gets_an_email_on_request(spark, messy_shop):
    angles = dict(
        get_reference_result(messy_shop, "retention_angles")
        .select("customer_unique_id", "angle")
        .fetchall()
    )
    requests = database(messy_shop).sql(
        "SELECT DISTINCT request_id, customer_unique_id FROM lookup_requests WHERE route = 'retention_email'"
    )
    expected = [
        (
            request_id,
            customer_id,
            customer_id in angles,
            angles.get(customer_id),
            EMAIL_TEMPLATES.get(angles.get(customer_id)),
        )
        for request_id, customer_id in requests.fetchall()
    ]
    assert_same_rows(queries.emails_for_customers(spark, messy_shop), expected)


def test_requested_emails_call_writer_once_and_report_fallback_error(spark, customers):
    call_count = spark.sparkContext.accumulator(0)

    def failing_writer(prompt):
        call_count.add(1)
        raise ConnectionError("no route")

    requests_df = spark.range(3).selectExpr(
        "id AS request_id", "'u0' AS customer_unique_id"
    )
    emails_df = serving.draft_requested_emails(customers, requests_df, failing_writer)
    assert emails_df.count() == 3
    assert {row.error for row in emails_df.collect()} == {"ConnectionError: no route"}
    assert call_count.value == 1


def test_personal_emails_mention_latest_order_and_meet_content_rules(spark, messy_shop):
    for name in ("at_risk_customers", "retention_angles"):
        get_reference_result(messy_shop, name)
    expected = database(messy_shop).sql("""
        SELECT customer_unique_id, angle, strftime(order_purchase_timestamp, '%B %Y'),
            nullif(nullif(trim(replace(category, '_', ' '), ' '), ''), 'unknown'), total_freight
        FROM master_orders JOIN retention_angles USING (customer_unique_id) LEFT JOIN (
            SELECT order_id, price, coalesce(smallest, 'unknown') AS category FROM raw_order_items
            LEFT JOIN (SELECT product_id, min(product_category_name) AS smallest FROM raw_products GROUP BY 1)
            USING (product_id)
        ) USING (order_id)
        WHERE customer_unique_id IN (SELECT customer_unique_id FROM at_risk_customers)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, order_id, price DESC, category
        )
    """)
    rows = queries.personal_emails(spark, messy_shop).collect()
    assert_same_rows([row[:5] for row in rows], expected.fetchall())
    assert len({row.retention_email for row in rows}) > len(EMAIL_TEMPLATES)
    for _, angle, month, category, freight, email in rows:
        assert month in email and (category or "") in email
        assert (f"R${freight}" in email) == (
            angle == "shipping_offer" and (freight or 0) > 0
        )
        assert email.endswith(EMAIL_TEMPLATES[angle].removeprefix(messaging.GREETING))
        assert len(email.split()) < messaging.WORD_LIMIT and not re.search(
            "null|unknown|score|avg_|%", email
        )


def test_empty_input_produces_no_drafts(spark, empty_shop):
    assert queries.segment_emails(spark, empty_shop).count() == 0
    assert queries.retention_campaign(spark, empty_shop).count() == 0
