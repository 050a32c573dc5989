"""End-to-end tests from raw data to the retention campaign, using a small dataset with hand-computed results."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from repeatlens import cli
from repeatlens.operators.features import customer_features
from repeatlens.operators.messaging import EMAIL_TEMPLATES
from repeatlens.plans.features import queries as features
from repeatlens.plans.retention import queries as retention
from repeatlens.plans.runs import RetentionRun
from repeatlens.sources.workspace import Workspace
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def finished(spark, small_shop, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("output"))
    RetentionRun(small_shop, workspace).run()
    return workspace


def test_customer_features(finished):
    def make_ts(month, day, hour, minute=0):
        return datetime(2018, month, day, hour, minute)

    assert_same_rows(
        finished.read("customer_features"),
        [
            # Two accounts. Both equal-value instalments count; the exact duplicate is dropped.
            (
                "u1",
                9,
                2,
                200.5,
                100.25,
                4.5,
                make_ts(1, 1, 23),
                make_ts(3, 1, 10),
                68,
                1.5,
                10.25,
                1,
                200.5,
            ),
            # One order of 220 with two reviews.
            (
                "u2",
                28,
                1,
                440.0,
                220.0,
                2.0,
                make_ts(2, 10, 12),
                make_ts(2, 10, 12),
                28,
                1.0,
                20.0,
                0,
                440.0,
            ),
            # No payment, items or review: the score is imputed with the median across customers.
            (
                "u3",
                18,
                1,
                0.0,
                0.0,
                4.0,
                make_ts(2, 20, 9),
                make_ts(2, 20, 9),
                18,
                None,
                None,
                0,
                0.0,
            ),
            # Null review score: imputed with the median across reviews, including the cancelled order's.
            (
                "u6",
                5,
                1,
                50.0,
                50.0,
                3.5,
                make_ts(3, 5, 18, 30),
                make_ts(3, 5, 18, 30),
                5,
                1.0,
                10.0,
                0,
                50.0,
            ),
            (
                "u7",
                55,
                1,
                330.0,
                330.0,
                5.0,
                make_ts(1, 15, 6),
                make_ts(1, 15, 6),
                55,
                1.0,
                30.0,
                0,
                330.0,
            ),
        ],
    )


def test_recency_and_tenure_use_custom_snapshot(finished):
    features_df = customer_features(
        finished.read("master_orders"), snapshot=datetime(2018, 4, 1)
    )
    assert_same_rows(
        features_df.filter("customer_unique_id = 'u1'").select(
            "recency_days", "tenure_days"
        ),
        [(30, 89)],
    )


def test_stage_reports(finished):
    duplicate_counts = finished.read_report("master_orders")["repeats_dropped"]
    assert duplicate_counts == {
        "raw_orders": 1,
        "raw_order_items": 1,
        "raw_payments": 1,
    }
    report = finished.read_report("customer_features")
    # The order that determines the snapshot time has no customer.
    assert report["snapshot_time"] == "2018-03-11 06:00:00"
    assert [row["share"] for row in report["class_balance"]] == [0.8, 0.2]
    null_counts = {
        row["column_name"]: row["n_missing"]
        for row in report["remaining_nulls"]
        if row["n_missing"]
    }
    assert null_counts == {"avg_items_per_order": 1, "avg_freight": 1}
    assert finished.read_report("churn_reasons")["mean_abs_shap"][
        "avg_review_score"
    ] == pytest.approx(0.694)
    [segment] = finished.read_report("retention_campaign")["segment"]
    assert list(segment.values()) == pytest.approx([5, 330.0, 0.506345, 2], abs=1e-6)


def test_churn_reasons(finished):
    assert dict(finished.read("churn_reasons").collect()) == {
        "u1": "avg_review_score=4.5 (+0.740); avg_freight=10.2 (+0.240); avg_order_value=100.2 (0.000)",
        "u2": "avg_review_score=2.0 (-0.750); avg_freight=20.0 (-0.270); avg_order_value=220.0 (0.000)",
        "u3": "avg_review_score=4.0 (+0.740); avg_freight=nan (+0.240); avg_order_value=0.0 (0.000)",
        "u6": "avg_review_score=3.5 (+0.740); avg_freight=10.0 (+0.240); avg_order_value=50.0 (0.000)",
        "u7": "avg_freight=30.0 (-0.720); avg_review_score=5.0 (+0.500); avg_order_value=330.0 (0.000)",
    }


def test_campaign_cutoff_is_inclusive(finished):
    emails = finished.read("retention_campaign", "csv").select(
        "customer_unique_id", "retention_email"
    )
    assert dict(emails.collect()) == {
        "u2": EMAIL_TEMPLATES["apology"],
        "u7": EMAIL_TEMPLATES["shipping_offer"],
    }


def test_cli_queries_completed_run(spark, finished, capsys, monkeypatch):
    def run_cli(*command):
        cli.main([*command, "--run", finished.folder])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    assert [
        (row["customer_unique_id"], row["clv_target"]) for row in run_cli("at-risk")
    ] == [("u2", 440), ("u7", 330)]
    details = run_cli("customer", "u7", "nobody", "u1")
    assert [(row["found"], row["clv_prediction"]) for row in details] == [
        (True, 330),
        (False, None),
        (True, 200.5),
    ]
    assert [row["retention_email"] for row in run_cli("customer", "u1", "--email")] == [
        EMAIL_TEMPLATES["general"]
    ]


def test_order_grain_does_not_double_count_order_with_two_reviews(spark, small_shop):
    overstated_df = features.customer_features_order_grain(spark, small_shop).filter(
        "overstated_spend != 0"
    )
    assert_same_rows(
        overstated_df.select("customer_unique_id", "monetary", "overstated_spend"),
        [("u2", 220.0, Decimal(220))],
    )


def test_at_risk_report_with_display_headings(spark, small_shop):
    [row] = retention.at_risk_report(
        spark, small_shop, top_n=1, display_headings=True
    ).collect()
    assert row.asDict() == {
        "customer_unique_id": "u2",
        "segment_rank": 1,
        "CLV (R$)": 440.0,
        "Repeat-Purchase Probability (%)": 26.9,
        "Avg Review Score": 2.0,
        "Tenure (days)": 28,
    }


def test_prompts_include_customer_metrics(spark, small_shop):
    prompts = (
        retention.retention_prompts(spark, small_shop)
        .orderBy("customer_unique_id")
        .collect()
    )
    assert [tuple(row)[:-1] for row in prompts] == [
        (
            "u2",
            "R$440.00",
            "R$220.00",
            "2.0/5",
            "28 days",
            "26.9%",
            "avg_review_score=2.0 (-0.750)",
        ),
        (
            "u7",
            "R$330.00",
            "R$330.00",
            "5.0/5",
            "55 days",
            "45.0%",
            "avg_freight=30.0 (-0.720)",
        ),
    ]
    assert all(text in row.prompt for row in prompts for text in row[1:-1])
