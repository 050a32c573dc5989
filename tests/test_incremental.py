"""Tests that incremental stores match a full rebuild, including after replays and interruptions."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from repeatlens.incremental.audience import Audience
from repeatlens.incremental.feature_store import FeatureStore
from repeatlens.operators import sieve
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.plans.cleaning.queries import master_orders
from repeatlens.plans.retention.queries import merge_at_risk_segment, segment_outcomes
from repeatlens.schemas import AUDIENCE, LONG, ORDER_DATES, STRING, build_schema
from repeatlens.sources import bucketed
from repeatlens.sources.batch_tables import BatchTable
from repeatlens.sources.bucketed import BucketedTable, KeyedTable, LookupTable
from tests import shops
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_result

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


def test_batch_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().count() == 0
    for batch_id, key in [(0, "a"), (0, "replayed"), (1, "cut short")]:
        table.append(
            batch_id, create_local_dataframe(spark, [(key, batch_id)], KEY_VALUE_SCHEMA)
        )
    (tmp_path / "batch-00000001" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 0)])
    table.append(1, create_local_dataframe(spark, [("b", 1)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 0), ("b", 1)])


def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(bucketed, "SEGMENTS_PER_BUCKET", 3)
    configure(bucketed.BUCKETS_SETTING, "1")
    table, expected = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key"), {}
    batches = [
        (["a", "b", None], []),
        (["c"], ["a"]),
        (["a"], ["b"]),
        ([None], ["c"]),
        (["b"], ["absent"]),
    ]
    for batch_id, (upserted, deleted) in enumerate(batches):
        table.upsert(
            *(
                create_local_dataframe(
                    spark, [(key, batch_id) for key in keys], KEY_VALUE_SCHEMA
                )
                for keys in (upserted, deleted)
            )
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted
        } | dict.fromkeys(upserted, batch_id)
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        table.read(
            keys=create_local_dataframe(
                spark, [(None, 0), ("c", 0), (None, 0)], KEY_VALUE_SCHEMA
            )
        ),
        [(None, 3)],
    )
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch-00000003",
        "batch-00000004",
    }


def test_compaction_bounds_files_read_and_expires_superseded_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "SEGMENTS_PER_BUCKET", 2)
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    rows = [(f"k{i}", 0) for i in range(100)]
    table.write(0, create_local_dataframe(spark, rows, KEY_VALUE_SCHEMA))
    for batch_id in range(1, 8):
        rows.append(("k1", batch_id))
        batch_df = create_local_dataframe(spark, rows[-1:], KEY_VALUE_SCHEMA)
        assert len(table.read(keys=batch_df).inputFiles()) <= 2
        table.write(batch_id, batch_df)
    assert_same_rows(table.read(), rows)
    assert len(list(tmp_path.glob("batch-00000000/*/*.parquet"))) == 7
    assert len(list(tmp_path.rglob("*.parquet"))) == 7 + 2


def test_lookup_prunes_files_for_small_batch(spark, monkeypatch):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 50)
    table = LookupTable(
        spark.range(1_000).selectExpr("string(id) AS key", "id AS value"), "key"
    )
    candidates_df = table.near(
        create_local_dataframe(
            spark, [("3", 0), ("3", 0), ("700", 0), (None, 0)], KEY_VALUE_SCHEMA
        )
    )
    assert_same_rows(candidates_df, [("3", 3), ("700", 700)])
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        1
        <= scan.metrics().apply("numFiles").value()
        <= 3
        < len(candidates_df.inputFiles())
    )


def test_lookup_across_all_buckets_returns_few_false_positives(spark):
    table = LookupTable(
        spark.range(50_000).selectExpr("string(id) AS key", "id AS value"), "key"
    )
    candidates_df = table.near(
        spark.range(0, 50_000, 10).selectExpr("string(id) AS key")
    )
    assert candidates_df.filter("value % 10 = 0").count() == 5_000
    assert candidates_df.count() < 7_000


@pytest.mark.parametrize("words", [1, 20, sieve.MAX_WORDS])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 0) AS key")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, spark.range(600).selectExpr("int(nullif(id % 300, 0)) AS key"), "key"
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("key IS NULL OR key < 300").isEmpty()


def test_merge_stages_orders_only_once(spark, tmp_path, monkeypatch):
    def make_orders_df(start, end):
        ids = (
            "string(id) AS order_id",
            "string(id) AS customer_id",
            "string(id % 10) AS customer_unique_id",
        )
        dates = (f"TIMESTAMP_NTZ '2024-01-01' AS {name}" for name in ORDER_DATES)
        amounts = (
            "2.50 AS payment_value",
            "4D AS review_score",
            "1L AS n_items",
            "0.50 AS total_freight",
        )
        return spark.range(start, end).selectExpr(
            *ids, "'delivered' AS order_status", *dates, *amounts
        )

    store = FeatureStore(spark, str(tmp_path))
    written_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count_rows(writer, path, *args):
        write_parquet(writer, path, *args)
        written_counts.append(spark.read.parquet(path).count())

    store.merge(make_orders_df(0, 2_000))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    assert store.merge(make_orders_df(1_950, 4_000))
    assert sum(written_counts) < 2_500
    assert_same_rows(
        store.features().select("frequency", "monetary"), [(400, 1_000.0)] * 10
    )


def test_overlapping_replayed_and_interrupted_merges_match_full_rebuild(
    spark, messy_shop, tmp_path, monkeypatch
):
    master_df = master_orders(spark, messy_shop)
    month = F.month("order_purchase_timestamp")
    store = FeatureStore(spark, str(tmp_path))
    assert store.published().count() == 0
    assert store.merge(master_df.filter(month.between(4, 8)))
    initial_features = store.publish().collect()

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "upsert", raise_interrupt)
        store.merge(master_df)
    assert_same_rows(store.features(), initial_features)

    assert store.merge(master_df.filter(month >= 7))
    assert not store.merge(master_df.filter(month >= 7))
    assert store.merge(master_df.filter(month <= 5))
    assert_same_rows(store.published(), initial_features)
    assert_matches_sql(
        store.publish().drop("merge_action"),
        get_reference_result(messy_shop, "customer_features"),
    )


def test_audience_refresh_tracks_segment_changes_and_is_idempotent(spark, tmp_path):
    audience = Audience(spark, str(tmp_path))
    audience.refresh(
        create_local_dataframe(
            spark,
            [("same", 1.0, 0.1), ("changed", 2.0, 0.2), ("gone", 3.0, 0.3)],
            AUDIENCE,
        )
    )
    segment_df = create_local_dataframe(
        spark, [("same", 1.0, 0.1), ("changed", 5.0, 0.2), ("new", 4.0, 0.4)], AUDIENCE
    )
    assert_same_rows(
        audience.refresh(segment_df),
        [
            ("same", "stayed", 1.0, 0.1, 1.0, 0.1),
            ("changed", "stayed", 2.0, 0.2, 5.0, 0.2),
            ("gone", "left", 3.0, 0.3, None, None),
            ("new", "entered", None, None, 4.0, 0.4),
        ],
    )
    paths_before = sorted(tmp_path.rglob("*"))
    audience.refresh(segment_df)
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert_same_rows(audience.read(), segment_df)


def write_historical_snapshot(messy_shop, output_dir, days, **table_overrides):
    """Write the messy shop with orders cut off ``days`` before its snapshot date; return the path and cutoff."""
    [(latest_purchase,)] = (
        get_reference_result(messy_shop, "master_orders")
        .aggregate("max(order_purchase_timestamp)")
        .fetchall()
    )
    cutoff = str(latest_purchase + timedelta(days=1 - days))
    tables = shops.messy_shop()
    historical_orders = [
        order for order in tables["raw_orders"] if (order[3] or "") < cutoff
    ]
    return (
        shops.write_tables(
            output_dir, {**tables, "raw_orders": historical_orders, **table_overrides}
        ),
        cutoff,
    )


def test_earlier_segment_matches_snapshot_from_30_days_ago(spark, messy_shop, tmp_path):
    historical_dir, _ = write_historical_snapshot(messy_shop, tmp_path, days=30)
    movements_df = merge_at_risk_segment(spark, messy_shop)
    for prefix, excluded_movement, data_dir in (
        ("earlier", "entered", historical_dir),
        ("current", "left", messy_shop),
    ):
        members_df = movements_df.filter(col("movement") != excluded_movement)
        expected = (
            get_reference_result(data_dir, "at_risk_customers")
            .select(*AUDIENCE.names)
            .fetchall()
        )
        assert_same_rows(
            members_df.select("customer_unique_id", f"{prefix}_clv", f"{prefix}_proba"),
            expected,
        )


def test_segment_outcomes_backtests_historical_segment_against_later_orders(
    spark, messy_shop, empty_shop, tmp_path
):
    tables = shops.messy_shop()
    past_ts = "2001-01-01 00:00:00"
    future_ts = "2099-01-01 00:00:00"
    reviews = [
        (*row[:3], None, None, past_ts, past_ts if i % 3 else future_ts)
        for i, row in enumerate(tables["raw_reviews"])
    ]
    current_dir = shops.write_tables(
        tmp_path / "now", {**tables, "raw_reviews": reviews}
    )
    answered_reviews = [review for review in reviews if review[-1] == past_ts]
    historical_dir, cutoff = write_historical_snapshot(
        messy_shop, tmp_path / "then", days=180, raw_reviews=answered_reviews
    )
    [(_, clv_threshold, proba_threshold, _)] = get_reference_result(
        historical_dir, "risk_thresholds"
    ).fetchall()
    later_orders = get_reference_result(messy_shop, "master_orders").filter(
        f"order_purchase_timestamp >= '{cutoff}'"
    )
    later_spend = dict(
        later_orders.aggregate(
            "customer_unique_id, coalesce(sum(payment_value), 0)::DOUBLE"
        ).fetchall()
    )
    quadrants = defaultdict(dict)
    for customer_id, spend, proba in (
        get_reference_result(historical_dir, "repeat_scores")
        .select(*AUDIENCE.names)
        .fetchall()
    ):
        quadrants[spend >= clv_threshold, proba <= proba_threshold][customer_id] = spend

    def summarize_outcomes(spends):
        repeat_spends = [
            later_spend[customer_id]
            for customer_id in spends
            if customer_id in later_spend
        ]
        return (
            len(spends),
            len(repeat_spends),
            len(repeat_spends) / len(spends),
            sum(spends.values()),
            sum(repeat_spends, 0.0),
        )

    assert len(quadrants) == 4
    assert_same_rows(
        segment_outcomes(spark, current_dir),
        [(*key, *summarize_outcomes(quadrants[key])) for key in quadrants],
    )
    assert segment_outcomes(spark, empty_shop).count() == 0
