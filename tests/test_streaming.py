"""Tests that streaming results match batch results after a restart and a post-crash micro-batch replay."""

from datetime import datetime, timedelta

import pytest

from repeatlens.operators.orders import DETAIL_TABLES, OrderDetails
from repeatlens.operators.skew import ROWS_PER_SALT_BUCKET_SETTING
from repeatlens.plans.ingest.queries import load_csv_files
from repeatlens.plans.retention.queries import scored_customers
from repeatlens.schemas import RAW_TABLES
from repeatlens.sources.tables import read_table, read_tables
from repeatlens.streaming.attribution import EmailAttributionStream
from repeatlens.streaming.ingest import CsvIngestStream
from repeatlens.streaming.lookups import LookupStream
from repeatlens.streaming.orders import (
    CustomerFeatureStream,
    MasterOrderStream,
    OrderTotalStream,
)
from tests import shops
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_result


@pytest.fixture
def streamed(spark, tmp_path, configure):
    """Provide a function that runs a job on two overlapping batches of messy shop data and returns the job."""
    configure(ROWS_PER_SALT_BUCKET_SETTING, "40")
    tables = shops.messy_shop()

    def run_stream(job_cls, *static_inputs):
        for batch_index, row_slice in enumerate(
            (slice(1, None, 2), slice(None, None, -1))
        ):
            for name in job_cls.inputs:
                shops.write_table(
                    tmp_path / name / f"{batch_index}.parquet",
                    name,
                    tables[name][row_slice],
                )
            job = job_cls(spark, str(tmp_path / "job"), *static_inputs)
            job.follow(str(tmp_path), files_per_batch=1).awaitTermination()
            if batch_index == 0:
                # Simulate a crash after the first batch is written but before Spark commits it.
                for commit_file in ("0", ".0.crc"):
                    (tmp_path / "job" / "progress" / "commits" / commit_file).unlink()
        return job

    return run_stream


@pytest.fixture
def details(spark, messy_shop, streamed):
    return OrderDetails.prepare(read_tables(spark, messy_shop, DETAIL_TABLES)).stored()


def test_master_orders(spark, streamed, details, messy_shop):
    job = streamed(MasterOrderStream, details)
    assert_matches_sql(job.read(), get_reference_result(messy_shop, "master_orders"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_customer_features(streamed, details, messy_shop):
    job = streamed(CustomerFeatureStream, details)
    assert_matches_sql(
        job.read(), get_reference_result(messy_shop, "customer_features")
    )


def test_order_totals(streamed, messy_shop):
    job = streamed(OrderTotalStream)
    assert_matches_sql(
        job.read(), get_reference_result(messy_shop, "reconcile_order_totals")
    )


def test_lookups(spark, streamed, messy_shop):
    job = streamed(LookupStream, scored_customers(spark, messy_shop))
    assert_matches_sql(job.read(), get_reference_result(messy_shop, "lookup_customers"))


def test_email_attribution(streamed, messy_shop):
    attribution_df = streamed(EmailAttributionStream).read()
    assert_matches_sql(
        attribution_df, get_reference_result(messy_shop, "email_credits")
    )
    assert (
        0
        < attribution_df.filter("send_id IS NOT NULL").count()
        < attribution_df.count()
    )


def test_late_arriving_email_updates_attribution(spark, tmp_path):
    # The 30-day window from this date spans a DST transition in the session time zone.
    start = datetime(2025, 3, 1, 9)
    day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)
    order_times = [
        start - epsilon,
        start,
        start + 5 * day,
        start + 30 * day - epsilon,
        start + 30 * day,
    ]
    orders = [
        (order_no, "ann", timestamp, "delivered")
        for order_no, timestamp in enumerate(order_times)
    ]
    orders += [
        (5, None, start, "delivered"),
        (6, "ANN", start, "delivered"),
        (7, "ann", start, "canceled"),
    ]
    initial_emails = [
        (20, "ann", start, "general", True),
        (21, None, start, "general", True),
    ]
    tied_and_unsent_emails = [
        (10, "ann", start, "apology", True),
        (11, "ann", start + day, "loyalty", False),
    ]
    reminder_emails = [(30, "ann", start + 6 * day, "loyalty", True)]
    batches = [
        ([], orders, [None, None, None, None, None]),
        (initial_emails, [], [None, 20, 20, 20, None]),
        (
            tied_and_unsent_emails + reminder_emails + initial_emails,
            orders,
            [None, 10, 10, 30, 30],
        ),
    ]
    for batch_index, (*tables, expected_send_ids) in enumerate(batches):
        for name, rows in zip(EmailAttributionStream.inputs, tables):
            shops.write_table(tmp_path / name / f"{batch_index}.parquet", name, rows)
        job = EmailAttributionStream(spark, str(tmp_path / "job"))
        job.follow(str(tmp_path)).awaitTermination()
        assert_same_rows(
            job.read().select("order_no", "send_id"),
            enumerate([*expected_send_ids, None, None]),
        )


def test_csv_ingest(spark, streamed, messy_shop, tmp_path):
    job = streamed(CsvIngestStream)
    batch_output_dir = str(tmp_path / "loaded")
    load_csv_files(spark, messy_shop, batch_output_dir)
    for name in RAW_TABLES:
        assert_same_rows(job.read(name), read_table(spark, batch_output_dir, name))
    assert_same_rows(
        job.read("quarantine"), spark.read.parquet(f"{batch_output_dir}/quarantine")
    )
    expected = get_reference_result(messy_shop, "load_csv_files").aggregate(
        "table_name, count(*), count(*) FILTER (status = 'rejected'), sum(n_accepted), sum(n_rejected)"
    )
    assert_same_rows(job.summary().drop("n_keys"), expected.fetchall())
