"""Tests for input readers, stage outputs and scratch storage."""

import json
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from repeatlens.concurrency import run_concurrently
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.plans.cleaning.queries import reconcile_order_totals
from repeatlens.plans.ingest.queries import scored_json_records
from repeatlens.schemas import (
    DOUBLE,
    MONEY_TOTAL,
    SERVED_CUSTOMER,
    STRING,
    TIMESTAMP_NTZ,
    SchemaError,
    build_schema,
)
from repeatlens.sources import files, scratch
from repeatlens.sources.json_records import read_json_records, write_json_records
from repeatlens.sources.stages import IncompleteOutputError, read_stage, write_stage
from repeatlens.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_result
from tests.shops import EDGE_CASE_TEXTS


def test_read_table_rejects_missing_column_or_wrong_type(spark, small_shop, tmp_path):
    read_table(spark, small_shop, "raw_orders").drop("order_status").write.parquet(
        f"{tmp_path}/raw_orders.parquet"
    )
    with pytest.raises(SchemaError, match="raw_orders lacks .* order_status"):
        read_table(spark, str(tmp_path), "raw_orders")
    reviews = read_table(spark, small_shop, "raw_reviews")
    reviews.withColumn("review_score", reviews.review_id).write.parquet(
        f"{tmp_path}/raw_reviews.parquet"
    )
    with pytest.raises(SchemaError, match="review_score is string, not double"):
        read_table(spark, str(tmp_path), "raw_reviews")


def test_numeric_types_are_widened_and_deduplication_uses_extra_columns(
    spark, small_shop, tmp_path
):
    read_table(spark, small_shop, "raw_order_items").limit(0).write.parquet(
        f"{tmp_path}/raw_order_items.parquet"
    )
    spark.range(2).selectExpr(
        "id AS till",
        "'o1' AS order_id",
        "1 AS payment_sequential",
        "'card' AS payment_type",
        "1 AS payment_installments",
        "2.5 AS payment_value",
    ).write.parquet(f"{tmp_path}/raw_payments.parquet")
    assert reconcile_order_totals(
        spark, str(tmp_path)
    ).first().payment_value == Decimal(5)


def test_csv_roundtrip_preserves_values_except_empty_strings(spark, tmp_path):
    schema = build_schema(
        first=STRING,
        moment=TIMESTAMP_NTZ,
        amount=MONEY_TOTAL,
        share=DOUBLE,
        last=STRING,
    )
    texts = [
        None,
        "",
        "\ufeff",
        "\0",
        *EDGE_CASE_TEXTS,
        *map("".join, product('"\\,\r\n a', repeat=4)),
    ]
    rows = [
        (text, datetime(2024, 3, 10, 2, 30), Decimal("-0.10"), 1 / 3, text)
        for text in texts
    ] + [(None,) * 5]
    write_stage(spark.range(3), str(tmp_path), "csv")
    write_stage(create_local_dataframe(spark, rows, schema), str(tmp_path), "csv")
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_same_rows(read_stage(spark, str(tmp_path), schema, "csv"), expected)


def test_read_stage_rejects_output_without_success_marker(spark, tmp_path):
    write_stage(spark.range(3), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteOutputError):
        read_stage(spark, str(tmp_path), spark.range(3).schema)


def test_write_stage_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_stage(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_json_records_preserve_nulls_precision_and_edge_case_strings(spark, tmp_path):
    rows = [(text, 0.1 + 0.2, 1e-300, None, 2**60, text) for text in EDGE_CASE_TEXTS]
    write_json_records(
        create_local_dataframe(spark, rows, SERVED_CUSTOMER),
        str(tmp_path),
        SERVED_CUSTOMER,
    )
    records = read_json_records(spark, str(tmp_path), SERVED_CUSTOMER).collect()
    assert sorted(tuple(record)[1:] for record in records) == sorted(rows)
    for raw_json, *values in records:
        assert list(json.loads(raw_json).items()) == list(
            zip(SERVED_CUSTOMER.names, values)
        )


def test_exported_records_match_scored_table(spark, messy_shop):
    expected = get_reference_result(messy_shop, "scored_customers").select(
        *SERVED_CUSTOMER.names
    )
    assert_matches_sql(
        scored_json_records(spark, messy_shop).drop("json_record"), expected
    )


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def is_materialized(df):
        return files.exists(spark, df.inputFiles()[0])

    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        outer_df = scratch.materialize(spark.range(2))
        with scratch.scratch_scope(spark):
            [inner_df] = run_concurrently(
                spark, lambda: scratch.materialize(spark.range(3))
            )
            assert inner_df.count() == 3
        assert is_materialized(outer_df) and not is_materialized(inner_df)
    assert is_materialized(unscoped_df) and not is_materialized(outer_df)


def test_rolling_checkpoint_keeps_only_latest_version_and_preserves_unrelated_checkpoints(
    spark,
):
    def list_checkpoints():
        return set(
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
        )

    with scratch.rolling_checkpoint(spark) as checkpoint:
        df = unrelated_df = spark.range(5).checkpoint()
        initial_checkpoints = list_checkpoints()
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
            assert len(list_checkpoints() - initial_checkpoints) == 1
        assert [row.id for row in df.collect()] == [3, 4, 5, 6, 7]
    assert list_checkpoints() == initial_checkpoints and unrelated_df.count() == 5


@pytest.mark.parametrize(
    "foreign",
    ["zz-notes.txt", "_archive/2023.csv", ".git/config", "part-time-staff.csv"],
)
def test_unrelated_file_among_part_files_blocks_overwrite(spark, tmp_path, foreign):
    for i in range(3_000 if foreign.startswith("zz") else 3):
        (tmp_path / f"part-{i:05d}.parquet").touch()
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).touch()
    with pytest.raises(FileExistsError):
        write_stage(spark.range(1), str(tmp_path))
    assert (tmp_path / foreign).exists()
