"""Tests for CSV ingestion. All malformed files and fields are synthetic."""

import csv
import gzip
import io
import random
from decimal import Decimal

import pytest

from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.plans.cleaning.queries import master_orders
from repeatlens.plans.ingest.queries import clean_csv_folder, load_csv_files
from repeatlens.schemas import LONG, STRING, build_schema
from repeatlens.sources import csv_records
from repeatlens.sources.csv_exports import (
    VALIDATED_PARTITION_COLUMNS,
    validate_records,
    file_accounts,
    build_quarantine,
    build_typed_table,
)
from repeatlens.sources.csv_records import (
    parse_csv_records,
    read_csv_records,
    split_fields,
)
from repeatlens.sources.scratch import materialize
from tests import shops
from tests.comparing import assert_same_rows

PAYMENT_HEADER = (
    "order_id,payment_sequential,payment_type,payment_installments,payment_value"
)


def parse_files(spark, *files):
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    return parse_csv_records(
        create_local_dataframe(
            spark, rows, build_schema(file_id=LONG, table_name=STRING, content=STRING)
        )
    )


def write_csv_files(data_dir, files):
    for file_id, (table_name, content) in enumerate(files):
        (data_dir / table_name).mkdir(parents=True, exist_ok=True)
        (data_dir / table_name / f"export {file_id}.csv").write_bytes(content.encode())
    return str(data_dir)


def make_messy_files():
    return [
        (table_name, content)
        for _, table_name, _, content in dict.fromkeys(shops.messy_shop()["csv_files"])
    ]


def parse_with_stdlib(files):
    for table_name, content in files:
        records = [
            fields
            for fields in csv.reader(
                io.StringIO(content.removeprefix("\ufeff"), newline="")
            )
            if fields
        ]
        yield table_name, records[0] if records else None, None
        yield from ((table_name, records[0], fields) for fields in records[1:])


def select_parsed_fields(records_df):
    return records_df.select("table_name", "header", split_fields(records_df.record))


def test_parsed_records_match_stdlib_csv(spark):
    assert_same_rows(
        select_parsed_fields(parse_files(spark, *make_messy_files())),
        parse_with_stdlib(make_messy_files()),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("whole_file_bytes", [0, 9_000, 10**6])
def test_whole_file_and_split_reads_match_stdlib_csv(
    spark, tmp_path, configure, whole_file_bytes
):
    long_text = '"' + 'a line with ""quotes""\r\n\n' * 400 + '"'
    files = [
        *make_messy_files(),
        (
            "raw_reviews",
            "\n" * 9_000 + f"a,b\n1,{long_text}\n{long_text},{long_text}\r\n3,4",
        ),
    ]
    configure("spark.sql.files.maxPartitionBytes", "4000")
    records_df = read_csv_records(
        spark, write_csv_files(tmp_path, files), whole_file_bytes
    )
    assert_same_rows(select_parsed_fields(records_df), parse_with_stdlib(files))


def test_long_field_is_parsed_intact(spark):
    text = 'word, "word"\n' * 100_000
    content = 'a,b\n1,"' + text.replace('"', '""') + '"'
    assert select_parsed_fields(
        parse_files(spark, ("raw_reviews", content)).filter("record IS NOT NULL")
    ).first()[2] == ["1", text]


def test_unclosed_quote_does_not_consume_subsequent_records(spark, tmp_path):
    file = ("raw_products", 'a,b\n1,5" disk\n2,cable\n')
    for records_df in (
        parse_files(spark, file),
        read_csv_records(spark, write_csv_files(tmp_path, [file]), whole_file_bytes=0),
    ):
        fields_df = records_df.select(split_fields(records_df.record))
        assert_same_rows(fields_df, [(None,), (["1", '5" disk'],), (["2", "cable"],)])


def test_unbalanced_quotes_parse_consistently_across_inline_small_large_and_gzipped_files(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 60)
    configure("spark.sql.files.maxPartitionBytes", "700")
    unquoted_records = [f"{i},cable" for i in range(9)]
    leading_records = [
        '1,5" card',
        '2,"a,b"',
        '3,"two\nlines"',
        *unquoted_records,
        '4,7" card',
        '5,"open',
        "6,x",
        '7,"open too',
        "8,y",
    ]
    leading_records += ['9,"too long', *unquoted_records, 'to be one record"']
    fuzz_text = "".join(
        random.Random(1).choices(['"', '"', ",", "a", "\n", "\r\n", "\r"], k=2_000)
    )
    content = "\n".join(["a,b", *leading_records, fuzz_text])
    expected = [
        row.record for row in parse_files(spark, ("raw_products", content)).collect()
    ]
    assert expected[1 : len(leading_records) + 1] == leading_records

    (tmp_path / "small.csv").write_bytes(content.encode())
    (tmp_path / "large.csv").write_bytes(b"\n" + content.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    actual_df = read_csv_records(
        spark, str(tmp_path), whole_file_bytes=len(content)
    ).select("file_id", "record")
    assert_same_rows(
        actual_df,
        [
            (f"file:{path}", record)
            for path in tmp_path.iterdir()
            for record in expected
        ],
    )


def test_numeric_casts_accept_only_plain_decimal_notation(spark):
    expected = {
        "7": (7, Decimal("7.00")),
        "-007": (-7, Decimal("-7.00")),
        "1.005": (None, Decimal("1.01")),
        "-1.005": (None, Decimal("-1.01")),
        "0." + "4" * 60: (None, Decimal("0.44")),
        "9223372036854775807": (2**63 - 1, None),
        "9999999999999999.995": (None, None),
        **dict.fromkeys(
            ["9" * 50, "+1", " 1", "1e3", "1.", ".5", "NaN", "12,50", "٣", "1\n"],
            (None, None),
        ),
    }
    content = "\n".join(
        [PAYMENT_HEADER, *(f'"{text}","{text}",,,"{text}"' for text in expected)]
    )
    validated_df = validate_records(parse_files(spark, ("raw_payments", content)))
    typed_rows = build_typed_table(validated_df, "raw_payments").collect()
    assert {
        row.order_id: (row.payment_sequential, row.payment_value) for row in typed_rows
    } == expected
    n_failed_casts = sum(value is None for pair in expected.values() for value in pair)
    assert_same_rows(
        file_accounts(validated_df),
        [(0, "raw_payments", "loaded", 17, 0, 34, n_failed_casts)],
    )


def test_rejected_records_are_quarantined_with_reason(spark):
    files = [
        f"{PAYMENT_HEADER}\no1,1,card,1\no2,1,card,1,5",
        "order_ref,payment_value\no3,5",
        "",
    ]
    assert_same_rows(
        build_quarantine(
            validate_records(
                parse_files(spark, *(("raw_payments", text) for text in files))
            )
        ).drop("table_name"),
        [
            (0, "4 fields instead of 5", "o1,1,card,1"),
            (
                1,
                "header lacks order_id, payment_sequential, payment_type, payment_installments",
                None,
            ),
            (
                1,
                "header lacks order_id, payment_sequential, payment_type, payment_installments",
                "o3,5",
            ),
            (2, "no header", None),
        ],
    )


def test_extra_columns_are_preserved_regardless_of_order(spark):
    files = [
        f"b,{PAYMENT_HEADER},a\ny,o1,1,card,1,5,x\n,o2,1,card,1,5,",
        f"a,b,{PAYMENT_HEADER}\nx,y,o3,1,card,1,5",
    ]
    typed_df = build_typed_table(
        validate_records(
            parse_files(spark, *(("raw_payments", text) for text in files))
        ),
        "raw_payments",
    )
    extra_columns = dict(typed_df.select("order_id", "extra_columns").collect())
    assert extra_columns == {
        "o1": '{"a":"x","b":"y"}',
        "o2": None,
        "o3": '{"a":"x","b":"y"}',
    }


def test_infers_table_from_filename_prefix_and_rejects_unrecognized_files(
    spark, tmp_path
):
    content = f"{PAYMENT_HEADER}\no1,1,card,1,5\n"
    (tmp_path / "raw_payments-monday.csv.gz").write_bytes(
        gzip.compress(content.encode())
    )
    for filename in (
        "raw_payments.csv",
        "raw_payments-2.CSV",
        "stray.csv",
        "raw_payments.txt",
    ):
        (tmp_path / filename).write_text(content)
    validated_df = materialize(
        validate_records(read_csv_records(spark, str(tmp_path))),
        partition_by=VALIDATED_PARTITION_COLUMNS,
    )
    assert_same_rows(
        file_accounts(validated_df).select("table_name", "status", "n_accepted"),
        [("raw_payments", "loaded", 1)] * 3 + [(None, "rejected", 0)] * 2,
    )
    assert {row.reason for row in build_quarantine(validated_df).collect()} == {
        "unknown table",
        "not a CSV file",
    }


def test_infers_table_from_export_filename(spark, tmp_path):
    expected_tables = {
        "shop_orders_2024.csv": "raw_orders",
        "shop_order_items_2024.csv": "raw_order_items",
        "shop_order_reviews_2024.csv": "raw_reviews",
        "customers.csv": "raw_customers",
        "raw_payments/for_orders_1.csv": "raw_payments",
        "backorders.csv": None,
    }
    (tmp_path / "raw_payments").mkdir()
    for filename in expected_tables:
        (tmp_path / filename).write_text("a,b")
    records = read_csv_records(spark, str(tmp_path)).collect()
    assert {
        row.file_id.removeprefix(f"file:{tmp_path}/"): row.table_name for row in records
    } == expected_tables


def test_directory_and_table_sources_produce_same_master_orders(
    spark, messy_shop, tmp_path
):
    load_csv_files(spark, messy_shop, str(tmp_path / "typed"))
    from_table_df = master_orders(spark, str(tmp_path / "typed"))
    from_dir_df = clean_csv_folder(
        spark,
        write_csv_files(tmp_path / "in", make_messy_files()),
        str(tmp_path / "out"),
    )
    assert from_dir_df.count() > 500
    assert_same_rows(from_dir_df, from_table_df)
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() > 0
