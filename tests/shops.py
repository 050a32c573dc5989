"""Input tables for the tests. All customers, orders, reviews and corrupted values are synthetic."""

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from repeatlens.schemas import INPUT_TABLES, RAW_TABLES
from tests.trees import make_random_nodes

Tables = Mapping[str, Sequence[tuple]]

EDGE_CASE_TEXTS = (
    "plain",
    " padded ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    'back\\"slash\\',
    "two\nlines",
    "blank\n\nline\n",
    "windows\r\nline",
    "lone\rreturn",
    "tab\there",
    "#hash",
    "cafe\u0301 🙂",
    "null",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "pending",
    "2024-05-01",
    "2024-05-01T10:00:00",
    "2024-5-1 10:00:00",
    " 2024-05-01 10:00:00",
    "2024-05-01 10:00:00\n",
    "2024-05-01 10:00:00.5",
    "2023-02-29 10:00:00",
    "2024-05-01 24:00:00",
    "2024-05-01 23:59:60",
    "0000-01-01 00:00:00",
)
THRESHOLDS = {
    "avg_order_value": [0, 80, 150, 260],
    "avg_review_score": [1, 2.5, 3, 4],
    "tenure_days": [30, 90, 200, 300],
    "avg_items_per_order": [1, 1.5, 2],
    "avg_freight": [10, 25, 40],
}


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(INPUT_TABLES[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty, and short rows are padded with nulls."""
    for table_name in INPUT_TABLES:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def small_shop() -> Tables:
    """Return a dataset small enough to verify every result by hand."""
    customer_id_map = {
        "c1": "u1",
        "c2": "u1",
        "c3": "u2",
        "c4": "u3",
        "c5": "u4",
        "c6": "u5",
        "c7": "u6",
        "c9": "u7",
    }
    items = [
        ("o1", 1, "p1", "50.00", "5.00"),
        ("o1", 1, "p1", "50.00", "5.00"),
        ("o1", 2, "p2", "30.00", "3.00"),
        ("o2", 1, "p1", "100.00", "12.50"),
        ("o3", 1, "p2", "200.00", "20.00"),
        ("o7", 1, "p1", "40.00", "10.00"),
        ("o8", 1, "p1", "10.00", "1.00"),
        ("o9", 1, "p2", "300.00", "30.00"),
    ]
    payments = [
        ("o1", 1, 44),
        ("o1", 2, 44),
        ("o1", 2, 44),
        ("o2", 1, 112.5),
        ("o3", 1, 220),
        ("o7", 1, 50),
    ]
    payments += [("o8", 1, 11), ("o9", 1, 330)]
    reviews = [
        ("o1", 5),
        ("o2", 4),
        ("o3", 1),
        ("o3", 3),
        ("o5", 1),
        ("o7", None),
        ("o9", 5),
    ]
    return {
        "raw_customers": list(customer_id_map.items()),
        "raw_orders": [
            ("o1", "c1", "delivered", "2018-01-01 23:00:00"),
            ("o1", "c1", "delivered", "2018-01-01 23:00:00"),
            ("o2", "c2", "delivered", "2018-03-01 10:00:00"),
            ("o3", "c3", "delivered", "2018-02-10 12:00:00"),
            ("o4", "c4", "delivered", "2018-02-20 09:00:00"),
            ("o5", "c5", "canceled", "2018-04-01 08:00:00"),
            ("o6", "c6", "delivered", "not-a-date"),
            ("o7", "c7", "delivered", "2018-03-05 18:30:00"),
            ("o8", "c8", "delivered", "2018-03-10 06:00:00"),
            ("o9", "c9", "delivered", "2018-01-15 06:00:00"),
        ],
        "raw_order_items": [
            (*item, None, None, Decimal(price), Decimal(freight))
            for *item, price, freight in items
        ],
        "raw_payments": [
            (order_id, sequence, "card", 1, Decimal(value))
            for order_id, sequence, value in payments
        ],
        "raw_reviews": [(f"r{i}", *review) for i, review in enumerate(reviews)],
        "raw_products": [("p1", "toys"), ("p2", None)],
        "model_nodes": [
            (0, 0, "avg_review_score", 3.0, 1, 2, True, 0.0, 100.0, "repeat"),
            (0, 1, "leaf", 0.0, -1, -1, False, -1.0, 40.0, "repeat"),
            (0, 2, "avg_freight", 15.0, 3, 4, True, 0.0, 60.0, "repeat"),
            (0, 3, "leaf", 0.0, -1, -1, False, 1.0, 45.0, "repeat"),
            (0, 4, "leaf", 0.0, -1, -1, False, -0.2, 15.0, "repeat"),
        ],
    }


def messy_shop(seed: int = 7) -> Tables:
    """Generate data with nulls in every column, duplicate rows and keys, orphans, refunds and hot keys (1/3 of rows)."""
    rng = random.Random(seed)

    def random_key(prefix: str, cardinality: int, hot_key: int | None = None) -> str:
        return f"{prefix}{hot_key if hot_key is not None and rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def random_timestamp() -> str | None:
        timestamp = datetime(2024, 1, 1) + timedelta(
            hours=rng.randrange(24 * 366), minutes=30
        )
        return rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.1 else str(timestamp)

    def random_amount(low: int, high: int) -> Decimal:
        return Decimal(rng.randint(100 * low, 100 * high)) / 100

    def make_rows(n_rows: int, row_factory) -> list[tuple]:
        rows = [
            tuple(None if rng.random() < 0.04 else value for value in row_factory())
            for _ in range(n_rows)
        ]
        return rng.sample(rows + rng.sample(rows, n_rows // 10), n_rows + n_rows // 10)

    def random_text() -> str:
        return rng.choice(["", *EDGE_CASE_TEXTS])

    def random_small_int() -> int:
        return rng.randint(1, 3)

    statuses = ["delivered"] * 20 + ["Delivered", "delivered ", "canceled", ""]
    scores = [1.0, 2.0, 3.0, 4.0, 5.0, math.nan]
    raw_tables = {
        "raw_orders": make_rows(
            500,
            lambda: (
                random_key("o", 900),
                random_key("c", 400, 0),
                rng.choice(statuses),
                random_timestamp(),
                random_timestamp(),
            ),
        ),
        "raw_customers": make_rows(
            600,
            lambda: (
                random_key("c", 400, 1),
                random_key(rng.choice("uU"), 150),
                "01000",
                random_text(),
                "XA",
            ),
        ),
        "raw_order_items": make_rows(
            1500,
            lambda: (
                random_key("o", 900, 2),
                random_small_int(),
                random_key("p", 30, 0),
                "s",
                random_timestamp(),
                random_amount(1, 200),
                random_amount(0, 30),
            ),
        ),
        "raw_payments": make_rows(
            1500,
            lambda: (
                random_key("o", 900, 3),
                random_small_int(),
                "card",
                random_small_int(),
                random_amount(-40, 300),
            ),
        ),
        "raw_reviews": make_rows(
            900,
            lambda: (
                random_key("r", 900),
                random_key("o", 900, 4),
                rng.choice(scores),
                random_text(),
                random_text(),
            ),
        ),
        "raw_products": make_rows(
            40,
            lambda: (
                random_key("p", 32),
                rng.choice(["toys", "Toys", "", "unknown"]),
                random_small_int(),
            ),
        ),
    }
    # The last timestamp falls in the daylight saving time gap.
    raw_tables["raw_orders"] += [
        ("o2", "c1", "delivered", "2024-06-01 12:00:00"),
        ("o4", "c0", "delivered", "2024-03-10 02:30:00"),
    ]
    raw_tables["raw_customers"] += [("c0", "reseller"), ("c5", "")]

    routes = ["customer", "retention_email"]
    requests = [
        (request_id, datetime(2025, 1, 1), rng.choice(routes), random_key("u", 200, 9))
        for request_id in range(150)
    ]
    requests += [
        (150, datetime(2025, 1, 1), "customer", None),
        (151, datetime(2025, 1, 1), "retention_email", None),
    ]
    clv_thresholds = {
        feature: thresholds
        for feature, thresholds in THRESHOLDS.items()
        if feature != "avg_order_value"
    }
    return {
        **raw_tables,
        "csv_files": _generate_csv_files(raw_tables, rng),
        "lookup_requests": requests + requests[::7],
        "model_nodes": [
            *(
                (*node, "repeat")
                for node in make_random_nodes(THRESHOLDS, trees=20, depth=4, seed=seed)
            ),
            *(
                (*node, "clv")
                for node in make_random_nodes(
                    clv_thresholds, trees=20, depth=3, seed=seed
                )
            ),
        ],
        **_generate_email_tables(random.Random(seed)),
    }


def _generate_email_tables(rng: random.Random) -> Tables:
    """Generate campaign sends and later orders at 10-day intervals to cover timestamp ties and window boundaries."""

    def random_customer_and_timestamp() -> tuple[str | None, datetime]:
        customer_id = rng.choice(
            [None, "u0", "u0", *(f"u{rng.randrange(150)}" for _ in range(4))]
        )
        return customer_id, datetime(2025, 2, 1) + timedelta(days=10 * rng.randrange(9))

    sends = [
        (
            i,
            *random_customer_and_timestamp(),
            rng.choice(["apology", "loyalty"]),
            rng.random() < 0.7,
        )
        for i in range(300)
    ]
    sends.append((300, "alone", datetime(2025, 2, 1), "general", True))
    statuses = ["delivered", "delivered", "Delivered", None]
    amounts = [None, Decimal("-5.00"), Decimal("19.90")]
    orders = [
        (i, *random_customer_and_timestamp(), rng.choice(statuses), rng.choice(amounts))
        for i in range(500)
    ]
    return {"campaign_sends": sends + sends[::9], "later_orders": orders + orders[::9]}


def _generate_csv_files(raw_tables: Tables, rng: random.Random) -> list[tuple]:
    """Serialize the raw tables as CSV files in varying dialects, including malformed and duplicate files."""
    contents = [
        ("raw_orders", ""),
        ("raw_payments", "\r\n\n"),
        ("raw_reviews", "review_id,order_ref\nr1,o1"),
    ]
    for table_name, rows in raw_tables.items():
        contents.append((table_name, ",".join(RAW_TABLES[table_name].names)))
        for start in range(0, len(rows), 200):
            header = [
                *RAW_TABLES[table_name].names,
                *rng.choice([[], ["export_batch"]]),
            ]
            rng.shuffle(header)
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(
                buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
            )
            writer.writerow(header)
            for row in rows[start : start + 200]:
                values = {
                    **dict(zip(RAW_TABLES[table_name].names, row)),
                    "export_batch": rng.choice(["", "b1"]),
                }
                fields = [
                    (
                        rng.choice(["12,50", "1e3"])
                        if rng.random() < 0.01
                        else values.get(column)
                    )
                    for column in header
                ]
                writer.writerow(
                    rng.choice([fields[:-1], [*fields, ""], []])
                    if rng.random() < 0.05
                    else fields
                )
            contents.append(
                (table_name, rng.choice(["", "\ufeff"]) + buffer.getvalue())
            )
    files = [
        (file_id, table_name, datetime(2025, 1, 1), content)
        for file_id, (table_name, content) in enumerate(contents)
    ]
    return files + files[::5]
