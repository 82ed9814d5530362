"""A complete set of small test tables covering edge cases. All data is synthetic."""

import json
import math
import random
import shutil
from pathlib import Path

from creditloom.frames import create_local_df
from creditloom.schema import REQUEST_SCHEMA
from tests.support import (
    SAMPLE_TRANSACTION,
    deliveries,
    make_delivery,
    make_transaction,
    payments,
    parse_utc,
)

CUSTOMERS = ["agent"] * 8 + [
    "ann",
    "Ann",
    " ann",
    "bo",
    "cy",
    "di",
    "ed",
    "flo",
    "",
    "转",
    None,
]
CATEGORIES = [
    "loan",
    "Loan",
    "debit",
    "game",
    "café",
    "café",
    'a,"b"=c',
    "",
    "missing",
    None,
]
CHANNELS = ["app", "web", " web", "\U0001f4b3", "Ａ", None]
AMOUNTS = [math.nan, None, 0.0, -0.0, 0.01, 5.0, 5.0, -20.5, 12.25, 130.0, 999.75, -1e6]
TIMES = [
    None,
    "1969-12-31T23:59:59.999999",
    "2024-01-31T23:59:59.999999",
    "2024-02-29T18:15:00",
    "2024-12-31T23:30:00",
    "2025-01-01T00:00:00",
    "2025-01-15T01:00:00",
    "2025-01-31T12:00:00",
]
LINES_SCHEMA = "upload_id bigint, line_no int, line string"


def random_payment_fields(rng: random.Random) -> dict:
    return {
        "customer": rng.choice(CUSTOMERS),
        "time": rng.choice(TIMES),
        "amount": rng.choice(AMOUNTS),
        "value": rng.choice(AMOUNTS),
        "account_id": rng.choice(["A1", "A2", "A3", "unlisted", None]),
        "product_category": rng.choice(CATEGORIES),
        "channel_id": rng.choice(CHANNELS),
    }


def history_rows() -> list[dict]:
    rng = random.Random(1)
    rows = [
        make_transaction(
            transaction_id=f"T{rng.randrange(120)}",
            fraud_result=rng.choice([0, 0, 1, None]),
            **random_payment_fields(rng),
        )
        for _ in range(150)
    ]
    null_fields = {"value": None, "product_category": None, "channel_id": None}
    return [
        *rows,
        *rows[:10],
        make_transaction(
            "nothing known", None, None, transaction_id="blank", **null_fields
        ),
        make_transaction("moves away", transaction_id="moved"),
        make_transaction(None, "2025-02-03T04:00:00", transaction_id="latest"),
    ]


def feed_rows() -> list[dict]:
    rng = random.Random(2)
    rows = []
    for delivery_no in range(80):
        received_at = f"2025-02-0{rng.randint(1, 3)}"
        transaction_id = f"T{rng.randrange(90, 150)}"
        rows.append(
            make_delivery(
                delivery_no, received_at, transaction_id, **random_payment_fields(rng)
            )
        )
    return [
        *rows,
        make_delivery(
            99, "2025-02-05", "moved", "newcomer", "2025-02-09", channel_id="new"
        ),
    ]


def random_request_transaction(rng: random.Random) -> dict:
    return SAMPLE_TRANSACTION | {
        "CustomerId": rng.choice(["ann", " ann ", 'b,"o"']),
        "ProductCategory": rng.choice(CATEGORIES[:7]),
        "Amount": rng.choice([1.5, "-2e1", 300, "7"]),
        "TransactionStartTime": rng.choice(
            ["2025-01-02", "2025-01-01 23:59:59.5", "2025-02-01T01:00:00+03:00"]
        ),
    }


def request_rows() -> list[tuple]:
    rng = random.Random(3)
    bodies = [
        None,
        "",
        "[]",
        '{"transactions": []}',
        '{"transactions": [null]}',
        '{"transac',
    ]
    for i in range(20):
        transactions = [
            random_request_transaction(rng) for _ in range(rng.randint(1, 6))
        ]
        if i % 5 == 0:
            transactions[-1] |= {"CountryCode": 7, "TransactionStartTime": "2025-02-30"}
        bodies.append(json.dumps({"transactions": transactions}))
    rows = [
        (idx, parse_utc(f"2025-01-1{idx % 4}T23:30:00"), body)
        for idx, body in enumerate(bodies)
    ]
    return rows + rows[::3]


def upload_rows() -> list[tuple]:
    rng = random.Random(4)

    def to_csv_line(values) -> str:
        return ",".join('"' + str(value).replace('"', '""') + '"' for value in values)

    names = list(SAMPLE_TRANSACTION)
    headers = [names, names[::-1], names[:12], [name.lower() for name in names]]
    rows = [
        (8, 1, to_csv_line(names)),
        (9, 2, to_csv_line(SAMPLE_TRANSACTION.values())),
    ]
    for upload_id, header in enumerate(headers):
        well_formed = [
            to_csv_line(random_request_transaction(rng).get(name) for name in header)
            for _ in range(6)
        ]
        edge_cases = [
            "",
            well_formed[0],
            well_formed[1][:-1],
            well_formed[2] + ",",
            to_csv_line(header),
        ]
        lines = [",".join(header), *well_formed, *edge_cases]
        rows += [(upload_id, line_no, text) for line_no, text in enumerate(lines, 1)]
    return rows


def write_edge_case_tables(
    spark, output_dir: Path, release_dir: str, empty: bool = False
) -> str:
    """Write the tables (schema only if ``empty``) and copy a saved release alongside them."""
    tables = {
        "payments": payments(spark, history_rows()),
        "new_payments": deliveries(spark, feed_rows()),
        "api_requests": create_local_df(spark, request_rows(), REQUEST_SCHEMA),
        "upload_lines": create_local_df(spark, upload_rows(), LINES_SCHEMA),
        "registrations": create_local_df(
            spark,
            [
                ("ann", parse_utc("2020-01-01"), 599),
                ("bo", parse_utc("2026-01-01"), 600),
                ("agent", None, None),
            ],
            "customer_id string, registered_at timestamp, basic_score int",
        ),
        "bank_cards": create_local_df(
            spark,
            [
                ("A1", "ann", "credit"),
                ("A2", "ann", "Credit"),
                ("A3", "stranger", None),
            ],
            "account_id string, customer_id string, card_type string",
        ),
        "default_labels": create_local_df(
            spark,
            [
                ("ann", True),
                ("bo", False),
                ("cy", None),
                ("di", False),
                ("stranger", True),
            ],
            "customer_id string, defaulted boolean",
        ),
    }
    for name, table in tables.items():
        (table.limit(0) if empty else table).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    for release_file in Path(release_dir).glob("saved_*.parquet"):
        shutil.copyfile(release_file, output_dir / release_file.name)
    return str(output_dir)
