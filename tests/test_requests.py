"""Tests for request validation. All request bodies, valid and malformed, are synthetic."""

import json
import math
import random
import re
from datetime import datetime

from creditloom.frames import create_local_df
from creditloom.plans.score import select_rejects, request_outcomes
from creditloom.schema import FIELDS_BY_NAME, REQUEST_SCHEMA
from creditloom.sources.requests import (
    check_requests,
    request_transactions,
    request_statuses,
)
from tests.support import SAMPLE_TRANSACTION, records, parse_utc

TRANSACTION_JSON = json.dumps(SAMPLE_TRANSACTION)
VALID_BODY = f'{{"transactions": [{TRANSACTION_JSON}]}}'


def with_members(text: str) -> str:
    """Return the valid request body with the JSON members ``text`` appended to its transaction."""
    return f'{{"transactions": [{TRANSACTION_JSON[:-1]}, {text}}}]}}'


def requests(spark, bodies):
    rows = [
        (request_id, parse_utc("2025-01-01"), body)
        for request_id, body in enumerate(bodies)
    ]
    return create_local_df(spark, rows, REQUEST_SCHEMA)


def check(spark, bodies):
    return check_requests(requests(spark, bodies))


def validate_bodies(spark, bodies) -> dict:
    rows = records(request_statuses(check(spark, bodies)), "request_id")
    columns = ("status", "transaction_count", "bad_fields")
    return {
        body: tuple(row[name] for name in columns) for body, row in zip(bodies, rows)
    }


def test_malformed_json_is_rejected_as_bad_json(spark):
    bodies = [
        *(
            None,
            "",
            " ",
            VALID_BODY[:-1],
            VALID_BODY + "x",
            VALID_BODY + VALID_BODY,
            VALID_BODY + ",1",
            VALID_BODY + "]",
            VALID_BODY + ",1]",
        ),
        *(
            VALID_BODY.replace('"', "'"),
            f'{{"transactions": [{TRANSACTION_JSON},]}}',
            "/**/" + VALID_BODY,
            "﻿" + VALID_BODY,
        ),
        *map(with_members, ['"Amount": NaN', '"x": Infinity', '"x": 01']),
        *map(with_members, ['"x": "\t"', r'"x": "\q"']),
    ]
    assert validate_bodies(spark, bodies) == dict.fromkeys(
        bodies, ("bad_json", None, "")
    )


def test_unexpected_json_structure_is_rejected_as_bad_shape(spark):
    values = [
        "null",
        "5",
        TRANSACTION_JSON,
        json.dumps(f"[{TRANSACTION_JSON}]"),
        f"[{TRANSACTION_JSON}, null]",
        f"[[{TRANSACTION_JSON}]]",
        '["x"]',
    ]
    bodies = [
        "null",
        "5",
        '"text"',
        "{}",
        f"[{VALID_BODY}]",
        VALID_BODY.replace('"trans', '"Trans'),
    ]
    bodies += [f'{{"transactions": {value}}}' for value in values]
    bodies.append(f'{{"transactions": [{TRANSACTION_JSON}], "transactions": 5}}')
    assert validate_bodies(spark, bodies) == dict.fromkeys(
        bodies, ("bad_shape", None, "")
    )


def test_invalid_field_names_are_deduplicated_and_sorted(spark):
    cases = {
        '"CountryCode": 7': "CountryCode",
        '"CustomerId": null': "CustomerId",
        '"CustomerId": {"a": "b"}, "ChannelId": ["app"]': "ChannelId,CustomerId",
        '"Value": true, "Amount": "1,5"': "Amount,Value",
        '"Amount": 1e999': "Amount",
        '"Amount": "NaN"': "Amount",
        '"FraudResult": 0.5': "FraudResult",
        '"FraudResult": 2147483648': "FraudResult",
        '"FraudResult": false, "PricingStrategy": 2': "FraudResult,PricingStrategy",
        '"TransactionStartTime": "2025-02-30"': "TransactionStartTime",
    }
    expected = {
        with_members(text): ("bad_fields", 1, names) for text, names in cases.items()
    }
    misspelt = TRANSACTION_JSON.replace("Amount", "amount")
    expected[f'{{"transactions": [{misspelt}, {TRANSACTION_JSON}, {misspelt}]}}'] = (
        "bad_fields",
        3,
        "Amount",
    )
    expected['{"transactions": []}'] = ("empty", 0, "")
    assert validate_bodies(spark, list(expected)) == expected


def test_valid_requests_preserve_field_values(spark):
    cases = {
        '"Amount": "abc", "Amount": " 1", "Amount": "-2.5e1"': {"amount": -25.0},
        '"Value": 12345678901234567890123456789012345678901': {
            "value": 1.2345678901234568e40
        },
        '"Value": 0.0000001': {"value": 1e-7},
        '"FraudResult": 1.0, "PricingStrategy": null': {
            "fraud_result": 1,
            "pricing_strategy": None,
        },
        '"FraudResult": "1", "amount": 3, "Extra": {"a": 1, "a": []}': {"amount": 10.0},
        r'"CustomerId": " é\n\"💳"': {"customer_id": ' é\n"\U0001f4b3'},
        '"CustomerId": "", "ChannelId": "null"': {
            "customer_id": "",
            "channel_id": "null",
        },
    }
    bodies = [f"\n {with_members(text)}\n" for text in cases]
    rows = records(request_transactions(check(spark, bodies)), "request_id")
    assert len(rows) == len(cases)
    for row, expected in zip(rows, cases.values()):
        assert {name: row[name] for name in expected} == expected
        assert (row["item_no"], row["country_code"]) == (1, "007")


def test_rejected_request_preserves_raw_body(spark):
    (reject,) = records(
        select_rejects(request_outcomes(requests(spark, [VALID_BODY, "{oops"])))
    )
    assert (reject["request_id"], reject["reason"], reject["body"]) == (
        1,
        "bad_json",
        "{oops",
    )


def test_duplicate_transactions_key_uses_last_value(spark):
    first_values = ["5", '"text"', "[1]", "[]", "null", '{"a": [{}]}', "[{}]"]
    bodies = [f'{{"transactions": {value}, {VALID_BODY[1:]}' for value in first_values]
    assert validate_bodies(spark, bodies) == dict.fromkeys(bodies, ("ok", 1, ""))


def test_json_injection_into_parser_wrapper_is_rejected(spark):
    bodies = [
        VALID_BODY + suffix
        for suffix in (',{"end":true}]}', ',"end"]}', '],"x":[1', ',"', ',"\\')
    ]
    assert validate_bodies(spark, bodies) == dict.fromkeys(
        bodies, ("bad_json", None, "")
    )


def is_valid_value(field, value) -> bool:
    if value is None:
        return not field.required
    if field.data_type == "string":
        return isinstance(value, str)
    if field.data_type == "timestamp":
        pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
        try:
            return bool(re.fullmatch(pattern, value) and datetime.fromisoformat(value))
        except (TypeError, ValueError):
            return False
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(value)):
        return False
    number = float(value)
    return number.is_integer() if field.data_type == "int" else math.isfinite(number)


def reference_validate_body(body: str) -> tuple:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "bad_json", None, ""
    items = document.get("transactions") if isinstance(document, dict) else None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return "bad_shape", None, ""
    bad_fields = [
        f.name
        for f in FIELDS_BY_NAME
        if not all(is_valid_value(f, i.get(f.name)) for i in items)
    ]
    return (
        "bad_fields" if bad_fields else "ok" if items else "empty",
        len(items),
        ",".join(bad_fields),
    )


def test_fuzzed_bodies_match_stdlib_reference_validator(spark):
    rng = random.Random(0)
    escaped_fields = {
        "CustomerId": 'a\\"b\\',
        "AccountId": ' é\n"',
        "Extra": [{"a": None}, True, -1.5],
    }
    valid_body = json.dumps(
        {"transactions": [SAMPLE_TRANSACTION | escaped_fields], "x": {}}
    )
    bodies = set()
    while len(bodies) < 3000:
        body = rng.choice(
            [valid_body, valid_body, '{"transactions": [{}, {}], "x": [""]}']
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            token = rng.choice([*'"\\{}[],: 1e-.', "", '""'])
            body = body[:offset] + token + body[offset + rng.randint(0, 2) :]
        bodies.add(body)
    bodies = sorted(bodies)
    assert validate_bodies(spark, bodies) == {
        body: reference_validate_body(body) for body in bodies
    }
    for row in records(request_transactions(check(spark, bodies))):
        (expected,) = json.loads(bodies[row["request_id"]])["transactions"]
        assert (row["customer_id"], row["account_id"]) == (
            expected["CustomerId"],
            expected["AccountId"],
        )
        assert row["amount"] == float(expected["Amount"])
