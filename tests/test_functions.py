import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.functions import policy
from creditloom.functions.csv_text import split_fields
from creditloom.functions.numbers import parse_decimal, parse_integer, sigmoid
from creditloom.functions.times import elapsed_days, as_timestamp, parse_time
from tests.support import records, parse_utc


def apply_column_function(spark, function, values, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return {
        row["x"]: row["y"] for row in records(df.withColumn("y", function(F.col("x"))))
    }


def test_parse_time_converts_supported_formats_to_utc(spark):
    expected = {
        "2024-02-29": parse_utc("2024-02-29"),
        "2024-03-10 02:30:00": parse_utc("2024-03-10T02:30:00"),
        "2024-03-10T02:30:00Z": parse_utc("2024-03-10T02:30:00"),
        "2024-11-15T02:18:49+03:00": parse_utc("2024-11-14T23:18:49"),
        "2024-11-15 02:18:49-00:30": parse_utc("2024-11-15T02:48:49"),
        "2024-11-15T00:00:00+23:59": parse_utc("2024-11-14T00:01:00"),
        "2024-11-15T02:18:49.1": parse_utc("2024-11-15T02:18:49.100000"),
        "2024-11-15T02:18:49.999999999999-01:00": parse_utc(
            "2024-11-15T03:18:49.999999"
        ),
        "9999-12-31T23:59:59Z": parse_utc("9999-12-31T23:59:59"),
    }
    assert apply_column_function(spark, parse_time, expected) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid = [
        *(
            "",
            "2024",
            "2024-1-5",
            "2023-02-29",
            "2024-13-01",
            "0000-01-01",
            "2024-01-05Z",
            None,
        ),
        *(
            " 2024-01-05",
            "2024-01-05 ",
            "2024-01-05\n",
            "2024-01-05T10:00",
            "2024-01-05t10:00:00",
        ),
        *(
            "2024-01-05T24:00:00",
            "2024-01-05T10:00:60",
            "2024-01-05T10:00:00.",
            "２０２４-01-05",
        ),
        *(
            "2024-01-05T10:00:00+0300",
            "2024-01-05T10:00:00 Z",
            "2024-01-05T10:00:00+24:00",
            "now",
        ),
    ]
    assert apply_column_function(spark, parse_time, invalid) == dict.fromkeys(invalid)


@pytest.mark.parametrize(
    "end", ["2025-01-10", "2025-01-10T03:00:00+03:00", datetime(2025, 1, 10)]
)
def test_elapsed_days_floors_partial_days(spark, end):
    expected = {
        "2025-01-03T10:00:00": 6,
        "2025-01-09T00:00:00.000001": 0,
        "2025-01-09": 1,
        "2025-01-10T01:00:00": -1,
    }
    assert (
        apply_column_function(
            spark, lambda x: elapsed_days(parse_time(x), as_timestamp(end)), expected
        )
        == expected
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "007.50": 7.5, "1E-2": 0.01}
    invalid = [
        "",
        " 1",
        "1\n",
        "1,5",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "--1",
        ".",
        "1e",
    ]
    assert apply_column_function(
        spark, parse_decimal, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_integer_accepts_only_32_bit_integers(spark):
    valid = {"0": 0, "+01": 1, "-2147483648": -(2**31)}
    invalid = ["2147483648", "1.0", " 1", "yes", ""]
    assert apply_column_function(
        spark, parse_integer, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_sigmoid_saturates(spark):
    assert apply_column_function(spark, sigmoid, [-1e6, 0.0, 1e6], "double") == {
        -1e6: 0.0,
        0.0: 0.5,
        1e6: 1.0,
    }


def reference_split_csv_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('a," ', repeat=size)
    ]
    assert apply_column_function(spark, split_fields, lines) == {
        line: reference_split_csv_line(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'x""' * 200_000 + '",y', '"a",' * 100_000, '"' + "open," * 100_000]
    assert apply_column_function(spark, split_fields, lines) == {
        line: reference_split_csv_line(line) for line in lines
    }


def test_decisions_at_risk_band_boundaries(spark):
    def build_decision(p):
        limit = policy.recommended_limit(p, F.lit(150.0))
        return F.struct(policy.credit_score(p), policy.risk_band(p), limit)

    expected = {
        0.0: [850, "Low", 1500.0],
        0.1: [795, "Low", 1350.0],
        0.2: [740, "Medium", 1200.0],
        0.25: [712, "Medium", 1125.0],
        0.5: [575, "High", 750.0],
        0.9: [355, "High", 500.0],
        1.0: [300, "High", 500.0],
        None: [None, None, None],
    }
    actual = apply_column_function(spark, build_decision, expected, "double")
    assert {p: list(decision.values()) for p, decision in actual.items()} == expected
