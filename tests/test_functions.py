"""Tests for the shared column expressions."""

import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_AMOUNTS
from tests.support import make_df
from tillwatch.functions import csv_fields, numbers, text, times


def apply(spark, expression, sql_type, values):
    df = make_df(spark, {"x": sql_type}, [(value,) for value in values])
    return df.select(expression).toArrow()[0].to_pylist()


def to_money(amount):
    if amount is None or not math.isfinite(amount) or abs(amount) >= 1e13:
        return None
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_cents_rounds_decimal_representation_half_up(spark):
    rng = random.Random(1)
    amounts = EDGE_CASE_AMOUNTS + [
        rng.randrange(-(10**digits), 10**digits) / 10**decimals
        for digits in range(1, 13)
        for decimals in (0, 2, 3, 5) * 20
    ]
    expected = [to_money(amount) for amount in amounts]
    cents = apply(spark, numbers.cents("x"), "double", amounts)
    assert apply(spark, numbers.money("x"), "double", amounts) == expected
    assert apply(spark, numbers.cents_as_money("x"), "bigint", cents) == expected


@pytest.mark.parametrize("amount", ["9999999999999.99", "-9999999999999.99", "-0.01"])
def test_sum_cents_is_exact_beyond_bigint_range(spark, amount):
    df = spark.range(30_000).select(F.lit(float(amount)).alias("amount"))
    total = (
        df.select(numbers.cents().alias("cents")).agg(numbers.sum_cents()).first()[0]
    )
    assert total == 30_000 * Decimal(amount)


def test_floor_div_rounds_down_across_bigint_range(spark):
    values = [-(2**63), -25, -24, -1, 0, 23, 24, 2**63 - 1]
    quotients = apply(spark, numbers.floor_div(F.col("x"), 24), "bigint", values)
    assert quotients == [value // 24 for value in values]


def test_strip_single_quotes_removes_one_quote_from_each_end(spark):
    cases = {
        "'007'": "007",
        "''a''": "'a'",
        "'": "",
        "''": "",
        "a'": "a",
        " 'a' ": " 'a' ",
    }
    cases |= {"a'\n": "a'\n", "'\U0001f4b3'": "\U0001f4b3", "": "", None: None}
    assert apply(spark, text.strip_single_quotes("x"), "string", cases) == list(
        cases.values()
    )


def test_stable_key_distinguishes_field_boundaries_nulls_and_empty_strings(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("null", "ab"),
        ('a","b', None),
    ]
    df = make_df(spark, {"x": "string", "y": "string"}, pairs)
    assert df.select(text.stable_key(F.col("x"), F.col("y"))).distinct().count() == len(
        pairs
    )


def test_ist_conversions_ignore_session_time_zone(session):
    timestamps = [
        datetime(2025, 3, 8, 21, 0, 0, 5, UTC),
        datetime(1969, 12, 31, 18, 29, 59, 7, UTC),
    ]
    assert apply(
        session, times.format_ist_timestamp("x"), "timestamp", [*timestamps, None]
    ) == [
        "2025-03-09 02:30:00.000005+05:30",
        "1969-12-31 23:59:59.000007+05:30",
        None,
    ]
    assert apply(
        session, times.format_ist_path_stamp("x"), "timestamp", timestamps[:1]
    ) == ["20250309_023000"]
    assert apply(session, times.ist_date("x"), "timestamp", timestamps[:1]) == [
        date(2025, 3, 9)
    ]


def test_split_record_enforces_strict_csv_quoting(spark):
    # The malformed lines are synthetic test data.
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ',"x"': ["", "x"],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
        'a,"open': None,
    }
    fields = F.transform(csv_fields.split_record(F.col("x")), csv_fields.unquote)
    assert apply(spark, fields, "string", cases) == list(cases.values())


@pytest.mark.parametrize(
    ("sql_type", "accepted"),
    [("bigint", {"34.0": 34, "-007": -7}), ("double", {"34.5": 34.5, "9" * 20: 1e20})],
)
def test_parse_value_accepts_only_plain_numbers(spark, sql_type, accepted):
    rejected = [
        "",
        " 7",
        "7 ",
        "+7",
        "1e3",
        "NaN",
        "12,50",
        ".5",
        "5.",
        "٣",
        "34.5",
        "9" * 20,
    ]
    cases = dict.fromkeys(rejected) | accepted
    parsed = apply(spark, csv_fields.parse_value(F.col("x"), sql_type), "string", cases)
    assert parsed == list(cases.values())
