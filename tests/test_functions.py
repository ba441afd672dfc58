"""Test scalar functions against exact Python arithmetic over the full range of the column types."""

import random
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.columns import array_literal, literal
from tallyhouse.functions.money import (
    amount,
    average,
    to_cents,
    chargeable_amount,
    from_cents,
    percent,
    pro_rata,
)
from tallyhouse.functions.text import match_key, strict_date
from tallyhouse.functions.times import hour_of

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, columns, *expressions):
    df = spark.createDataFrame(pa.table(columns)).selectExpr(*expressions)
    return [tuple(row) for row in df.collect()]


def round_to_cents(value):
    rounded = floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(rounded if value > 0 else -rounded).scaleb(-2)


def money(amounts_in_cents):
    return pa.array(
        [Decimal(value).scaleb(-2) for value in amounts_in_cents], pa.decimal128(12, 2)
    )


def test_cents_round_trip_is_lossless_at_all_magnitudes(spark):
    rng = random.Random(1)
    values = [
        10**12 - 1,
        1 - 10**12,
        *(
            rng.randint(1 - 10**exponent, 10**exponent - 1)
            for exponent in [*range(13)] * 300
        ),
    ]
    converted = evaluate(
        spark, {"x": money(values)}, to_cents("x"), f"{from_cents(to_cents('x'))} = x"
    )
    assert converted == [(value, True) for value in values]


def test_division_avoids_double_rounding_near_ties(spark):
    rng = random.Random(2)
    denominators = [
        20_000 * rng.randint(1, 10**exponent) for exponent in [*range(6)] * 50
    ]
    pairs = [
        (whole * (2 * rng.randint(-9999, 9999) + 1) // 20_000 + offset, whole)
        for whole in denominators
        for offset in (-1, 0, 1)
    ]
    columns = {
        "part": money(part for part, _ in pairs),
        "whole": money(whole for _, whole in pairs),
    }
    rounded = evaluate(
        spark,
        columns,
        percent("part", "whole"),
        average("100 * part", "whole"),
        amount(pro_rata("100", "part", "whole")),
    )
    assert rounded == [
        (round_to_cents(Fraction(100 * part, whole)),) * 3 for part, whole in pairs
    ]


def test_chargeable_amount_is_non_negative_and_preserves_nulls(spark):
    charges = evaluate(
        spark,
        {"x": [Decimal("-1"), Decimal("1.005"), None]},
        chargeable_amount("x"),
        percent("x", "0"),
    )
    assert charges == [(0, None), (Decimal("1.01"), None), (None, None)]


def parse_date_or_none(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


@few_examples
@given(
    st.lists(
        st.dates().map(str) | st.from_regex(r"\d{3,5}-[01]?\d-[0-3]\d"), min_size=20
    )
)
@example(
    [
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1900-02-29",
        "2024-02-29",
        "2023-01-01\n",
        "2023-01-1 ",
        "",
    ]
)
def test_strict_date_parses_only_valid_iso_dates(spark, texts):
    assert evaluate(spark, {"x": texts}, strict_date("x")) == [
        (parse_date_or_none(text),) for text in texts
    ]


@few_examples
@given(st.lists(st.text(), min_size=20))
@example(["it's", "back\\slash", "\\u0041", "100%", "two\nlines", "${spark.master}"])
def test_arbitrary_strings_round_trip_as_sql_literals(spark, texts):
    assert spark.range(1).selectExpr(array_literal(texts)).first()[0] == texts


def test_match_key_normalizes_only_ascii_case_and_spaces(spark):
    assert evaluate(spark, {"x": ["  AbÉ ", "\tA "]}, match_key("x")) == [
        ("abÉ",),
        ("\ta ",),
    ]


def test_hour_truncation_preserves_hour_in_dst_gap(spark):
    dst_gap_timestamp = literal(datetime(2024, 3, 10, 2, 30))
    assert spark.range(1).selectExpr(hour_of(dst_gap_timestamp)).first()[0] == datetime(
        2024, 3, 10, 2
    )
