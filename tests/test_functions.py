"""Tests for column expressions: timestamps, numbers, strict JSON parsing and partition paths."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderlake.functions.json_text import (
    embedded_objects,
    is_json_object,
    parse_string_fields,
)
from orderlake.functions.numbers import parse_number, round_money, rounded_mean
from orderlake.functions.paths import partition_path
from orderlake.functions.times import (
    hour_start,
    month_start,
    parse_instant,
    utc_date,
    week_start,
)
from orderlake.sources.tables import create_inline_table
from orderlake.sources.writing import session_settings
from tests.rows import at, collect_dicts, parses_as_object


def apply(spark, column_fn, inputs, data_type="string") -> list:
    df = create_inline_table(
        spark, ({"value": value} for value in inputs), f"value {data_type}"
    )
    return [
        row["out"]
        for row in collect_dicts(df.select(column_fn(col("value")).alias("out")))
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_valid_timestamps_as_utc(either_mode):
    cases = {
        "2026-06-25": "2026-06-25T00:00:00",
        " 2026-06-25 10:00:00 ": "2026-06-25T10:00:00",
        "2026-06-25T23:30:00-03:00": "2026-06-26T02:30:00",
        "2026-06-25T10:00:00.1234569999Z": "2026-06-25T10:00:00.123456",
        "1969-12-31T23:59:59.5": "1969-12-31T23:59:59.5",
        "2028-02-29": "2028-02-29T00:00:00",
    }
    assert apply(either_mode, parse_instant, cases) == [
        at(text) for text in cases.values()
    ]


def test_parses_invalid_timestamps_as_null(either_mode):
    invalid = [
        None,
        "",
        "now",
        "2026",
        "2026-06",
        "10:00:00",
        "2026-02-29",
        "2026-06-25T10:00",
    ]
    invalid += [
        "2026-06-25T24:00:00",
        "2026-06-25T10:00:60",
        "2026-06-25T10:00:00+0200",
    ]
    invalid += [
        "2026-06-25T10:00:00.",
        "2026-06-25T10:00:00Z\n",
        "2026-06-25T10:00:00+25:00",
    ]
    assert apply(either_mode, parse_instant, invalid) == [None] * len(invalid)


def test_truncates_timestamps_in_utc(spark):
    timestamps = [at("2026-05-31T23:59:59.999999"), at("1969-12-31T23:30:00")]

    def truncate(column_fn):
        return apply(spark, column_fn, timestamps, "timestamp")

    assert truncate(utc_date) == [date(2026, 5, 31), date(1969, 12, 31)]
    assert truncate(hour_start) == [
        at("2026-05-31T23:00:00"),
        at("1969-12-31T23:00:00"),
    ]
    assert truncate(week_start) == [date(2026, 5, 25), date(1969, 12, 29)]
    assert truncate(month_start) == [date(2026, 5, 1), date(1969, 12, 1)]


def test_parse_number_accepts_only_finite_decimals(either_mode):
    valid = {" +3 ": 3, "-2.50": -2.5, "1e2": 100, ".5": 0.5, "5.": 5, "2E-1": 0.2}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "$5",
        "12,50",
        "1d",
        "0x1p3",
        "\t1",
    ]
    assert apply(either_mode, parse_number, valid) == list(valid.values())
    assert apply(either_mode, parse_number, invalid) == [None] * len(invalid)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(0, 10**9)), min_size=30))
def test_round_money_matches_decimal_arithmetic(spark, cases):
    products = [quantity * (thousandths / 1000) for quantity, thousandths in cases]
    exact_products = [
        quantity * Decimal(thousandths) / 1000 for quantity, thousandths in cases
    ]
    expected = [
        float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in exact_products
    ]
    assert apply(spark, round_money, products, "double") == expected


def test_round_money_preserves_extreme_values_and_avoids_negative_zero(spark):
    rounded = apply(spark, round_money, [1.7e308, None, -0.001, 0.0049999], "double")
    assert list(map(repr, rounded)) == ["1.7e+308", "None", "0.0", "0.0"]


@pytest.mark.parametrize(
    ("numbers", "mean"),
    [
        ([1] * 199 + [2], 1.01),
        ([-1] * 199 + [-2], -1.01),
        ([1, None, 2, 2], 1.67),
        ([None], None),
    ],
)
def test_mean_is_exact_and_rounds_half_away_from_zero(spark, numbers, mean):
    assert apply(spark, rounded_mean, numbers, "int") == [mean]


# Synthetic fragments; most combinations are intentionally malformed JSON.
FRAGMENTS = [
    "{",
    "}",
    "{}",
    "[",
    "]",
    ",",
    ":",
    " ",
    "\t",
    "\f",
    '"a"',
    '{"a":',
    "1",
    "01",
    "NaN",
]
FRAGMENTS += [
    "null",
    "'a'",
    '"',
    "\\",
    '{"b":[1,{"c":"}"}]}',
    '{"end_of_text":"0"}',
    "/**/",
]


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=4).map("".join), min_size=60)
)
def test_is_json_object_matches_strict_parser(spark, payloads):
    payloads = payloads + [f'{{"nested":{payload}}}' for payload in payloads]
    assert apply(spark, is_json_object, payloads) == list(
        map(parses_as_object, payloads)
    )


def test_is_json_object_returns_false_for_null(spark):
    assert apply(spark, is_json_object, [None]) == [False]


def test_parses_non_string_fields_as_json_text(spark):
    payload = '{"a": 17, "b": true, "c": [1], "d": null, "E": "case matters"}'
    [fields] = apply(
        spark, lambda column: parse_string_fields(column, "abcde"), [payload]
    )
    assert fields == {"a": "17", "b": "true", "c": "[1]", "d": None, "e": None}


def test_extracts_embedded_objects_verbatim(spark):
    object_json = '{"note": "} {", "n": 1e2}'
    # Synthetic malformed payloads.
    cases = {
        f" [ {object_json} ,{{}}] ": [object_json, "{}"],
        f"{object_json}\t{object_json}{{}}": [object_json, object_json, "{}"],
        **dict.fromkeys(
            ["[]", "[{},]", "[{} {}]", "[{},1]", "[{}][{}]", "{},{}", '{}{"a":'], []
        ),
        **dict.fromkeys(['{}{"a":NaN}', "{} x", "", None], []),
    }
    assert apply(spark, embedded_objects, cases) == list(cases.values())


@pytest.mark.parametrize("prefix", ["lake/gold", "lake/gold/", "lake/gold///"])
def test_partition_paths_are_zero_padded_and_have_no_double_slash(spark, prefix):
    days = [date(2027, 3, 9), date(2025, 11, 30), None]
    assert apply(spark, lambda day: partition_path(prefix, day), days, "date") == [
        "lake/gold/year=2027/month=03/day=09",
        "lake/gold/year=2025/month=11/day=30",
        None,
    ]
