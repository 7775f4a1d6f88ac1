from datetime import UTC, date, datetime

from pyspark.sql.functions import col, lit, struct, unix_seconds
from pyspark.sql.types import StructType

from martloom.functions.dates import DateRange, local_date, local_hour
from martloom.functions.parsing import (
    parse_date,
    parse_timestamp,
    parse_json_number,
    parse_json_object,
    parse_number,
)
from martloom.functions.ratios import change_pct, percent, rounded, round_for_comparison
from martloom.functions.rules import bucketize, first_match, matching_labels
from martloom.functions.text import strip
from tests.builders import TODAY, make_dataframe


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    """Assert that the expression over column ``x`` maps each key of ``cases`` to its value."""
    results = (
        make_dataframe(spark, f"x {data_type}", [(value,) for value in cases])
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (value for (value,) in results), strict=True)) == cases


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "n/a", "1e3", " 5", "5\n", "+5", ".5", "NaN"]
    )
    assert_expression_results(
        spark, parse_number("x"), {"3.7": 3.7, "-2": -2.0} | invalid_cases
    )
    assert_expression_results(
        spark,
        parse_number("x", "bigint"),
        {"3.99999999999": 3, "-3.7": -3, "9" * 30: None} | invalid_cases,
    )


def test_parses_unquoted_json_numbers_of_any_magnitude(spark):
    number = parse_json_number(
        parse_json_object("x", StructType.fromDDL("n string"))["n"]
    )
    assert_expression_results(
        spark,
        number,
        {'{"n": 12345678.5}': 12345678.5, '{"n": 0.00001}': 0.00001, '{"n": "7"}': 7.0},
    )


def test_payload_must_be_exactly_one_json_object(spark):
    # Synthetic payloads, deliberately malformed for this test.
    malformed = [
        None,
        "",
        "null",
        '{"n": "1"',
        '{"n": "1"} x',
        '[{"n": "1"}]',
        "{}{}",
        "{},{}",
        "<html>",
    ]
    malformed += [
        '{"n": "1"}] junk',
        '{"n": "1"}]',
        '{}, {"_seal": "0"}]',
        '"text"',
        "7",
    ]
    parsed = parse_json_object("x", StructType.fromDDL("n string"))
    assert_expression_results(
        spark,
        parsed.isNotNull(),
        {' {"n": "1", "new": []}\n': True, "{}": True}
        | dict.fromkeys(malformed, False),
    )


def test_parses_dates_and_timestamps(spark):
    invalid_cases = dict.fromkeys(
        ["2025-06-31", "2025-6-1", "2025", "0000-01-01", "soon", ""]
    )
    assert_expression_results(
        spark,
        parse_date("x"),
        {"2024-02-29": date(2024, 2, 29), "2025-06-01T00:00:00Z": None} | invalid_cases,
    )
    equivalent_timestamps = [
        "1970-01-02",
        "1970-01-02T00:00:00Z",
        "1970-01-02T09:00:00+0900",
        "1970-01-01T19:00:00-05:00",
    ]
    assert_expression_results(
        spark,
        unix_seconds(parse_timestamp("x")),
        dict.fromkeys(equivalent_timestamps, 86400) | invalid_cases,
    )


def test_local_date_rolls_over_at_local_midnight(spark):
    cases = {
        datetime(2025, 6, 29, 14, 59, 59, 999_999, UTC): (date(2025, 6, 29), 23),
        datetime(2025, 6, 29, 15, tzinfo=UTC): (date(2025, 6, 30), 0),
    }
    assert_expression_results(
        spark,
        struct(local_date("x", "Asia/Seoul"), local_hour("x", "Asia/Seoul")),
        cases,
        "timestamp",
    )


def test_date_range_bounds_are_inclusive(spark):
    cases = {
        date(2025, 6, 23): False,
        date(2025, 6, 24): True,
        date(2025, 6, 30): True,
        TODAY: False,
    }
    assert_expression_results(
        spark, DateRange.through_yesterday(TODAY, 7).holds("x"), cases, "date"
    )
    assert_expression_results(
        spark,
        DateRange.through_today(TODAY, 7).holds("x"),
        cases | {TODAY: True},
        "date",
    )


def test_rounded_rate_change_equals_threshold_exactly(spark):
    change = change_pct(percent(lit(3), "x"), percent(lit(4), "x"))
    assert_expression_results(
        spark, round_for_comparison(change), dict.fromkeys(range(7, 400), -25.0), "int"
    )


def test_round_for_comparison_removes_float_error_and_keeps_real_differences(spark):
    cases = {
        30_000_000.1 + 0.1: 30_000_000.2,
        4.9999999997: 4.9999999997,
        0.1 + 0.2 - 0.3: 0,
        2.0**52 + 1: 2.0**52 + 1,
    }
    assert_expression_results(
        spark, round_for_comparison("x"), cases | {None: None}, "double"
    )


def test_halves_round_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        0.125: "0.13",
        1.0049: "1.0",
        -0.001: "0.0",
        1e12 + 1: "1.000000000001E12",
    }
    assert_expression_results(
        spark, rounded("x", 2).cast("string"), cases | {None: None}, "double"
    )


def test_rules_never_match_null(spark):
    assert_expression_results(
        spark,
        bucketize("x", {"low": 1, "high": 5}, "none"),
        {None: "none", 0.9: "none", 1: "low", 5: "high"},
        "double",
    )
    assert_expression_results(
        spark,
        matching_labels({"b": col("x") > 1, "a": col("x") > 0}),
        {None: [], 1: ["a"], 2: ["b", "a"]},
        "int",
    )
    assert_expression_results(
        spark,
        struct(first_match([], "other"), matching_labels({})),
        {1: ("other", [])},
        "int",
    )


def test_strip_removes_all_surrounding_whitespace(spark):
    assert_expression_results(spark, strip(col("x")), {" \ta  b　\n": "a  b", " ": ""})
