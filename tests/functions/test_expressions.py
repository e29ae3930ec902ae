"""Edge-case tests for column expressions. All values are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col, lit

from starworks.functions.amounts import sum_money, ratio, sum_units
from starworks.functions.dates import (
    ceil_to_day,
    parse_day,
    timestamp_ntz_literal,
    week_start,
)
from starworks.functions.json_text import extract_object_keys, extract_string_field
from starworks.functions.text import normalize_text, email_domain, full_name
from tests.helpers import multiset, make_df, collect_rows


def assert_expression_results(spark, data_type, expression, cases):
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert dict(input_df.select("x", expression).collect()) == cases


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31", "2022-09-11"]
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-13-01",
        "2024-00-10",
        "0000-01-01",
        "2024-1-02",
        "2024",
    ]
    invalid += [
        " 2024-01-02",
        "2024-01-02\n",
        "2024-01-2 ",
        "2024-01-2T",
        "2024-01-02 10:00",
    ]
    invalid += [
        "02/01/2024",
        "+024-01-02",
        "-001-01-02",
        "12024-1-02",
        "２０２４-01-02",
    ]
    cases = {text: date.fromisoformat(text) for text in valid} | dict.fromkeys(invalid)
    assert_expression_results(spark, "string", parse_day("x"), cases)


def test_ceil_to_day_rounds_up_except_at_midnight(spark):
    cases = {
        datetime(2024, 3, 1): date(2024, 3, 1),
        datetime(2024, 3, 1, 0, 0, 0, 1): date(2024, 3, 2),
        None: None,
    }
    assert_expression_results(spark, "timestamp_ntz", ceil_to_day("x"), cases)


def test_weeks_start_on_monday(spark):
    cases = {date(2024, 1, 7): date(2024, 1, 1), date(2024, 1, 8): date(2024, 1, 8)}
    assert_expression_results(spark, "date", week_start("x"), cases)


def test_timestamp_ntz_literal_preserves_naive_and_converts_aware_to_utc(spark):
    naive_in_dst_gap = datetime(2022, 9, 11)
    tz_aware = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    row = (
        spark.range(1)
        .select(
            timestamp_ntz_literal(naive_in_dst_gap), timestamp_ntz_literal(tz_aware)
        )
        .first()
    )
    assert tuple(row) == (naive_in_dst_gap, datetime(2024, 1, 1))


def test_email_domain_returns_second_segment(spark):
    cases = {
        "a@X.example ": "X.example ",
        "a@b@c@d": "b",
        "a@": "",
        "plain": None,
        None: None,
    }
    assert_expression_results(spark, "string", email_domain("x"), cases)


def test_full_name_propagates_nulls(spark):
    assert_expression_results(
        spark, "string", full_name(lit("A"), "x"), {"B": "A B", "": "A ", None: None}
    )


def test_normalize_text_only_lowercases_and_trims_spaces(spark):
    cases = {" Élan Co ": "élan co", "\tA": "\ta", "  ": None, None: None}
    assert_expression_results(spark, "string", normalize_text("x"), cases)


def test_all_null_sums_are_zero_and_division_by_zero_is_null(spark):
    nulls_df = make_df(spark, "amount decimal(12,2), units int", [(None, None)])
    totals_df = nulls_df.agg(
        sum_money("amount"), sum_units("units"), ratio(lit(1), sum_units("units"))
    )
    assert collect_rows(totals_df) == multiset((Decimal(0), 0, None))


def test_extract_object_keys_requires_single_valid_json_object(spark):
    valid_cases = {
        "{}": [],
        ' {"a": null, "A": {"b": 1}} ': ["a", "A"],
        '{"a": 1, "a": 2}': ["a"],
        '{"\\u00e9.x": [1]}': ["é.x"],
    }
    invalid = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1',
    ]
    invalid += ['{"a":1} x', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}{}', '{"a":1,}']
    assert_expression_results(
        spark,
        "string",
        extract_object_keys(col("x")),
        valid_cases | dict.fromkeys(invalid),
    )


def test_extract_string_field_reads_only_top_level_strings(spark):
    non_matching = [
        '{"q":3}',
        '{"Q":"3"}',
        '{"x":{"q":"3"}}',
        '{"q":["3"]}',
        '{"q":"3"',
        '[{"q":"3"}]',
    ]
    cases = {'{"q":" 3"}': " 3", '{"x":1e999,"q":""}': ""} | dict.fromkeys(non_matching)
    assert_expression_results(
        spark, "string", extract_string_field(col("x"), "q"), cases
    )
