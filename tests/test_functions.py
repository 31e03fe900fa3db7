"""Test column expressions against fixed cases and Python's standard library parsers.

The random and malformed strings are synthetic test data.
"""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array_size, col

from tests.support import make_df, collect_rows, make_session
from tillbook.functions.csv_fields import split_fields
from tillbook.functions.dates import DateFormat, format_iso_date, parse_dates
from tillbook.functions.measures import average_sale, line_revenue
from tillbook.functions.missing import blank_to_null, missing_to_null
from tillbook.functions.numbers import coerce_numeric, is_negative_number, parse_flag
from tillbook.functions.text import normalize_key, normalize_label, remap_values
from tillbook.schema import PRICE_TYPE


def assert_expression_results(spark, expression, cases: dict) -> None:
    input_df = make_df(spark, [(text,) for text in cases], "text string")
    assert dict(collect_rows(input_df.select("text", expression(col("text"))))) == cases


def test_only_exact_missing_value_markers_become_null(spark):
    assert_expression_results(
        spark, missing_to_null, {"N/A": None, "": None, " N/A": " N/A", "none": "none"}
    )
    assert_expression_results(
        spark, blank_to_null, {"": None, " ": " ", "N/A": "N/A", None: None}
    )


def test_normalize_key_uppercases_without_trimming(spark):
    assert_expression_results(
        spark, normalize_key, {"str-1": "STR-1", " s1 ": " S1 ", None: None}
    )


@pytest.mark.parametrize("frequent", [(), ("walk-in", "ab")])
def test_normalize_label_matches_python_title_case(spark, frequent):
    rng = random.Random(1)
    alphabet = "aAbB  --'2_$\\é\tÉ 　ßǆ中😀\n"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(3000)]
    texts += ["walk-in", "WALK-IN", " walk-in", "o'neil", "500ml"]
    cases = {text: text.strip().title() or None for text in texts} | {None: None}
    assert_expression_results(
        spark, lambda text: normalize_label(text, frequent), cases
    )


def test_remapping_replaces_whole_values_once(spark):
    mapping = {"a": "b", "b": "a"}
    assert_expression_results(
        spark,
        lambda text: remap_values(text, mapping),
        mapping | {"ab": "ab", None: None},
    )


def test_parse_dates_supports_three_default_formats(spark):
    valid_dates = [
        "2024-03-04",
        "2024-3-4",
        "03/04/2024",
        "3/4/2024",
        "4-MAR-2024",
        "04-mar-2024",
    ]
    invalid_dates = [
        "02/30/2024",
        "2023-02-29",
        "13/01/2024",
        "03/04/24",
        "2024-03",
        "2024-03-04\n",
    ]
    cases = dict.fromkeys(valid_dates, dt.date(2024, 3, 4)) | dict.fromkeys(
        [*invalid_dates, None]
    )
    assert_expression_results(spark, parse_dates, cases)


def test_parse_dates_is_independent_of_session_time_zone(spark):
    auckland_session = make_session(
        spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}
    )
    assert_expression_results(
        auckland_session,
        parse_dates,
        dict.fromkeys(["1/1/2025", "2025-1-1"], dt.date(2025, 1, 1)),
    )


def test_parse_dates_accepts_custom_formats(spark):
    day_first_formats = [DateFormat("dotted", r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy")]
    cases = {"4.3.2024": "2024-03-04", "2024-03-04": None}
    assert_expression_results(
        spark, lambda text: format_iso_date(parse_dates(text, day_first_formats)), cases
    )


def test_invalid_numbers_become_null(spark):
    invalid_numbers = [
        "two",
        "NaN",
        "Infinity",
        "1,250",
        "4d",
        "\t4",
        "2147483647.5",
        "1e999999999",
    ]
    cases = {"4.0": 4, " 1e2 ": 100, "-2.5": -3, "1e-999999999": 0} | dict.fromkeys(
        invalid_numbers
    )
    assert_expression_results(spark, lambda text: coerce_numeric(text, "int"), cases)


@pytest.mark.parametrize(
    "dtype, unit, limit", [("int", "1", 2**31), (PRICE_TYPE, "0.01", 10**8)]
)
def test_coerce_numeric_matches_exact_decimal_arithmetic(spark, dtype, unit, limit):
    integer_parts = ["0", "007", "99999999", "2147483646"]
    fractional_parts = [
        "",
        ".",
        ".5",
        ".005",
        ".995",
        ".4999999999999999999999999999999999999999999",
    ]
    cases = {}
    for parts in itertools.product(
        ["", "-", "+"], integer_parts, fractional_parts, ["", "e1", "E-3", "e+12"]
    ):
        rounded = Decimal("".join(parts)).quantize(Decimal(unit), ROUND_HALF_UP)
        cases["".join(parts)] = rounded if abs(rounded) < limit else None
    assert_expression_results(spark, lambda text: coerce_numeric(text, dtype), cases)


def test_is_negative_number_uses_unrounded_value(spark):
    cases = dict.fromkeys(["-1", "-0.4", "-1e-400"], True)
    cases |= dict.fromkeys(["0", "-0.0", "1e-3", "-1x", "-1e30", None], False)
    assert_expression_results(
        spark, lambda text: is_negative_number(text, "int"), cases
    )


def test_parse_flag_accepts_only_zero_or_one(spark):
    assert_expression_results(
        spark, parse_flag, {"0": False, "1": True, "True": None, "1.0": None}
    )


def test_split_fields_matches_strict_csv_reader(spark):
    def parse_line(line: str) -> list[str] | None:
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    char_sequences = (
        itertools.product('a," \\', repeat=length) for length in range(1, 7)
    )
    lines = map("".join, itertools.chain.from_iterable(char_sequences))
    cases = {line: parse_line(line) for line in lines}
    assert_expression_results(spark, split_fields, cases)


def test_split_fields_handles_very_long_lines(spark):
    cases = {
        '"' + 'a""' * 50_000 + '",b': 2,
        '"a",' * 50_000: 50_001,
        '"' + "a" * 200_000: None,
    }
    assert_expression_results(spark, lambda line: array_size(split_fields(line)), cases)


def test_line_revenue_is_exact(spark):
    rows = [(2**31 - 1, Decimal("99999999.99")), (None, Decimal("1.00"))]
    revenue_df = make_df(spark, rows, f"quantity int, unit_price {PRICE_TYPE}").select(
        line_revenue()
    )
    assert collect_rows(revenue_df) == [(Decimal("214748364678525163.53"),), (None,)]


def test_average_sale_rounds_to_six_decimals_before_final_rounding(spark):
    cases = [
        ("0.05", 2, "0.03"),
        ("-0.05", 2, "-0.03"),
        ("499.95", 100_000, "0.01"),
        ("499.94", 100_000, "0.00"),
    ]
    rows = [(Decimal(revenue), count) for revenue, count, _ in cases]
    totals_df = make_df(
        spark, rows, f"gross_revenue {PRICE_TYPE}, transaction_count bigint"
    )
    assert collect_rows(totals_df.select(average_sale())) == [
        (Decimal(mean),) for *_, mean in cases
    ]
