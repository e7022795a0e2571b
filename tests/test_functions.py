"""Table-driven tests for column expressions. The malformed values are synthetic."""

import csv
import datetime as dt
import itertools
from collections.abc import Callable
from decimal import Decimal

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from larder.functions import fields
from larder.functions.kitchens import extract_base_ingredient, extract_kitchen
from larder.functions.menu import classify_product, clean_product_name
from larder.functions.numbers import parse_currency, parse_number
from larder.functions.text import BYTE_ORDER_MARK, WHITE_SPACE, clean_text
from larder.functions.times import (
    DEFAULT_DATE_FORMATS,
    DateFormats,
    days_between_counts,
    parse_date,
    period_start,
)
from larder.sources.columns import normalize_header_cell, normalize_name


def assert_function_results(
    spark: SparkSession, function: Callable[..., Column], cases: dict
) -> None:
    """Assert that ``function`` maps each key of ``cases`` (a string or tuple of strings) to its expected value."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = spark.createDataFrame(
        rows, ", ".join(f"text_{n} string" for n in range(len(rows[0])))
    )
    results = df.select(function(*map(F.col, df.columns))).collect()
    assert {case: row[0] for case, row in zip(cases, results)} == cases


def test_parse_number_accepts_plain_decimals_and_rounds_to_six_places(spark):
    valid_cases = {
        "+3": "3",
        ".5": "0.5",
        "7.": "7",
        "1e1": "10",
        "\t-2\N{NO-BREAK SPACE}": "-2",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "999999999999.9999994": "999999999999.999999",
        "0e99": "0",
        "5e-999999999": "0",
        "0" * 50 + "1": "1",
    }
    invalid_inputs = [
        None,
        "",
        "-",
        ".",
        "1-2",
        "1,200",
        "1d",
        "inf",
        "NaN",
        "$5",
        "(5)",
        "1e12",
        "1e999999999",
        "٣",
        "1 2",
    ]
    assert_function_results(
        spark,
        parse_number,
        {text: Decimal(value) for text, value in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_currency_accepts_dollar_signs_and_commas_but_not_parentheses(spark):
    assert_function_results(
        spark,
        parse_currency,
        {"$1,234.50": Decimal("1234.5"), "-$5.00": -5, " $ 4": 4, "($5.00)": None},
    )


def test_parse_date_accepts_valid_wall_clock_times_in_us_or_iso_format(spark):
    valid_cases = {
        "4/9/2026": dt.datetime(2026, 4, 9),
        " 04/09/2026 7:05 ": dt.datetime(2026, 4, 9, 7, 5),
        "2026-4-9T23:59:59": dt.datetime(2026, 4, 9, 23, 59, 59),
        "3/10/2024 2:30": dt.datetime(2024, 3, 10, 2, 30),
        "1678-01-01": dt.datetime(1678, 1, 1),
        "12/31/2261": dt.datetime(2261, 12, 31),
    }
    invalid_inputs = [
        None,
        "tbd",
        "2024",
        "6/7/24",
        "2/30/2024",
        "13/5/2024",
        "1677-12-31",
        "1/1/2262",
        "1/1/20245",
        "2024-01-01 24:00",
        "2024-01-01 1:60",
        "2024-01-01 1:00:60",
        "2024-01-01 1:00Z",
        "2024-01-01  1:00",
    ]
    assert_function_results(
        spark, parse_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_clean_text_lowercases_trims_and_matches_null_tokens_exactly(spark):
    padded = f"{WHITE_SPACE}Crème  BRÛLÉE{WHITE_SPACE}"
    assert_function_results(
        spark,
        clean_text,
        {
            padded: "crème  brûlée",
            "  ": "",
            "NA": None,
            " NA": "na",
            "": None,
            None: None,
        },
    )


def test_classify_product_uses_first_category_with_substring_match(spark):
    assert_function_results(
        spark,
        classify_product,
        {
            None: "Unknown",
            " $Pork": "Topping",
            "Extra Soup Miso": "Topping",
            "Green Tea Ice Cream": "Drink",
            "Steak": "Drink",
            "Cheese Cake": "Dessert",
            "Beef Udon": "Side",
            "Shoyu RAMEN": "Main",
            "Gift Card": "Other",
        },
    )


def test_custom_keywords_match_literally(spark):
    keywords = {"Grill": ["(Grilled)", "a.c"], "Unused": []}
    cases = {"Eel (grilled)": "Grill", "abc": "Other", "$Eel (grilled)": "Topping"}
    assert_function_results(
        spark, lambda product_name: classify_product(product_name, keywords), cases
    )


def test_clean_product_name_strips_only_unpadded_topping_prefix(spark):
    assert_function_results(
        spark,
        clean_product_name,
        {"$ Egg ": "Egg", " $Egg": "$Egg", "$$Egg": "$Egg", "$": "", None: None},
    )


def test_weeks_start_on_monday(spark):
    cases = {
        "2026-02-08 23:59": dt.date(2026, 2, 2),
        "2026-02-09": dt.date(2026, 2, 9),
        "1/1/2026": dt.date(2025, 12, 29),
    }
    assert_function_results(spark, lambda text: period_start(parse_date(text)), cases)


def test_unknown_grain_raises():
    with pytest.raises(ValueError, match="fortnight"):
        period_start("date", "fortnight")


def test_days_between_counts_returns_whole_days_and_ignores_dst(spark):
    assert_function_results(
        spark,
        lambda start, end: days_between_counts(parse_date(start), parse_date(end)),
        {
            ("1/1/2024", "1/1/2024"): 1,
            ("1/1/2024 23:00", "1/3/2024 1:00"): 1,
            ("3/8/2024 3:00", "3/10/2024 2:30"): 1,
            ("3/10/2024 2:30", "3/12/2024 2:30"): 2,
            ("1678-01-01", "2261-12-31"): (
                dt.date(2261, 12, 31) - dt.date(1678, 1, 1)
            ).days,
        },
    )


def test_split_fields_matches_csv_module_on_all_short_records(spark):
    def parse_with_csv_module(record: str) -> list[str] | None:
        parsed = list(csv.reader([record, "next record"]))
        return parsed[0] if len(parsed) == 2 else None

    def parse_with_spark(record: Column) -> Column:
        cells = F.transform(fields.split_fields(record), fields.unquote)
        return F.when(fields.field_count(record) == F.size(cells), cells)

    records = [
        "".join(chars)
        for size in range(1, 8)
        for chars in itertools.product('a,"', repeat=size)
    ]
    long_record = '"' + 'a"",\\' * 20_000 + '",b'
    assert_function_results(
        spark,
        parse_with_spark,
        {record: parse_with_csv_module(record) for record in [*records, long_record]},
    )


def test_split_records_splits_only_on_unquoted_newlines(spark):
    assert_function_results(
        spark,
        fields.split_records,
        {
            'a,b\r\n \t\n"x\r\n\ny",5" pan\nlast\r': [
                "a,b",
                '"x\r\n\ny",5" pan',
                "last\r",
            ],
            "\n\r\n": [],
        },
    )


def test_header_normalization_matches_in_python_and_spark(spark):
    cases = {
        f"{BYTE_ORDER_MARK}Ingredient": "ingredient",
        " Qty. \tSold. ": "qty_sold",
        "Ordered . qty": "ordered__qty",
    }
    assert {header: normalize_name(header) for header in cases} == cases
    assert_function_results(spark, normalize_header_cell, cases)


def test_extracts_kitchen_from_ingredient_name_suffix(spark):
    cases = {
        "eggs - pier": ["eggs", "pier"],
        "a - b - c": ["a - b", "c"],
        "half-fat milk": ["half-fat milk", ""],
    }
    assert_function_results(
        spark,
        lambda name: F.array(extract_base_ingredient(name), extract_kitchen(name)),
        cases,
    )


@pytest.mark.parametrize(
    "days",
    [
        (*DEFAULT_DATE_FORMATS.days, "d/M/yyyy", "M/d/yy"),
        ("d/M/yyyy", *DEFAULT_DATE_FORMATS.days),
    ],
)
def test_custom_date_formats_return_first_parse_candidate(spark, days):
    formats = DateFormats(days, (*DEFAULT_DATE_FORMATS.clocks, " h:mm a"))
    date_parts = (
        "3/4/2026",
        "13/4/2026",
        "2/30/2026",
        "3/4/26",
        " 2026-3-04",
        "1677-1-1",
        "soon",
    )
    time_parts = (
        "",
        " ",
        " 0:00",
        "T23:59:59",
        " 24:00",
        " 9:60",
        " 23:59:60",
        " 12:05 AM",
        " 1:05 PM",
        " 13:05 PM",
    )
    df = spark.createDataFrame(
        [
            (date_part + time_part,)
            for date_part in date_parts
            for time_part in time_parts
        ]
        + [(None,)],
        ["text"],
    )
    results = df.select(
        "text", formats.parse(df.text), F.get(formats.readings(df.text), 0)["time"]
    ).collect()
    assert [
        text for text, parsed, first_candidate in results if parsed != first_candidate
    ] == []
