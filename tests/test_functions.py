"""Tests comparing column expressions with plain Python. The malformed strings are synthetic test data."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import INVALID_DATES, VALID_DATES
from tests.support import rows
from tillstar.functions.columns import create_small_df
from tillstar.functions.dates import key_date, parse_date
from tillstar.functions.free_form_dates import with_guessed_date
from tillstar.functions.money import format_money
from tillstar.functions.numerals import parse_double, parse_money, parse_whole_number
from tillstar.functions.student_t import critical_value
from tillstar.plans.quality.queries import sale_date_free_form
from tillstar.schemas import BIGINT, INT, TEXT, schema_of

MARCH_5 = date(2024, 3, 5)


def make_value_df(spark, values, data_type=TEXT):
    return create_small_df(
        spark, [(value,) for value in values], schema_of(value=data_type)
    )


def apply_to_values(spark, function, values, data_type=TEXT):
    return dict(
        make_value_df(spark, values, data_type)
        .select("value", function(F.col("value")))
        .collect()
    )


def reference_parse_date(text):
    date_part = re.split("[ T]", text.strip(" "))[0]
    digit_mask = re.sub("[0-9]", "9", date_part)
    if re.fullmatch("9999-99?-99?|9999/99?/99?", digit_mask):
        year, month, day = re.split("[-/]", date_part)
    elif re.fullmatch("99?/99?/9999", digit_mask):
        month, day, year = date_part.split("/")
    elif digit_mask == "99999999":
        year = date_part[:4]
        month = date_part[4:6]
        day = date_part[6:]
    else:
        return None
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def test_parse_date_matches_reference_on_fuzzed_input(spark):
    rng = random.Random(0)
    texts = {*VALID_DATES, *INVALID_DATES}
    while len(texts) < 5000:
        text = rng.choice(VALID_DATES)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*"0123456789-/ T.+\n\t", ""])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    assert apply_to_values(spark, parse_date, texts) == {
        text: reference_parse_date(text) for text in texts
    }


def test_key_date_converts_only_valid_date_keys(spark):
    expected = {20240305: MARCH_5, 10101: date(1, 1, 1)}
    expected |= dict.fromkeys([None, 0, 101, -20240305, 20230229, 120240305])
    assert apply_to_values(spark, key_date, expected, INT) == expected


def test_infers_free_form_dates_and_flags_ambiguity(spark):
    unambiguous = [
        "5 Mar 2024",
        "March 5, 2024",
        "Tue, 5th of march 2024",
        "05-MAR-2024",
        "5Mar2024",
    ]
    unambiguous += ["2024.03.05", "Mar. 5 2024 3pm"]
    expected = {
        **dict.fromkeys(unambiguous, (MARCH_5, False)),
        **dict.fromkeys(
            ["05.03.2024", "3-5-2024", "3/5/24", "05-MAR-24", "24-03-05"],
            (MARCH_5, True),
        ),
        **dict.fromkeys(
            ["2024-03", "March 2024", "03/2024", "2024 mar"], (date(2024, 3, 1), True)
        ),
        **dict.fromkeys(["2024-13", "2024 2024", "03/24"], (None, None)),
        "24/03/15": (date(2015, 3, 24), True),
        "11/11/11": (date(2011, 11, 11), False),
        **dict.fromkeys(["27/03/2024", "03.27.2024"], (date(2024, 3, 27), False)),
        "1 Sept 69": (date(1969, 9, 1), False),
        **dict.fromkeys(
            [
                None,
                "",
                "unknown",
                "2024-02-30",
                "31 Feb 2024",
                "13/13/2024",
                "May May 2024",
            ],
            (None, None),
        ),
    }
    actual = rows(
        with_guessed_date(make_value_df(spark, expected), F.col("value")),
        "value",
        "guessed_date",
        "ambiguous",
    )
    assert {text: (day, ambiguous) for text, day, ambiguous in actual} == expected


@pytest.mark.parametrize(
    "layout",
    ["%d %b %Y", "%B %d, %Y", "%d.%m.%Y", "%A, %d %B %Y %H:%M", "%m-%d-%y", "%Y %b %d"],
)
def test_free_form_dates_round_trip_for_full_year(spark, layout):
    days = map(
        date.fromordinal,
        range(date(2024, 1, 1).toordinal(), date(2025, 1, 1).toordinal()),
    )
    expected = {day.strftime(layout): day for day in days}
    assert (
        dict(
            rows(
                with_guessed_date(make_value_df(spark, expected), F.col("value")),
                "value",
                "guessed_date",
            )
        )
        == expected
    )


def test_free_form_query_covers_all_unparseable_staged_dates(spark, folder):
    staged = rows(
        spark.read.parquet(f"{folder}/staging_sales.parquet"), "id", "sale_date"
    )
    inferred_df = sale_date_free_form(spark, folder)
    unparseable = [
        (key, text)
        for key, text in staged
        if text is not None and not reference_parse_date(text)
    ]
    assert rows(inferred_df, "staging_id", "sale_date") == unparseable
    march_df = inferred_df.filter(F.col("sale_date").rlike("Mar"))
    assert {day.month for (day,) in rows(march_df, "full_date")} == {3}


def test_parse_whole_number_accepts_only_signed_64_bit_integers(spark):
    accepted = {"0": 0, " +007 ": 7, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    expected = accepted | dict.fromkeys(
        [str(2**63), "1.0", "1e3", "1 0", "\t1", "1\n", "", "-", "１"]
    )
    assert apply_to_values(spark, parse_whole_number, expected) == expected


def test_parse_double_accepts_only_decimal_and_scientific_notation(spark):
    accepted = {
        "1.": 1.0,
        "-.5": -0.5,
        " 3.18e+00 ": 3.18,
        "1E-2": 0.01,
        "1e999": float("inf"),
    }
    expected = accepted | dict.fromkeys(
        ["NaN", "Infinity", "1d", "0x1p3", ".", "1e", "1,5", "e3"]
    )
    assert apply_to_values(spark, parse_double, expected) == expected


def test_parse_money_rounds_half_away_from_zero_and_rejects_overflow(spark):
    accepted = {
        "2.675": "2.68",
        "-0.005": "-0.01",
        "0.00499": "0",
        "1e-999999999": "0",
        "0e99": "0",
        " 12e2 ": "1200",
    }
    accepted |= {
        "9999999999999999.994": "9999999999999999.99",
        "1." + "0" * 60 + "1": "1",
        "0.004" + "9" * 50: "0",
    }
    expected = {text: Decimal(amount) for text, amount in accepted.items()}
    expected |= dict.fromkeys(["1e16", "1e999999999", "$5", "five"])
    assert apply_to_values(spark, parse_money, expected) == expected


def test_format_money_rounds_half_to_even(spark):
    expected = {
        "1234.5": "$1,234.50",
        "0.065": "$0.06",
        "0.075": "$0.08",
        "-12": "$-12.00",
        None: None,
    }
    expected["123456789012345678.91"] = "$123,456,789,012,345,678.91"
    assert (
        apply_to_values(
            spark, lambda col: format_money(col.cast("decimal(28,3)")), expected
        )
        == expected
    )


def test_critical_values_match_published_tables(spark):
    expected = {
        0: None,
        1: 12.706204736,
        2: 4.302652730,
        3: 3.182446305,
        10: 2.228138852,
        30: 2.042272456,
    }
    expected |= {
        120: 1.979930405,
        200: 1.971896224,
        1000: 1.962339081,
        10**12: 1.959963985,
    }
    actual = apply_to_values(
        spark, lambda dof: critical_value(0.95, dof), expected, BIGINT
    )
    assert actual == pytest.approx(expected, abs=1e-9)
