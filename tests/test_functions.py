"""Edge-case tests for column expressions."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from reelmark.functions import dates, text, vectors


@pytest.fixture
def apply(spark):
    """Provide a helper that applies a column function to values and returns an input-to-result dict."""

    def evaluate(column_fn, values):
        df = spark.range(1).select(explode(lit(list(values))).alias("value"))
        return dict(df.select("value", column_fn(col("value"))).collect())

    return evaluate


def test_parse_integer_accepts_only_ascii_int64(apply):
    expected = {
        "7": 7,
        "+007": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        ["", "+", " 7", "7 ", "7\n", "7.0", "1e3", "７", "7L", str(2**63)]
    )
    assert apply(text.parse_integer, expected) == expected


def test_parse_decimal_requires_digits_on_both_sides_of_point(apply):
    expected = {"4": 4.0, "-3.50": -3.5} | dict.fromkeys(
        ["4.", ".5", "NaN", "Infinity", "1e0", "4d", f"{2**63}.5"]
    )
    assert apply(text.parse_decimal, expected) == expected


def test_padding_counts_code_points_and_never_truncates(apply):
    counts = {7: "00007", 99_999: "99999", 123_456: "123456"}
    assert apply(lambda count: text.pad_left(count, 5, "0"), counts) == counts
    titles = {"": "   ", "\U0001f3ac": "\U0001f3ac  ", "longer": "longer"}
    assert apply(lambda title: text.pad_right(title, 3), titles) == titles


def test_plain_digits_round_trips(apply):
    expected = {
        0.0: "0.0",
        10.0: "10.0",
        11 / 6: "1.8333333333333333",
        -123456789.5: "-123456789.5",
        1e-4: "0.0001",
    }
    assert apply(text.plain_digits, expected) == expected
    assert all(
        float(formatted) == number
        for number, formatted in apply(text.plain_digits, [1e-7 / 3, 1e30]).items()
    )


def test_json_string_round_trips(apply):
    encoded = apply(text.json_string, ["", "4", 'a"b\\c', "\t\n\0", "é\U0001f3ac"])
    assert all(
        json.loads(serialized) == original for original, serialized in encoded.items()
    )


def test_ascii_only_drops_non_ascii_characters(apply):
    assert apply(text.ascii_only, ["Éclair à \U0001f3ac"]) == {
        "Éclair à \U0001f3ac": "clair  "
    }


def test_days_and_months_are_utc_and_round_down_before_1970(apply):
    days = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        2**63 - 1: None,
    }
    assert apply(dates.utc_day, days) == days
    months = {
        -1: "1969-12",
        1_672_531_199: "2022-12",
        1_672_531_200: "2023-01",
        1_672_531_200_000: "54970-05",
    }
    assert (
        apply(lambda seconds: dates.format_month(dates.utc_month(seconds)), months)
        == months
    )


def test_parse_catalog_date_accepts_only_valid_dates(apply):
    expected = {"9-MAR-1994": date(1994, 3, 9), "29-feb-2000": date(2000, 2, 29)}
    expected |= dict.fromkeys(
        [
            "29-Feb-1900",
            "00-Jan-2001",
            "1-Foo-2001",
            " 9-Mar-1994",
            "9-March-1994",
            "9-Mar-94",
        ]
    )
    assert apply(dates.parse_catalog_date, expected) == expected


def test_vector_arithmetic(spark):
    result_df = spark.sql("SELECT array(3F, 4F) AS a, array(0F, 0F) AS zero").select(
        vectors.dot("a", "a", 2),
        vectors.euclidean_distance("a", "zero", 2),
        vectors.unit_vector("a", 2),
        vectors.unit_vector("zero", 2),
    )
    assert tuple(result_df.first()) == (25, 5, [0.6, 0.8], [0, 0])
