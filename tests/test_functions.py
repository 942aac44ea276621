"""Tests for column expressions against hand-picked edge cases and exact Python arithmetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow
import pytest
from pyspark.sql.functions import col, when

from vialmark.functions import csv_text, dates, numbers, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def apply(request, spark, configure):
    """Provide a helper that evaluates ``function`` on string columns, with one result per row."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(function, *inputs):
        arrays = {
            f"c{i}": pyarrow.array(list(values), "string")
            for i, values in enumerate(inputs)
        }
        df = spark.createDataFrame(pyarrow.table(arrays))
        return [row[0] for row in df.select(function(*map(col, arrays))).collect()]

    return evaluate


def assert_maps(apply, function, cases):
    assert dict(zip(cases, apply(function, cases))) == cases


def test_numbers_are_rounded_half_away_from_zero(apply):
    cases = {
        " 12.5 ": "12.5",
        "+.5": "0.5",
        "5.": "5",
        "1.2E+03": "1200",
        "0.00005": "0.0001",
        "-5e-5": "-0.0001",
        "0.0000" + "4" + "9" * 60: "0",
        "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-999999999": "0",
        "99999999999999.99994": "99999999999999.9999",
    }
    assert_maps(
        apply,
        numbers.read_number,
        {key: Decimal(value) for key, value in cases.items()},
    )


def test_malformed_and_overflowing_numbers_parse_to_null(apply):
    malformed = [
        None,
        "",
        ".",
        "NA",
        "NaN",
        "$5",
        "1,234.50",
        "\t4",
        "4\n",
        "٣",
        "1e",
        "1d",
        "- 1",
    ]
    overflowing = ["99999999999999.99995", "1e14", "1e999999999999"]
    assert_maps(apply, numbers.read_number, dict.fromkeys(malformed + overflowing))


def round_exactly(value: Fraction, precision: int, scale: int) -> Decimal | None:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    signed = unscaled if value >= 0 else -unscaled
    return Decimal(signed).scaleb(-scale) if unscaled < 10**precision else None


def generate_price_pairs() -> list[tuple[int, int]]:
    """Generate price pairs in units of 0.0001, most with a quotient at or near a rounding tie."""
    rng = random.Random(5)
    pairs = []
    for _ in range(1500):
        tie_denominator = 2 * 10 ** rng.choice([4, 6, 8])
        magnitude = rng.randrange(10 ** rng.randrange(1, 18))
        divisor = magnitude // tie_denominator * tie_denominator + rng.choice([0, 1])
        dividend = divisor * rng.choice(
            [1, 3, tie_denominator + 1]
        ) // tie_denominator + rng.choice([0, 0, 1])
        pairs.append((dividend * rng.choice([1, -1]), divisor))
        pairs.append((rng.randrange(10**18), rng.randrange(-(10**9), 10**9)))
    return pairs


@pytest.mark.parametrize(
    ("function", "formula", "precision", "scale"),
    [
        (
            lambda a, b: numbers.divide_half_up(a, b, numbers.PRICE),
            lambda a, b: a / b,
            18,
            4,
        ),
        (numbers.ratio, lambda a, b: a / b, 10, 4),
        (numbers.percent_change, lambda a, b: 100 * (a - b) / b, 10, 4),
        (numbers.fractional_change, lambda a, b: (a - b) / b, 22, 8),
    ],
    ids=["unit price", "ratio", "percent change", "fractional change"],
)
def test_division_avoids_double_rounding(apply, function, formula, precision, scale):
    pairs = generate_price_pairs()
    columns = [
        [f"{Decimal(unscaled).scaleb(-4):f}" for unscaled in operands]
        for operands in zip(*pairs)
    ]
    expected = [
        (
            round_exactly(formula(Fraction(a), Fraction(b)), precision, scale)
            if b
            else None
        )
        for a, b in pairs
    ]
    actual = apply(
        lambda a, b: function(a.cast(numbers.PRICE), b.cast(numbers.PRICE)), *columns
    )
    assert actual == expected


def test_format_price_uses_two_decimal_places_and_no_negative_zero(apply):
    cases = {
        "0.5": "0.50",
        "-3": "-3.00",
        "-0.004": "0.00",
        "2.005": "2.01",
        None: "NA",
    }
    assert_maps(
        apply, lambda value: numbers.format_price(numbers.read_number(value)), cases
    )


def test_parses_month_labels(apply):
    valid = {
        "July.2024": date(2024, 7, 1),
        "sEp-1000": date(1000, 9, 1),
        "Feburary.2024": date(2024, 2, 1),
        "DECEMBER.9999": date(9999, 12, 1),
    }
    invalid = [
        "FEBURARY.2024",
        "Sept.2024",
        "May.0999",
        "May.2024\n",
        "ſep.2024",
        "May 2024",
    ]
    assert_maps(
        apply, dates.period_of, {**valid, **dict.fromkeys([*invalid, "", None])}
    )


def test_parses_quarter_labels(apply):
    cases = {
        "Q32024": date(2024, 7, 1),
        **dict.fromkeys(["Q52024", "q32024", "Q3202", "", None]),
    }
    assert_maps(apply, dates.quarter_start, cases)


def test_parses_effective_dates(apply):
    valid = {
        "1/5/69": date(2069, 1, 5),
        "1/5/70": date(1970, 1, 5),
        "02/29/00": date(2000, 2, 29),
        "12/31/1999": date(1999, 12, 31),
    }
    invalid = [
        "2/30/24",
        "2/29/1900",
        "13/1/20",
        "1/1/202",
        "3/4/21 0:00",
        "2022-03-01",
        None,
    ]
    assert_maps(apply, dates.read_effective_date, {**valid, **dict.fromkeys(invalid)})


def test_elapsed_time_truncates_toward_zero_and_ignores_dst(apply):
    start = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30))
    end_times = ["2024-03-10 03:30:59.9", "2024-03-10 02:28:00.1"]
    seconds = apply(
        lambda end: dates.elapsed_seconds(start, end.cast("timestamp_ntz")), end_times
    )
    minutes = apply(
        lambda end: dates.elapsed_minutes(start, end.cast("timestamp_ntz")), end_times
    )
    assert (seconds, minutes) == ([3659, -119], [60, -1])


def test_text_is_truncated_by_code_point(apply):
    assert_maps(
        apply, lambda value: text.cut(value, 2), {"😀é!": "😀é", "é": "é", None: None}
    )


def test_search_matches_whole_words(apply):
    matches = dict.fromkeys(["Pen-Kit", "(DEPOT)", "kit®"], True)
    non_matches = dict.fromkeys(["Depotex", "kit_2", "dépôt", "ékit", ""], False)
    assert_maps(
        apply,
        lambda label: text.has_any_word(label, ["Depot", "kit"]),
        matches | non_matches,
    )


def test_csv_fields_round_trip(apply):
    rng = random.Random(3)
    alphabet = ['"', ",", "\r", "\\", " ", "\t", "\0", "#", "﻿", "￿", "😀", "a"]

    def format_field(value):
        needs_quotes = any(char in value for char in '",\r') or rng.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    values = ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(2000)]
    records = [rng.choices(values, k=3) for _ in range(2000)]
    records.append(['a"' * 200_000, "", "b" * 200_000])
    lines = [
        ",".join(map(format_field, record)) + rng.choice(["", "\r"])
        for record in records
    ]

    def parse_line(line):
        return when(csv_text.is_well_formed(line, 3), csv_text.split_fields(line))

    assert apply(parse_line, lines) == [
        [value or None for value in record] for record in records
    ]


def test_rejects_malformed_csv_quoting(apply):
    malformed = dict.fromkeys(['"a', 'a"b', '"a"b', '"a" ,b', '"a"\r\r', '"""'], False)
    assert_maps(apply, csv_text.is_well_formed, {"": True, '"",': True, **malformed})
