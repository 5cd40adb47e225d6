"""Tests for column expressions, using hand-picked values and pure Python reference implementations."""

import itertools
import math
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, LongType

from termlens.functions import conversion, weeks
from termlens.functions.csv_fields import get_line_error, split_fields
from termlens.functions.numeric import decimal_ratio
from termlens.schemas import DEPARTMENTS
from tests.support import assert_same_rows, create_df

# The malformed strings in this module are synthetic test data.
PARSER_CASES = {
    "int": (
        lambda text: conversion.parse_integer(text, IntegerType()),
        {" 12 ": 12, "+3": 3, "-07": -7, "2147483647": 2**31 - 1, "0" * 30 + "5": 5},
        ["", " ", "-", "1.5", "1.", "1e3", "1 204", "2147483648", "١٢", "12\n", "\t1"],
    ),
    "bigint": (
        lambda text: conversion.parse_integer(text, LongType()),
        {"2147483648": 2**31, "-9223372036854775808": -(2**63)},
        ["9223372036854775808"],
    ),
    "decimal comma": (
        conversion.parse_decimal_comma,
        {
            "1,5": 1.5,
            " 1.5 ": 1.5,
            "1,2500E+01": 12.5,
            ",5": 0.5,
            "-3,": -3.0,
            "NaN": math.nan,
        },
        ["", ",", "1,234,5", "1.000,5", "12,5%", "1d", "0x1p3", "1e999", "Infinity"],
    ),
    "number": (
        conversion.parse_number,
        {"2": 2.0, "1.5": 1.5, " -1e-2": -0.01},
        ["1,5", "NaN", "inf", "1 0", "1f"],
    ),
    "date": (
        conversion.parse_date,
        {
            "01.06.2023": date(2023, 6, 1),
            " 1.6.2023 ": date(2023, 6, 1),
            "29.2.2024": date(2024, 2, 29),
        },
        [
            "",
            "31.02.2023",
            "29.02.2023",
            "14.06.24",
            "2024-06-14",
            "06.14.2024",
            "1.1.0000",
            "1.6.2023 г.",
        ],
    ),
}


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"), PARSER_CASES.values(), ids=PARSER_CASES
)
def test_parsers(spark, parse, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    assert_same_rows(input_df.select("text", parse(col("text"))), expected.items())


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        conversion.parse_as(col("text"), BooleanType())


def parse_csv_line(line):
    """Parse a CSV line character by character and return its fields, or None if a quote is unclosed."""

    def parse_field(field):
        is_quoted = (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        )
        return field[1:-1].replace('""', '"') if is_quoted else field or None

    fields, in_quotes = [[]], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append([])
        else:
            fields[-1].append(character)
    return None if in_quotes else [parse_field("".join(field)) for field in fields]


def test_csv_validation_and_splitting_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('", \\я', repeat=size)
    ]
    lines += [
        "#1,NULL",
        '1,"a\rb"',
        "\x00,\t",
        '1,"' + 'long ""field"", ' * 20_000 + '"',
    ]
    lines += ["a\uffffb,c", '1,Проект "Макет"', "1," + 'a"b"' * 20_000]
    df = create_df(spark, [(line,) for line in lines], "line string")
    line = col("line")
    for text, error, fields in df.select(
        line, get_line_error(line, 2), split_fields(line, DEPARTMENTS)
    ).collect():
        expected = parse_csv_line(text)
        if not text.strip(" "):
            assert error == "blank line"
        elif expected is None:
            assert error == "unclosed quote", text
        elif len(expected) != 2:
            assert error == "wrong field count", text
        else:
            assert (error, list(fields)) == (None, expected), text


def test_decimal_ratio_rounds_half_away_from_zero(spark):
    cases = [
        (1, 8, Decimal("0.13")),
        (-1, 8, Decimal("-0.13")),
        (201, 200, Decimal("1.01")),
        (1, 0, None),
        (None, 3, None),
        (10**8, 1, None),
    ]
    df = create_df(spark, [case[:2] for case in cases], "total long, weeks int")
    assert_same_rows(
        df.select("*", decimal_ratio(col("total"), col("weeks"), DecimalType(10, 2))),
        cases,
    )


def test_finds_and_counts_consecutive_week_runs(spark):
    rng = Random(0)
    samples = [[1], [53], list(range(1, 54))] + [
        rng.sample(range(1, 54), rng.randint(1, 50)) for _ in range(40)
    ]
    rows = [
        (key, week)
        for key, sample in enumerate(samples)
        for week in [*sample, 0, 65, None]
    ]
    masks = (
        create_df(spark, rows, "k int, w int")
        .groupBy("k")
        .agg(weeks.week_mask(col("w")).alias("mask"))
    )
    for key, runs, count in masks.select(
        "k", weeks.get_week_runs(col("mask")), weeks.count_week_runs(col("mask"))
    ).collect():
        sample = sorted(samples[key])
        starts = [week for week in sample if week - 1 not in sample]
        ends = [week for week in sample if week + 1 not in sample]
        assert ([tuple(run) for run in runs], count) == (
            list(zip(starts, ends)),
            len(starts),
        )
