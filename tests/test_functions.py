"""Tests comparing column expressions with Python's exact arithmetic and `csv` module."""

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.functions import ratios, text
from pitchlake.operators.relational import create_local_df
from tests.builders import session_settings

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, texts) -> list:
    df = create_local_df(spark, [(value,) for value in texts], {"text": "string"})
    return [row[0] for row in df.coalesce(1).select(column_fn("text")).collect()]


def round_half_away_from_zero(value: Fraction) -> float:
    thousandths = int(abs(value) * 1000 + Fraction(1, 2))
    return (thousandths if value > 0 else -thousandths) / 1000


def test_ratio_rounds_exact_quotient(spark):
    pairs = [
        (n, d) for n in range(-410, 410) for d in (-400, -16, 3, 7, 16, 400, 2000)
    ] + [(10**15 + 1, 2 * 10**15)]
    df = create_local_df(spark, pairs, {"n": "bigint", "d": "bigint"}).select(
        ratios.ratio("n", "d")
    )
    assert [row[0] for row in df.collect()] == [
        round_half_away_from_zero(Fraction(*pair)) for pair in pairs
    ]


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = create_local_df(
        spark, [(1, 0), (0, 0), (None, 1), (1, None)], {"n": "bigint", "d": "bigint"}
    )
    assert {row[0] for row in df.select(ratios.ratio("n", "d")).collect()} == {None}


@pytest.mark.parametrize(
    "terms",
    [
        (1, 3000, 1, 6000),
        (9, 20, 12, 18),
        (3 * 10**12 + 1, 10**13, 4 * 10**12, 9 * 10**12),
    ],
)
def test_fractions_are_added_before_rounding(spark, terms):
    df = create_local_df(spark, [terms], dict.fromkeys("abcd", "bigint"))
    actual = df.select(ratios.ratio_sum(("a", "b"), ("c", "d"))).first()[0]
    assert actual == round_half_away_from_zero(
        Fraction(*terms[:2]) + Fraction(*terms[2:])
    )


VALID_SPEEDS = {
    "94.245": "94.25",
    "-94.245": "-94.25",
    "94.24499999999999999999999999999999999999999": "94.24",
    "\t94.2\u00a0 ": "94.20",
    "\u3000+.5e1\n": "5.00",
    "7.": "7.00",
    "4.5e-03": "0.00",
    "5E-3": "0.01",
    "0e50": "0.00",
    "1e-999999999": "0.00",
    "999.994": "999.99",
    "0" * 60 + "1": "1.00",
}
INVALID_SPEEDS = [
    None,
    "",
    " ",
    ".",
    "-",
    "--",
    "1-1",
    "1.2.3",
    "94,2",
    "9 4",
    "NaN",
    "inf",
    "1e",
    "e1",
    "1d",
    "0x1",
]
INVALID_SPEEDS += [
    "1_0",
    "٣",
    "\x011",
    "999.995",
    "1e3",
    "1e2147483647",
    "1e99999999999",
    "9" * 400,
]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_as_decimal(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            lambda value: text.parse_number(value, "decimal(5,2)"),
            [*VALID_SPEEDS, *INVALID_SPEEDS],
        )
    assert actual == [
        *map(Decimal, VALID_SPEEDS.values()),
        *[None] * len(INVALID_SPEEDS),
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "3.0": 3,
                "2.5": 3,
                "-2.5": -3,
                "1e2": 100,
                "2147483647.4": 2**31 - 1,
                "2147483647.5": None,
            },
        ),
        (
            "bigint",
            {
                "9007199254740993": 2**53 + 1,
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
            },
        ),
    ],
)
def test_parse_number_as_integer(spark, data_type, cases):
    assert evaluate(
        spark, lambda value: text.parse_number(value, data_type), cases
    ) == list(cases.values())


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("00159.-+e \t", max_size=7), min_size=150, max_size=200))
def test_parse_number_matches_python_decimal(spark, texts):
    def parse_decimal(value: str) -> Decimal | None:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value.strip()):
            return None
        with localcontext(rounding=ROUND_HALF_UP):
            return (
                Decimal(value).quantize(Decimal("0.01"))
                if abs(Decimal(value)) < Decimal("999.995")
                else None
            )

    assert evaluate(
        spark, lambda col: text.parse_number(col, "decimal(5,2)"), texts
    ) == list(map(parse_decimal, texts))


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    bad = [
        "2023-02-29",
        "2023-9-03",
        "2023-09-03 ",
        "2023-09-03T01",
        "0000-01-01",
        "2023-13-01",
        "09/03/2023",
        "",
    ]
    assert (
        list(map(str, evaluate(spark, text.parse_iso_date, ["2024-02-29", *bad])))
        == ["2024-02-29"] + ["None"] * 8
    )


def test_text_lines_ignores_byte_order_mark_and_empty_lines(spark):
    bodies = ["\N{ZERO WIDTH NO-BREAK SPACE}a\r\n\r\nb\n\n \n", "", None]
    assert evaluate(spark, text.text_lines, bodies) == [["a", "b", " "], [], None]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('ab,"\\ é$', max_size=4), min_size=2, max_size=4),
        min_size=60,
        max_size=80,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, text.csv_fields, lines) == records
    assert not any(evaluate(spark, text.has_open_quote, lines))


def test_detects_unclosed_quotes(spark):
    long_field = '"' + 'x"",' * 50_000
    cases = {
        'a,"b': True,
        '"a"",b': True,
        '"': True,
        long_field: True,
        long_field + '"': False,
        'a"b,c': False,
    }
    assert evaluate(spark, text.has_open_quote, cases) == list(cases.values())
