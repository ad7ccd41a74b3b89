"""Tests for the SQL expression helpers, using synthetic and deliberately malformed values."""

import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recenso.functions.arithmetic import (
    clamp,
    weighted_mean_ignore_nulls,
    safe_divide,
    round_scaled,
    spread,
    deterministic_sum,
    weighted_mean,
)
from recenso.functions.parsing import parse_count, parse_decimal
from recenso.functions.text import (
    composite_key,
    hash_columns,
    default_if_blank,
    quote_literal,
)
from recenso.session import summary_frame

NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
CELLS = st.lists(
    st.text("0123456789 \t\0+-.,eEdxX_١", max_size=7), min_size=200, max_size=200
)


def evaluate(spark, expression, values, data_type="string"):
    df = summary_frame(spark, [(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.mark.usefixtures("either_mode")
def test_parse_count(spark):
    cases = {
        "007": 7,
        " 12\t": 12,
        "+12": 12,
        "12.5": 13,
        "-12.5": -13,
        "12.49999999999999999999": 12,
        ".5": 1,
        "5.": 5,
        "1e3": 1000,
        "0e50": 0,
        "1e-999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "9007199254740993.4": 2**53 + 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "X",
        "12,0",
        "12d",
        "1_000",
        "0x1F",
        "١٢",
        "12\0",
        "NaN",
        str(2**63),
        "1e99999999",
    ]
    assert evaluate(spark, parse_count("cell"), [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.usefixtures("either_mode")
def test_parse_decimal(spark):
    cases = {
        "0,0389290920": 0.038929092,
        "1.5": 1.5,
        " -2,5 ": -2.5,
        "1,0E2": 100.0,
        ",5": 0.5,
        "1" + "0" * 30: 1e30,
    }
    invalid = [None, "", "X", "1.234,5", "12d", "1f", "0x1p3", "R$ 900"]
    invalid += ["NaN", "Infinity", "-inf", "1e400", "9" * 400]
    assert evaluate(spark, parse_decimal("cell"), [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(CELLS)
def test_parsers_match_python_reference(spark, values):
    def expected_count(value):
        if NUMBER.fullmatch(value) and Decimal(value).copy_abs() < 2**63:
            return int(Decimal(value).to_integral_value(ROUND_HALF_UP))

    def expected_decimal(value):
        if NUMBER.fullmatch(value := value.replace(",", ".")) and math.isfinite(
            float(value)
        ):
            return float(value)

    assert evaluate(spark, parse_count("cell"), values) == list(
        map(expected_count, values)
    )
    assert evaluate(spark, parse_decimal("cell"), values) == list(
        map(expected_decimal, values)
    )


def test_default_if_blank_replaces_only_null_and_empty_strings(spark):
    key = composite_key(default_if_blank("cell", "NONE"), "'R'")
    assert evaluate(spark, key, [None, "", " ", "007"]) == [
        "NONE|R",
        "NONE|R",
        " |R",
        "007|R",
    ]


def test_quote_literal_round_trips_special_characters(spark):
    text = 'd\'água \\n \t "x" \\'
    assert evaluate(spark, quote_literal(text), [None]) == [text]


def test_hash_columns_distinguishes_null_position_but_not_signed_zero(spark):
    assert evaluate(
        spark, f"{hash_columns('cell', 'NULL')} = {hash_columns('NULL', 'cell')}", ["5"]
    ) == [False]
    assert (
        len(
            set(
                evaluate(spark, hash_columns(parse_decimal("cell")), ["0", "-0", "0,0"])
            )
        )
        == 1
    )


def test_round_scaled_uses_binary_floating_point_value(spark):
    cases = {1.005: 1.0, 0.285: 0.28, 0.125: 0.13, -0.125: -0.13, None: None}
    assert evaluate(spark, round_scaled("cell", 2), cases, "double") == list(
        cases.values()
    )


@pytest.mark.usefixtures("either_mode")
def test_undefined_results_are_null(spark):
    assert evaluate(spark, safe_divide("1", "cell"), [4, 0, None], "bigint") == [
        0.25,
        None,
        None,
    ]
    assert evaluate(spark, clamp("cell", 0, 1), [-1.0, 0.5, 2.0, None], "double") == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(spark, spread("cell"), [0.1, 0.1, 0.1, None], "double") == [None]
    assert evaluate(spark, deterministic_sum("cell"), [None], "double") == [None]


def test_weighted_mean_includes_weights_of_null_values(spark):
    assert evaluate(spark, weighted_mean("cell", "10D"), [1000.0, None], "double") == [
        500.0
    ]


def test_weighted_mean_ignore_nulls_is_exact_for_identical_values(spark):
    assert evaluate(
        spark, weighted_mean_ignore_nulls("cell", "7D"), [1.1e22 / 3] * 3, "double"
    ) == [1.1e22 / 3]


def test_deterministic_sum_is_exact_and_order_independent(spark):
    rng = random.Random(1)
    earnings = [
        rng.randrange(50_000, 900_000) / 100 * rng.randrange(1, 400) for _ in range(500)
    ]
    for _ in range(4):
        rng.shuffle(earnings)
        assert evaluate(spark, deterministic_sum("cell"), earnings, "double") == [
            math.fsum(earnings)
        ]
