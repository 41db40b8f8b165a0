from datetime import date
from math import copysign, inf, nan

import pytest
from pyspark.sql import functions as F

from tastemill.functions.arrays import comma_joined, dot, length
from tastemill.functions.dates import month_start, week_start
from tastemill.functions.fields import as_finite, as_integer, leading_text
from tastemill.functions.numeric import clamp, finite_or_null, rounded
from tastemill.functions.sampling import draw
from tastemill.session import setting


@pytest.fixture
def apply(spark):
    def evaluate(function, values):
        return list(
            spark.range(1).select(*(function(F.lit(value)) for value in values)).first()
        )

    return evaluate


def test_as_integer_accepts_only_signed_64_bit_ascii_integers(apply):
    valid_cases = {" +007\t": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1}
    assert apply(as_integer, valid_cases) == list(valid_cases.values())
    assert set(
        apply(as_integer, ["", "9223372036854775808", "1.0", "１", "1\n", "- 1"])
    ) == {None}


def test_as_finite_accepts_only_finite_decimal_numbers(apply):
    valid_cases = {"4": 4.0, " .5 ": 0.5, "5.": 5.0, "-1E2": -100.0}
    assert apply(as_finite, valid_cases) == list(valid_cases.values())
    assert set(
        apply(as_finite, ["", ".", "NaN", "inf", "1e999", "3d", "0x1p3", "1e"])
    ) == {None}


def test_leading_text_parses_quoted_fields(apply):
    titles = {
        '"Long Road, The",Drama': "Long Road, The",
        '"Say ""Hi""",x': 'Say "Hi"',
        '"open, ended': "open, ended",
        ' "spaced, out"': '"spaced',
        "\tPlain ,x": "Plain",
        "": "",
    }
    assert apply(leading_text, titles) == list(titles.values())


def test_rounds_half_away_from_zero(apply):
    assert apply(rounded, [0.0078125, -0.0078125, 1.0000005, 1.0000004]) == [
        0.007813,
        -0.007813,
        1.000001,
        1.0,
    ]
    assert copysign(1, apply(rounded, [-1e-9])[0]) == 1


def test_non_finite_values_become_null_and_clamp_preserves_null(apply):
    assert apply(finite_or_null, [nan, inf, -inf, 1.5]) == [None, None, None, 1.5]
    assert apply(lambda value: clamp(value, 1.0, 5.0), [0.0, 3.0, 9.0, None]) == [
        1,
        3,
        5,
        None,
    ]


def test_draw_uses_leading_md5_bits(apply):
    assert apply(lambda user: draw(42, "u", user), [1]) == [
        pytest.approx(0.9280169350095093)
    ]


def test_week_and_month_start_use_utc(spark, apply):
    timestamps = ["2025-08-31T23:59:59Z", "2025-09-01T00:00:00Z"]
    with setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        weeks = apply(lambda text: week_start(text.cast("timestamp")), timestamps)
        months = apply(lambda text: month_start(text.cast("timestamp")), timestamps)
    assert weeks == [date(2025, 8, 25), date(2025, 9, 1)]
    assert months == [date(2025, 8, 1), date(2025, 9, 1)]


def test_array_expressions(apply):
    assert apply(length, [[3.0, 4.0]]) == [5.0]
    assert apply(lambda vector: dot(vector, F.lit([2.0, -1.0])), [[3.0, 4.0]]) == [2.0]
    assert apply(comma_joined, [[2, 10]]) == ["2,10"]
