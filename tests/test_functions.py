"""Tests for column expressions, covering edge cases in casting and division."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyvane.functions import statistics
from tallyvane.functions.dates import to_utc_date
from tallyvane.functions.numeric import clip, is_finite, safe_divide
from tallyvane.functions.parsing import is_unparseable, parse_as

INF = math.inf
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "1,200",
    " 7",
    "7\n",
    "+7",
    "1e3",
    "1.",
    ".5",
    "٣",
    "7d",
]


def evaluate(spark, schema, inputs, expression):
    return [
        row[0]
        for row in spark.createDataFrame(inputs, schema).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "bigint",
            {"12": 12, "-1.9": -1, "-0.5": 0, "007": 7, f"{2**63 - 1}.9": 2**63 - 1},
        ),
        ("bigint", {str(2**63): None}),
        ("int", {"2147483647": 2147483647, "2147483648": None}),
        ("double", {"10.5": 10.5, "-3": -3.0, "9" * 400: None}),
        (
            "date",
            {
                "2016-02-29": dt.date(2016, 2, 29),
                "2017-02-29": None,
                "0000-01-01": None,
            },
        ),
        ("date", {"2017-1-5": None, "2017-01-05 10:00": None, "2017": None}),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, data_type, cases):
    cases = cases | dict.fromkeys(INVALID_NUMBERS)
    actual = evaluate(
        spark, "text string", [(t,) for t in cases], parse_as(F.col("text"), data_type)
    )
    assert dict(zip(cases, actual)) == cases


def test_null_and_empty_strings_are_not_flagged_as_unparseable(spark):
    text = F.col("text")
    flag = is_unparseable(text, parse_as(text, "int"))
    actual = evaluate(spark, "text string", [(None,), ("",), ("1",), ("n/a",)], flag)
    assert list(map(bool, actual)) == [False, False, False, True]


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        parse_as(F.lit("1"), "binary")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_safe_divide_returns_infinity_or_null_instead_of_raising(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = {
        (6.0, 3.0): 2.0,
        (7.0, 0.0): INF,
        (-7.0, 0.0): -INF,
        (5.0, -0.0): INF,
        (0.0, 0.0): None,
        (INF, INF): None,
        (None, 0.0): None,
        (1.0, None): None,
    }
    actual = evaluate(
        spark, "a double, b double", list(cases), safe_divide(F.col("a"), F.col("b"))
    )
    assert actual == list(cases.values())


def test_is_finite_and_clip(spark):
    values = [(0.5,), (INF,), (-INF,), (None,)]
    assert evaluate(spark, "x double", values, clip(F.col("x"), -1, 1)) == [
        0.5,
        1,
        -1,
        None,
    ]
    finite_flags = evaluate(spark, "x double", [*values, (math.nan,)], is_finite("x"))
    assert finite_flags == [True, False, False, None, False]


def test_to_utc_date_ignores_session_time_zone(spark):
    seconds = [(-1,), (0,), (86_399,), (86_400,)]
    actual = evaluate(spark, "s bigint", seconds, to_utc_date(F.timestamp_seconds("s")))
    assert list(map(str, actual)) == [
        "1969-12-31",
        "1970-01-01",
        "1970-01-01",
        "1970-01-02",
    ]


def test_regression_statistics_are_null_when_undefined(spark):
    points = [("line", x, 3 - 2 * x) for x in (0.0, 1.0, 4.0)]
    points += [("flat", x, 0.1) for x in (0.0, 1.0, 4.0)]
    points += [("upright", 0.1, y) for y in (1.0, 2.0)]
    agg_funcs = (statistics.correlation, statistics.slope, statistics.intercept)
    stats_df = (
        spark.createDataFrame(points, "shape string, x double, y double")
        .groupBy("shape")
        .agg(*[agg_func("x", "y") for agg_func in agg_funcs])
    )
    assert {row[0]: row[1:] for row in stats_df.collect()} == {
        "line": pytest.approx((-1, -2, 3)),
        "flat": (None, pytest.approx(0), pytest.approx(0.1)),
        "upright": (None, None, None),
    }
