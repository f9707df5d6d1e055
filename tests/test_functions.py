"""Tests for parsing, label normalization and timestamp expressions."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType

from tallymark import ConfigError
from tallymark.functions.parsing import parse_or_default, parse_or_null
from tallymark.functions.text import normal_form
from tallymark.functions.times import (
    timestamp_ntz_literal,
    hour_start,
    seconds_between,
    week_start,
)
from tests.support import to_multiset, collect_tuples, table

# These malformed strings are synthetic test data.
UNPARSEABLE_VALUES = [None, "", "null", "abc", "1_0", "0x1F", "５", "5\n"]


@pytest.mark.parametrize(
    ("data_type", "default", "accepted", "refused"),
    [
        (
            IntegerType(),
            0,
            {"5": 5, "+5": 5, "-007": -7, "2147483647": 2**31 - 1},
            [" 5", "5.0", "2147483648", "-"],
        ),
        (
            LongType(),
            0,
            {"99999999999": 99_999_999_999, str(-(2**63)): -(2**63), "0": 0},
            [str(2**63), "1e3", "5L"],
        ),
        (
            DoubleType(),
            0.0,
            {
                "1": 1.0,
                "1.": 1.0,
                ".5": 0.5,
                " -2e-1 ": -0.2,
                "NaN": math.nan,
                "-Infinity": -math.inf,
            },
            [".", "1e", "nan", "inf", "1.5d", "\t1"],
        ),
        (
            BooleanType(),
            False,
            {"true": True, "TRUE": True, "False": False},
            ["yes", "t", "1", " true"],
        ),
    ],
)
def test_strict_parsing_falls_back_to_null_or_default(
    spark, data_type, default, accepted, refused
):
    expected = [(text, value, value) for text, value in accepted.items()]
    expected += [(text, None, default) for text in refused + UNPARSEABLE_VALUES]
    df = table(spark, [row[:1] for row in expected], "text string")
    text_col = col("text")
    assert to_multiset(
        df.select(
            text_col,
            parse_or_null(text_col, data_type),
            parse_or_default(text_col, data_type),
        )
    ) == to_multiset(expected)


def test_parsing_rejects_unsupported_types(spark):
    with pytest.raises(ConfigError, match="date"):
        parse_or_default(col("text"), DateType())


def test_normalization_changes_only_spaces_tabs_and_ascii_uppercase(spark):
    expected = {
        " Shopping \t CART\t": "shopping cart",
        "É X\n": "É x\n",
        " ": "",
        None: None,
    }
    labels_df = table(spark, [(label,) for label in expected], "label string")
    assert (
        dict(collect_tuples(labels_df.withColumn("form", normal_form(col("label")))))
        == expected
    )


@pytest.mark.parametrize(
    ("moment", "monday"),
    [
        (datetime(2025, 3, 9, 2, 30, 5, 7), date(2025, 3, 3)),
        (datetime(1969, 12, 29, 0, 0, 9, 1), date(1969, 12, 29)),
    ],
    ids=["daylight_saving_gap", "before_1970"],
)
def test_timestamp_expressions_ignore_session_timezone(spark, moment, monday):
    def evaluate(expression):
        return spark.range(1).select(expression).first()[0]

    timestamp_col = timestamp_ntz_literal(moment)
    expected_hour = moment.replace(minute=0, second=0, microsecond=0)
    assert evaluate(hour_start(timestamp_col)) == expected_hour
    assert evaluate(week_start(timestamp_col)) == monday
    assert evaluate(
        seconds_between(timestamp_ntz_literal(expected_hour), timestamp_col)
    ) == Decimal(str((moment - expected_hour).total_seconds()))
