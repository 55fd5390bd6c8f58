"""Test column functions against hand-computed values and Python's standard library parsers.

The malformed inputs are synthetic test data.
"""

import csv
import itertools
import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import IntegerType, VarcharType

from larder.functions import dates
from larder.functions.casts import lenient_cast, whole_number
from larder.functions.csv_text import format_record, split_record
from larder.functions.json_text import (
    parse_object_fields,
    parse_object_values,
    parse_typed_object_fields,
)
from larder.functions.sizes import size_status, split_size, to_litres
from larder.schemas import AMOUNT
from tests.support import make_df


def apply_column_function(spark, function, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(col("text"))).collect())


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for size in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=size)
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            IntegerType(),
            {
                "6.0": 6,
                "-6.9": -6,
                "007": 7,
                "2147483647.9": 2**31 - 1,
                "2147483648": None,
            },
        ),
        (
            IntegerType(),
            dict.fromkeys(
                [None, "", " 1", "1 ", "1\n", "+1", "1.", ".5", "1e2", "1,000", "١"]
            ),
        ),
        (
            AMOUNT,
            {
                "3.695": Decimal("3.70"),
                "-2.345": Decimal("-2.35"),
                "$2.49": None,
                "9" * 37: None,
            },
        ),
        (
            AMOUNT,
            {
                "0." + "4" * 60: Decimal("0.44"),
                "9" * 36: Decimal("9" * 36),
                "9" * 36 + ".995": None,
            },
        ),
        (VarcharType(2), {"ABC": "AB", "🌿🌿🌿": "🌿🌿", " ": " ", "": "", None: None}),
    ],
)
def test_lenient_cast(spark, kind, expected):
    assert (
        apply_column_function(spark, lambda text: lenient_cast(text, kind), expected)
        == expected
    )


def test_whole_number(spark):
    expected = {
        "12": 12,
        "-3": -3,
        "12.0": None,
        "twelve": None,
        str(2**63): None,
        str(-(2**63)): -(2**63),
    }
    assert apply_column_function(spark, whole_number, expected) == expected


def test_size_conversion_and_status(spark):
    def convert_size(size):
        amount, unit = split_size(size)
        return struct(
            to_litres(amount, unit), size_status(unit, to_litres(amount, unit))
        )

    litres = {
        "12.25 OZ": 12.25 * 0.0295735,
        "145 ML": 0.145,
        "-1 LT": -1,
        "40 CT": 40 * 0.00001,
        "+.5e1 LT": 5,
    }
    malformed = [
        None,
        "",
        "12OZ",
        "12 FL OZ",
        "1 LT ",
        "x OZ",
        " OZ",
        "inf LT",
        "1e999 LT",
        "1f LT",
        "0x1 LT",
    ]
    expected = {
        **{size: (value, "converted") for size, value in litres.items()},
        **dict.fromkeys(["3 LB", "12 oz", "x LB", "1 ", " "], (None, "unknown_unit")),
        **dict.fromkeys(malformed, (None, "malformed")),
    }
    assert apply_column_function(spark, convert_size, expected) == expected


def test_week_of_label_parses_only_exact_wednesday_labels(spark):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(36525)]
    expected = {
        dates.label_of_week(day): day if day.weekday() == 2 else None for day in days
    }
    expected |= dict.fromkeys(
        [None, "", "3-Mar-21", "03-MAR-21", "03-Mar-2021", "03-Mar-21\n", "31-Feb-21"]
    )
    assert apply_column_function(spark, dates.week_of_label, expected) == expected


def test_week_labels_match_between_python_and_spark(spread_spark):
    days = [date(1998, 1, 1) + timedelta(days=offset) for offset in range(0, 9000, 13)]
    expected = {day.isoformat(): dates.label_of_week(day) for day in days}
    assert (
        apply_column_function(
            spread_spark, lambda text: dates.week_label(text.cast("date")), expected
        )
        == expected
    )
    assert dates.label_of_week(date(2009, 1, 7)) == "07-Jan-09"


def test_weekly_run_dates():
    assert dates.weekly_run_dates(date(2021, 3, 4), date(2021, 3, 11)) == [
        date(2021, 3, 4),
        date(2021, 3, 11),
    ]
    assert dates.weekly_run_dates(date(2021, 3, 5), date(2021, 3, 17)) == [
        date(2021, 3, 11)
    ]
    assert dates.weekly_run_dates(date(2021, 3, 5), date(2021, 3, 10)) == []


def test_report_time_parses_day_first_without_timezone(spread_spark):
    expected = {
        "04/05/2021 23:59": datetime(2021, 5, 4, 23, 59),
        "4/5/2021 9:5": datetime(2021, 5, 4, 9, 5),
        "14/3/2021 2:30": datetime(2021, 3, 14, 2, 30),
        **dict.fromkeys(
            [
                "31/02/2021 11:30",
                "4/5/21 9:05",
                "4/5/2021 24:00",
                "4/5/2021",
                "1/1/0000 0:00",
            ]
        ),
    }
    assert apply_column_function(spread_spark, dates.report_time, expected) == expected


def test_split_record_matches_csv_module(spark):
    lines = [
        *generate_all_strings('a,"', 8),
        '"' + 'long, ""quoted"" ' * 5000 + '",end',
    ]
    assert apply_column_function(spark, split_record, lines) == {
        line: next(csv.reader([line])) for line in lines
    }


def test_format_record_quotes_fields_only_when_needed(spark):
    expected = {
        None: ",x",
        "": '"",x',
        " a ": " a ,x",
        "a,b": '"a,b",x',
        'a"': '"a""",x',
        "\r": '"\r",x',
    }
    assert (
        apply_column_function(
            spark, lambda text: format_record(array(text, lit("x"))), expected
        )
        == expected
    )


def test_json_parsing_matches_json_module(spark):
    valid = r'{"a": "x\"\u00e9", "b": -1.5e3, "c": [true, {"a": null, "a": "s"}], "d": "7", "A": {}, "d": null}'
    rng = random.Random(1)
    bodies = {valid}
    for _ in range(6000):
        pos = rng.randrange(len(valid) + 1)
        bodies.add(
            valid[:pos]
            + rng.choice([*"{}[]\",:\\ \n'0s", ""])
            + valid[pos + rng.choice([0, 1, 1, 99]) :]
        )

    def get_json_type(value):
        type_names = {
            str: "string",
            bool: "boolean",
            list: "array",
            dict: "object",
            type(None): "null",
        }
        return type_names.get(type(value), "number")

    def parse_body(body):
        return struct(
            parse_typed_object_fields(body),
            parse_object_fields(body),
            parse_object_values(body, ["a"]),
        )

    for body, (typed, untyped, values) in apply_column_function(
        spark, parse_body, bodies
    ).items():
        try:
            expected = json.loads(body)
        except ValueError:
            expected = None
        if not isinstance(expected, dict):
            assert (typed, untyped, values) == (None, None, None), body
            continue
        assert {key: json_type for key, _, json_type in typed} == {
            k: get_json_type(v) for k, v in expected.items()
        }
        assert sorted(map(tuple, untyped)) == sorted(
            (key, text) for key, text, _ in typed
        )
        assert values.a == dict(untyped).get("a")
        for key, text in untyped:
            assert (
                text
                if get_json_type(expected[key]) in ("string", "null")
                else json.loads(text)
            ) == expected[key]
