import random
import sys
import uuid
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from kinlake.functions import json_values, times
from kinlake.functions.ids import uuid5_key
from kinlake.functions.numbers import floor_div, is_finite, rounded_ratio
from kinlake.functions.text import has_visible_text
from tests.support import evaluate, create_df, rows_of, event_store_uuid, utc


def test_uuid5_key_matches_standard_library(spark):
    numbers = [*range(500), -1, 2**63 - 1, -(2**63)]
    keys = evaluate(
        spark, lambda number: uuid5_key("user", number), "bigint", [*numbers, None]
    )
    assert keys == [*(event_store_uuid("user", number) for number in numbers), None]


def test_uuid5_key_accepts_custom_namespace(spark):
    keys = evaluate(
        spark,
        lambda number: uuid5_key("notification", number, uuid.NAMESPACE_DNS),
        "bigint",
        [1],
    )
    assert keys == ["f9778d96-7173-5094-9c24-358c84f6d165"]


def test_has_visible_text_matches_python_whitespace_definition(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff", chr(sys.maxunicode)]
    assert evaluate(spark, has_visible_text, "string", characters) == [
        not text.isspace() for text in characters
    ]


def test_is_finite_rejects_nan_and_infinity(spark):
    numbers = [0.0, -1e308, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, is_finite, "double", numbers) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_floor_div_matches_python_floor_division(spark):
    numbers = [0, 6, 7, -1, -7, -8, 2**63 - 1]
    assert evaluate(spark, lambda number: floor_div(number, 7), "bigint", numbers) == [
        n // 7 for n in numbers
    ]


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    rng = random.Random(0)
    ratios = [
        (1005, 1000),
        (-1005, 1000),
        (1, 200),
        (-1, 201),
        (0, 3),
        (2**62 + 1, 2**40),
    ]
    ratios += [
        (rng.randint(-9999, 9999), rng.choice([3, 8, 40, 200, 1000]))
        for _ in range(500)
    ]
    rounded_df = create_df(spark, "n bigint, d bigint", ratios).select(
        "n", "d", rounded_ratio(col("n"), col("d"))
    )
    for n, d, result in rows_of(rounded_df):
        assert result == float(
            (Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_timestamp_parsing_defaults_to_utc(spark):
    expected = {
        "2024-01-30": "2024-01-30 00:00:00",
        "2024-01-30 10:00:00": "2024-01-30 10:00:00",
        "2024-03-10T02:30:00.5": "2024-03-10 02:30:00.5",
        "2024-01-30T10:00:00.000001Z": "2024-01-30 10:00:00.000001",
        "2024-01-30 23:00:00-03:30": "2024-01-31 02:30:00",
        "2024-02-29T00:00:00+02:00": "2024-02-28 22:00:00",
        "1500-01-01": "1500-01-01 00:00:00",
    }
    for parse in (times.parse_timestamp_lenient, times.parse_timestamp_strict):
        assert evaluate(spark, parse, "string", [*expected, None]) == [
            *map(utc, expected.values()),
            None,
        ]


def test_lenient_parsing_returns_null_for_invalid_timestamps(spark):
    texts = [
        "",
        "12:30",
        "2024",
        "2024-1-3",
        "2023-02-29",
        "2024-01-30 24:00:00",
        " 2024-01-30",
        "2024-01-30Z",
    ]
    assert set(evaluate(spark, times.parse_timestamp_lenient, "string", texts)) == {
        None
    }


@pytest.mark.parametrize("text", ["12:30", "2024-02-30T10:00:00.000000Z"])
def test_strict_parsing_raises_on_invalid_timestamps(spark, text):
    with pytest.raises(PySparkException, match="Unreadable time"):
        create_df(spark, "text string", [(text,)]).select(
            times.parse_timestamp_strict(col("text"))
        ).collect()


def test_timestamp_format_and_parse_round_trip(spark):
    timestamps = [
        utc("1969-12-31 23:59:59.999999"),
        utc("2023-11-05 04:00:00"),
        utc("2024-01-30 00:00:00.25"),
        None,
    ]
    parsed = evaluate(
        spark,
        lambda ts: times.parse_timestamp_strict(times.format_timestamp(ts)),
        "timestamp",
        timestamps,
    )
    assert parsed == timestamps


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        utc("1969-12-31 23:59:59.999999"),
        utc("2024-01-30"),
        utc("2024-01-30 23:59:59.999999"),
    ]
    assert evaluate(spark, times.utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_microseconds_to_interval_round_trip(spark):
    micros = [0, 1, -1, times.MICROS_PER_DAY + 1, 2**62 + 1, None]
    assert (
        evaluate(
            spark,
            lambda value: times.interval_micros(times.as_interval(value)),
            "bigint",
            micros,
        )
        == micros
    )


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        times.date_range(date(2024, 1, 2), date(2024, 1, 1))


def test_parse_json_object_requires_single_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": "]"}]}\n',
        '{"a": 1, "a": 2}',
        '{"a": {"b": 1, "b": 2}}',
        '{"_malformed": "x"}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    invalid += [
        '{"a": 01}',
        '{"b": NaN}',
        '{"a": 1, "b": \'x\'}',
        '{"a": "raw\ttab"}',
        '{"a": 1, "b": "raw\ttab"}',
    ]
    is_parsed = evaluate(
        spark,
        lambda text: json_values.parse_json_object(text).isNotNull(),
        "string",
        valid + invalid,
    )
    assert dict(zip(valid + invalid, is_parsed)) == {
        **dict.fromkeys(valid, True),
        **dict.fromkeys(invalid, False),
    }


@pytest.mark.parametrize(
    ("decode", "expected"),
    [
        (
            json_values.json_string,
            {'"1"': "1", '"\\u00e9"': "\u00e9", "1": None, "[]": None, "null": None},
        ),
        (
            json_values.json_integer,
            {
                "-1": -1,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "1.0": None,
                "1e2": None,
            },
        ),
        (json_values.json_boolean, {"false": False, '"true"': None, "0": None}),
        (
            json_values.json_email,
            {
                '"a@b.co"': "a@b.co",
                '"a@b.co\\n"': None,
                '"a.@b.co"': None,
                '"a@b.c1"': None,
            },
        ),
        (
            json_values.json_email,
            {f'"{"a." * 20_000}a@b.co"': f"{'a.' * 20_000}a@b.co"},
        ),
        (
            json_values.json_ids,
            {'[{"id": 2}, 3, {"id": "4"}, {"id": 2}]': (2,), '{"id": 1}': None},
        ),
        (json_values.json_ids, {'[{"id": 1, "id": 2}, {"id": 3}]': (2, 3)}),
    ],
)
def test_json_values_are_not_coerced(spark, decode, expected):
    payloads = [f'{{"a": {value}}}' for value in expected]

    def decode_field(text):
        return decode(
            json_values.get_json_field(json_values.parse_json_object(text), "a")
        )

    assert evaluate(spark, decode_field, "string", payloads) == list(expected.values())
