"""Tests for scalar value parsing. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, timestamp_seconds

from streetdues.functions import parsing, utc
from tests.building import frame
from tests.comparing import assert_rows


@pytest.fixture(
    params=[("true", "UTC"), ("false", "Pacific/Auckland")],
    ids=["ansi", "legacy-elsewhere"],
)
def expect(spark, settings, request):
    """Check an expression against input/expected pairs under two ANSI mode and time zone configurations."""
    settings(
        dict(
            zip(("spark.sql.ansi.enabled", "spark.sql.session.timeZone"), request.param)
        )
    )

    def check(expression, cases: dict, data_type: str = "string") -> None:
        input_df = frame(spark, f"given {data_type}", [(value,) for value in cases])
        assert_rows(
            input_df.select("given", expression(col("given"))), list(cases.items())
        )

    return check


def wrap_json_string_parser(parser):
    return lambda _: expr(parser("concat(' ', given)"))


def test_parse_integer_accepts_only_ascii_32_bit_integers(expect):
    valid = {"5": 5, " 5 ": 5, "\t5\n": 5, "+5": 5, "-05": -5, "2147483647": 2**31 - 1}
    invalid = [
        None,
        "",
        " ",
        "1.5",
        "5.",
        "1e2",
        "+",
        "5 5",
        "2147483648",
        "\x005",
        "\xa05",
        "٥",
    ]
    expect(parsing.parse_integer, {**valid, **dict.fromkeys(invalid)})


def test_closure_timestamps_must_be_valid_and_match_format(expect):
    valid = {
        "01/03/2023 7:05": datetime(2023, 3, 1, 7, 5),
        "01/03/2023 07:05": datetime(2023, 3, 1, 7, 5),
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
    }
    invalid = [
        *("29/02/2023 7:00", "01/03/2023 24:00", "01/03/2023 7:60", "01/03/0000 7:00"),
        *(
            "1/3/2023 7:00",
            "01/03/2023 007:00",
            "01/03/+12023 7:00",
            "01/03/2023 7:00:00",
        ),
        *(" 01/03/2023 7:00", "01/03/2023 7:00\n", "01/03/2023", "", None),
    ]
    expect(
        lambda text: parsing.parse_timestamp(text, parsing.CLOSURE_TIME_FORMAT),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_register_timestamps_require_two_digit_hours_and_seconds(expect):
    expect(
        lambda text: parsing.parse_timestamp(text, parsing.REGISTER_TIME_FORMAT),
        {
            "02/01/2024 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
            "02/01/2024 3:04:05": None,
        },
    )


def test_epoch_millis_are_truncated_toward_zero(expect):
    cases = {
        0: None,
        -999: date(1970, 1, 1),
        -1000: date(1969, 12, 31),
        86_399_999: date(1970, 1, 1),
        86_400_000: date(1970, 1, 2),
        2**63 - 1: None,
        -(2**63): None,
    }
    expect(parsing.epoch_millis_to_date, cases, "bigint")


def test_sentinel_values_become_null(expect):
    expect(parsing.null_numeric_sentinel, {0: None, 7: 7, None: None}, "int")
    expect(
        parsing.null_text_sentinel, {"0": None, " 0 ": None, "00": "00", " a ": " a "}
    )


def test_utc_date_ignores_session_time_zone(expect):
    cases = {-1: date(1969, 12, 31), 0: date(1970, 1, 1), 86_399: date(1970, 1, 1)}
    expect(lambda seconds: utc.utc_date(timestamp_seconds(seconds)), cases, "bigint")


def test_strict_parsing_error_includes_invalid_value(spark):
    parsed = parsing.parse_integer(col("text"), strict=True)
    assert_rows(
        frame(spark, "text string", [("5",), (None,)]).select(parsed), [(5,), (None,)]
    )
    with pytest.raises(SparkRuntimeException, match="unreadable integer: '1.5'"):
        frame(spark, "text string", [("1.5",)]).select(parsed).collect()
