"""Tests for column expressions: UTC timestamps, strict numeric parsing and CSV splitting."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from forecourt.functions import csv_text, numbers, timestamps
from tests.support import settings, values


def evaluate(spark, expression, inputs):
    df = spark.createDataFrame(pa.table({"x": inputs}))
    return [value for (value,) in values(df.select(expression))]


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(params=["UTC", "Asia/Kathmandu", "Europe/Stockholm"])
def zoned_spark(request, spark):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield spark


def test_hours_and_dates_use_utc_including_before_epoch(zoned_spark):
    instants = [
        parse_utc("2026-03-29T01:59:59.999999"),
        parse_utc("2026-03-29T02:00"),
        parse_utc("1969-12-31T23:30"),
    ]
    assert evaluate(zoned_spark, timestamps.utc_hour("x"), instants) == [
        parse_utc("2026-03-29T01:00"),
        parse_utc("2026-03-29T02:00"),
        parse_utc("1969-12-31T23:00"),
    ]
    assert evaluate(zoned_spark, timestamps.utc_date("x"), instants)[1:] == [
        date(2026, 3, 29),
        date(1969, 12, 31),
    ]
    assert evaluate(zoned_spark, timestamps.is_on_the_hour("x"), instants) == [
        False,
        True,
        False,
    ]


def test_timestamps_format_as_utc_during_session_dst_gap(zoned_spark):
    instants = [
        parse_utc("2026-03-29T02:30:00"),
        parse_utc("2026-03-29T02:30:00.000120"),
    ]
    assert evaluate(zoned_spark, timestamps.iso_utc("x"), instants) == [
        "2026-03-29T02:30:00Z",
        "2026-03-29T02:30:00.00012Z",
    ]
    assert (
        evaluate(zoned_spark, timestamps.format_utc_stamp("x"), instants)[0]
        == "20260329_023000"
    )


def test_parse_instant_requires_valid_timestamp_with_offset(zoned_spark):
    cases = {
        "2026-02-12T03:30:00+02:00": parse_utc("2026-02-12T01:30"),
        "2024-02-29T00:00:00.5Z": parse_utc("2024-02-29T00:00:00.5"),
        "2026-02-29T00:00:00Z": None,
        "2026-02-12T24:00:00Z": None,
        "2026-02-12T01:00:00": None,
        "2026-02-12 01:00:00Z": None,
        "2026-02-12T01:00:00.1234567Z": None,
        "2026-02-12T01:00:00Z\n": None,
    }
    assert evaluate(zoned_spark, timestamps.parse_instant("x"), list(cases)) == list(
        cases.values()
    )


def test_parse_amount_requires_plain_decimals_and_rounds_half_up(spark):
    valid_cases = {
        "007": "7",
        "-1.0000005": "-1.000001",
        "0.0000004": "0",
        "9" * 18: "9" * 18,
    }
    invalid_inputs = ["1e3", " 1", "1,5", "NaN", "-", "", "9" * 18 + ".9999995", "١٢"]
    parsed = evaluate(spark, numbers.parse_amount("x"), [*valid_cases, *invalid_inputs])
    assert parsed == [
        *map(Decimal, valid_cases.values()),
        *[None] * len(invalid_inputs),
    ]


def test_parse_integer_rejects_overflow_and_non_integers(spark):
    texts = ["-2147483648", "2147483648", "2019.0", "20l9"]
    assert evaluate(spark, numbers.parse_integer("x"), texts) == [
        -(2**31),
        None,
        None,
        None,
    ]


def test_amount_text_omits_exponent_and_trailing_zeros(spark):
    texts = ["100", "0", "0.000001", "-10.5"]
    assert evaluate(spark, numbers.amount_text("x"), list(map(Decimal, texts))) == texts


def test_rounded_mean_avoids_double_rounding(spark):
    totals = list(
        map(Decimal, ["0.499999", "0.500000", "-0.499999", "-0.500000", "2.500000"])
    )
    mean = numbers.rounded_mean_from_total("CAST(x AS DECIMAL(34, 6))", "1000000L")
    assert evaluate(spark, mean, totals) == [
        Decimal(n) / 10**6 for n in (0, 1, 0, -1, 3)
    ]


def test_records_split_on_unquoted_newlines(spark):
    text = '\ufeffa,b\r\n\r\n"x\n\ny",1\n\nlone\rreturn,2'
    assert evaluate(spark, csv_text.split_records("x"), [text]) == [
        ["a,b", '"x\n\ny",1', "lone\rreturn,2"]
    ]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    records = [',"a,""b""",', 'a"b', '"a"b', ' "a"', '"a']
    assert evaluate(spark, csv_text.split_fields("x"), records) == [
        ["", '"a,""b"""', ""],
        *[None] * 4,
    ]


def test_large_quoted_field_does_not_overflow_stack(spark):
    field = '"' + 'a""\n' * 200_000 + '"'
    assert evaluate(spark, csv_text.split_records("x"), [field]) == [[field]]
    assert evaluate(spark, csv_text.split_fields("x"), [field]) == [[field]]
