"""Fuzz tests comparing the CSV and JSON parsers with pure-Python reference implementations."""

import json
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from forecourt.schemas import LISTING_COLUMNS, MEASURES
from forecourt.sources.drops import validate_csv_files, get_valid_updates, typed_records
from forecourt.sources.inbox import read_csv_files
from forecourt.sources.responses import parse_responses, get_valid_readings
from tests.support import (
    make_weather_payload,
    drop,
    make_dataframe,
    collect_as_dict,
    write_raw_files,
    make_csv_record,
    values,
)


class ValidationError(Exception):
    """Raised for invalid input, with the validation verdict as its only argument."""


def require(condition, verdict):
    if not condition:
        raise ValidationError(verdict)


def mutate_text(text, replacements, count):
    """Yield `count` variants of `text`, each with one or two random spans or tokens replaced."""
    rng = Random(0)
    for _ in range(count):
        variant = text
        for _ in range(rng.choice([1, 1, 2])):
            pattern = rng.choice(
                ["", ".", "..", r"[\w.:-]+", r"[-\d][\w.:-]*", r"\[[^]]*]|$"]
            )
            match = rng.choice(list(re.finditer(pattern, variant, re.S)))
            variant = (
                variant[: match.start()]
                + rng.choice(replacements)
                + variant[match.end() :]
            )
        yield variant


def collect_parse_results(texts, parser):
    """Return the validation verdict for each input and the rows parsed from valid inputs."""
    verdicts, rows = {}, set()
    for name, text in texts.items():
        try:
            parsed_rows = parser(text)
            require(len({row[0] for row in parsed_rows}) == len(parsed_rows), "repeat")
        except ValidationError as error:
            (verdicts[name],) = error.args
        else:
            verdicts[name] = "sound"
            rows |= {(name, *row) for row in parsed_rows}
    assert set(verdicts.values()) == {"sound", "layout", "value", "repeat"}
    return verdicts, rows


def parse_timestamp(text, pattern):
    require(isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII), "value")
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise ValidationError("value") from None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def amount(number):
    require(isinstance(number, Decimal) and abs(number) < 10**18, "value")
    return number.quantize(Decimal("0.000001"), ROUND_HALF_UP)


def integer(number):
    require(
        isinstance(number, Decimal) and -(2**31) - 0.5 < number < 2**31 - 0.5, "value"
    )
    return int(number.to_integral_value(ROUND_HALF_UP))


def read_response(text):
    def reject_constant(_):
        raise ValueError

    try:
        payload = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
        times = payload["hourly"]["time"]
    except (ValueError, KeyError, TypeError):
        raise ValidationError("layout") from None
    require(isinstance(times, list), "layout")
    raw_series = [payload["hourly"].get(name) for name in MEASURES]
    series = [[None] * len(times) if items is None else items for items in raw_series]
    require(
        all(isinstance(items, list) and len(items) == len(times) for items in series),
        "layout",
    )
    typed_series = [
        [None if item is None else convert(item) for item in items]
        for convert, items in zip([amount, amount, amount, integer], series)
    ]
    return list(
        zip(
            [parse_timestamp(time, r"\d{4}-\d\d-\d\dT\d\d:\d\d") for time in times],
            *typed_series,
        )
    )


def split_csv(text):
    field_pattern = re.compile(
        r'(?:"((?:[^"]|"")*+)"|((?:[^",\r\n]|\r(?!\n))*))(,|\r?\n)'
    )
    text = text.removeprefix("\ufeff") + "\r\n"
    records = []
    record = []
    offset = 0
    while offset < len(text):
        require(match := field_pattern.match(text, offset), "layout")
        (quoted, unquoted, delimiter), offset = match.groups(), match.end()
        if record or unquoted != "" or delimiter == ",":
            record.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if record and delimiter != ",":
            records, record = [*records, record], []
    return records


def read_drop(text):
    def parse_decimal(field, pattern):
        require(re.fullmatch(pattern, field, re.ASCII), "value")
        return Decimal(field)

    header, *records = split_csv(text) or [[]]
    require(all(header.count(name) == 1 for name in LISTING_COLUMNS), "layout")
    require(all(len(record) == len(header) for record in records), "layout")
    rows = []
    for record in records:
        listing_id, listing_ts, *text_fields, year, price, km = (
            record[header.index(c)] for c in LISTING_COLUMNS
        )
        require(listing_id and all(text_fields), "value")
        listing_ts = parse_timestamp(
            listing_ts,
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)",
        )
        amounts = (
            amount(parse_decimal(field, r"-?\d+(\.\d+)?")) for field in (price, km)
        )
        rows.append(
            (
                listing_id,
                listing_ts,
                *text_fields,
                integer(parse_decimal(year, r"-?\d+")),
                *amounts,
            )
        )
    return rows


def test_fuzzed_responses_match_reference_parser(spark):
    valid_payload = make_weather_payload(
        [0, 1], temperature_2m=[-1.5, 2], weather_code=[3.0, None], note=[0, 'a"b']
    )
    replacements = [
        *'[]{}",:0 -.e\\\n',
        "",
        "null",
        "true",
        '"7"',
        '"\\u0037"',
        "[]",
        "{}",
        "NaN",
    ]
    replacements += ["2.5e-6", "1e18", "2147483647.5", "0.12345649999999999999"]
    replacements += ["2026-03-02T00:00", "2026-03-02T01:00"] * 2
    texts = {
        str(n): text
        for n, text in enumerate(mutate_text(valid_payload, replacements, 6000))
    }
    expected_verdicts, expected_readings = collect_parse_results(texts, read_response)
    rows = [{"location": name, "payload": text} for name, text in texts.items()]
    parsed_df = parse_responses(make_dataframe(spark, "weather_payloads", rows))
    verdicts = collect_as_dict(parsed_df, "location", "verdict")
    assert [
        (texts[n], verdicts[n]) for n in texts if verdicts[n] != expected_verdicts[n]
    ] == []
    assert (
        set(values(get_valid_readings(parsed_df).drop("run_ts"))) == expected_readings
    )


def test_fuzzed_csv_files_match_reference_parser(spark, tmp_path):
    valid_csv = drop(
        make_csv_record("A", "-1.0000005", model='"a,""b""\nc"'),
        make_csv_record("B", mileage_km='"7"'),
    )
    replacements = [
        *'",\r\n .-0Aå\ufeff',
        "",
        '""',
        "\r\n",
        "\n\n",
        "make",
        "9" * 19,
        "0.0000015",
    ]
    texts = {
        f"{n}.csv": text
        for n, text in enumerate(mutate_text(valid_csv, replacements, 4000))
    }
    expected_verdicts, expected_listings = collect_parse_results(texts, read_drop)
    write_raw_files(tmp_path, texts)
    records_df = typed_records(read_csv_files(spark, tmp_path, whole_bytes=90))
    validation_df = validate_csv_files(records_df)
    verdicts = collect_as_dict(validation_df, "file_name", "verdict")
    assert [
        (texts[n], verdicts[n]) for n in texts if verdicts[n] != expected_verdicts[n]
    ] == []
    assert (
        set(
            values(
                get_valid_updates(records_df, validation_df),
                "source_file",
                *LISTING_COLUMNS,
            )
        )
        == expected_listings
    )
