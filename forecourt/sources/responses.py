"""Parse and validate the weather service's JSON responses into typed hourly readings.

A payload's `hourly` object contains a `time` array and one parallel array per measure. An absent
measure or a null element counts as a missing value. The `verdict` column is `sound` for a valid
response; otherwise it names the first check that failed:

- `http`: the request timed out or returned an error status;
- `layout`: the payload isn't JSON, has no `hourly.time` array, or has a measure that isn't an
  array of the same length;
- `value`: a timestamp isn't a valid `yyyy-MM-ddTHH:mm`, or an element is non-numeric or out of
  range;
- `repeat`: a timestamp is duplicated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.timestamps import MINUTE_PATTERN, from_utc_clock_sql
from forecourt.operators.sizing import ensure_parallelism
from forecourt.schemas import AMOUNT, CONTINUOUS_MEASURES, MEASURES

RESPONSE_KEY = ["location", "run_ts"]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Weather codes are parsed as decimals with scale 0, which rounds both 3.0 and 2.5 to 3.
_ELEMENT_TYPES = {
    **dict.fromkeys(CONTINUOUS_MEASURES, AMOUNT.simpleString()),
    "weather_code": "DECIMAL(10, 0)",
}
_TIMESTAMP_LIST_PATTERN = rf"\A(?:{MINUTE_PATTERN}(?:,|\z))*+\z"
# Matches a string array element that isn't a date, anywhere in the payload.
_NON_TIMESTAMP_STRING_PATTERN = r'[\[,]\s*+"(?!\d{4}-)[^"]*+"\s*+[,\]]'
# A payload can't contain its own hash, so it can't forge `seal` and close the envelope early.
_PAYLOAD_CHECKSUM_SQL = "string(xxhash64(payload))"
_ENVELOPE_SQL = f"""concat('{{"bodies":[', payload, ',{{"seal":"', {_PAYLOAD_CHECKSUM_SQL}, '"}}]}}')"""
# Reject payloads that inject a second `bodies` key. They must contain it, literally or escaped.
_IS_SINGLE_ENVELOPE_SQL = rf"""if(contains(payload, 'bodies') OR contains(payload, r'\u00'),
    array_size(json_object_keys({_ENVELOPE_SQL})) = 1, true)"""


def _parse_payload(element_types: Mapping[str, str]) -> Column:
    """Parse `payload` with measures as arrays of the given types, setting `unreadable` on failure.

    The parser stops after one JSON value, so the payload is wrapped in an envelope and followed
    by a checksum to detect trailing content.
    """
    measure_fields = ", ".join(
        f"{name}: ARRAY<{data_type}>" for name, data_type in element_types.items()
    )
    body_schema = (
        f"STRUCT<hourly: STRUCT<time: ARRAY<STRING>, {measure_fields}>, seal: STRING>"
    )
    return F.from_json(
        F.expr(_ENVELOPE_SQL),
        f"bodies ARRAY<{body_schema}>, unreadable STRING",
        _STRICT_JSON_OPTIONS,
    )


def _build_series_sql(parsed_col: str, name: str) -> str:
    return f"get({parsed_col}.bodies, 0).hourly.{name}"


def _build_structure_check_sql(parsed_col: str) -> str:
    n_hours_sql = f"array_size({_build_series_sql(parsed_col, 'time')})"
    lengths = (
        f"coalesce(array_size({_build_series_sql(parsed_col, name)}), {n_hours_sql})"
        for name in MEASURES
    )
    is_well_formed = f"""{parsed_col}.unreadable IS NULL AND array_size({parsed_col}.bodies) = 2
        AND get({parsed_col}.bodies, 1).seal = {_PAYLOAD_CHECKSUM_SQL} AND {_IS_SINGLE_ENVELOPE_SQL}"""
    return " AND ".join(
        [is_well_formed, *(f"{length} = {n_hours_sql}" for length in lengths)]
    )


def _build_validation_sql() -> str:
    untyped_measures = ", ".join(
        _build_series_sql("untyped", name) for name in MEASURES
    )
    codes = _build_series_sql("typed", "weather_code")
    return f"""CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http'
        WHEN ({_build_structure_check_sql("typed")} OR {_build_structure_check_sql("untyped")}) IS NOT TRUE
            THEN 'layout'
        WHEN typed.unreadable IS NOT NULL
            OR contains(to_json(array({untyped_measures})), '"')
            OR array_min({codes}) < {-(2**31)} OR array_max({codes}) >= {2**31}
            OR NOT array_join({_build_series_sql("typed", "time")}, ',') RLIKE r'{_TIMESTAMP_LIST_PATTERN}'
            OR array_size(array_compact(clock_times)) != n_hours
            THEN 'value'
        WHEN array_size(array_distinct(clock_times)) != n_hours THEN 'repeat'
        ELSE 'sound'
    END"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate responses, returning one row per response with its `verdict`.

    A valid response also has `n_hours`, a `clock_times` array of UTC wall-clock times, and a typed
    array per measure (null if absent). These columns are undefined for invalid responses.

    Parsing directly into the declared types can't distinguish a malformed structure from an
    invalid value, and coerces `"3"` to 3. The few affected payloads are reparsed as VARIANT.
    """
    needs_reparse = F.expr(
        f"typed.unreadable IS NOT NULL OR payload RLIKE r'{_NON_TIMESTAMP_STRING_PATTERN}'"
    )
    times = _build_series_sql("typed", "time")
    return (
        ensure_parallelism(responses, *RESPONSE_KEY)
        .withColumn("typed", _parse_payload(_ELEMENT_TYPES))
        .withColumn(
            "untyped",
            F.when(needs_reparse, _parse_payload(dict.fromkeys(MEASURES, "VARIANT"))),
        )
        .selectExpr(
            "*",
            f"CAST(array_size({times}) AS BIGINT) AS n_hours",
            f"try_cast({times} AS ARRAY<TIMESTAMP_NTZ>) AS clock_times",
        )
        .selectExpr(
            *RESPONSE_KEY,
            f"{_build_validation_sql()} AS verdict",
            "n_hours",
            "clock_times",
            *(
                f"{_build_series_sql('typed', name)} AS {name}"
                for name in CONTINUOUS_MEASURES
            ),
            f"try_cast({_build_series_sql('typed', 'weather_code')} AS ARRAY<INT>) AS weather_code",
        )
    )


def count_missing_values() -> Column:
    """Count the null values in a valid parsed response, including those of absent measures."""
    non_null_counts = (
        f"coalesce(array_size(array_compact({name})), 0)" for name in MEASURES
    )
    return F.expr(" + ".join(f"n_hours - {count}" for count in non_null_counts))


def get_valid_readings(parsed_df: DataFrame) -> DataFrame:
    """Explode each valid response into one row per hour, with its `location` and `run_ts`."""
    # arrays_zip pads an empty array with nulls, whereas a null array would drop every hour.
    series = ", ".join(
        ["clock_times", *(f"coalesce({name}, array())" for name in MEASURES)]
    )
    explode_sql = f"inline(if(verdict = 'sound', arrays_zip({series}), NULL))"
    readings = parsed_df.selectExpr(
        *RESPONSE_KEY, f"{explode_sql} AS (clock_time, {', '.join(MEASURES)})"
    )
    ts_hour = f"{from_utc_clock_sql('clock_time')} AS ts_hour"
    return readings.selectExpr(*RESPONSE_KEY, ts_hour, *MEASURES)
