"""DuckDB SQL reference implementation of weather response parsing, used by the tests."""

from forecourt.schemas import CONTINUOUS_MEASURES, MEASURES


def _format_and_join(
    template: str, separator: str = ", ", names: list[str] = MEASURES
) -> str:
    return separator.join(template.format(name) for name in names)


_INVALID_SERIES_TEMPLATE = """(json_type({0}_all) != 'NULL'
    AND (json_type({0}_all) != 'ARRAY'
        OR json_array_length({0}_all) != json_array_length(times)))"""
_NUMBER_TEMPLATE = "if(json_type({0}_json) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), {0}_json::VARCHAR, NULL)"
_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d"

# Common table expressions that define `response_verdicts` and `sound_readings`.
PARSED_RESPONSES_SQL = f"""
response_series AS MATERIALIZED (
    SELECT location, run_ts, http_status, if(json_valid(payload), payload, NULL) AS body,
        json_extract(body, '$.hourly.time') AS times,
        {_format_and_join("json_extract(body, '$.hourly.{0}') AS {0}_all")},
        json_type(times) IS DISTINCT FROM 'ARRAY' OR {_format_and_join(_INVALID_SERIES_TEMPLATE, " OR ")} AS misshapen
    FROM weather_payloads
),
response_hours AS MATERIALIZED (
    SELECT location, run_ts, true AS is_hour,
        if(regexp_full_match(minute, '{_MINUTE_PATTERN}'), try_cast(minute || ':00Z' AS TIMESTAMPTZ), NULL)
            AS ts_hour,
        {_format_and_join(f"try_cast({_NUMBER_TEMPLATE} AS DECIMAL(24, 6)) AS {{0}}", names=CONTINUOUS_MEASURES)},
        try_cast(try_cast({_NUMBER_TEMPLATE.format("weather_code")} AS DECIMAL(24, 0)) AS INT)
            AS weather_code,
        ts_hour IS NULL OR {_format_and_join("(json_type({0}_json) != 'NULL' AND {0} IS NULL)", " OR ")}
            AS unfit
    FROM (
        SELECT location, run_ts, unnest(json_extract_string(times, '$[*]')) AS minute,
            {_format_and_join("unnest(json_extract({0}_all, '$[*]')) AS {0}_json")}
        FROM response_series WHERE misshapen IS NOT TRUE)
),
response_verdicts AS MATERIALIZED (
    SELECT location, run_ts, verdict, if(verdict = 'sound', n_hours, NULL) AS n_hours,
        if(verdict = 'sound', 4 * n_hours - n_values, NULL) AS n_nulls,
        bool_and(verdict = 'sound') OVER (PARTITION BY run_ts) AS load_ok
    FROM (
        SELECT location, run_ts, count(is_hour) AS n_hours,
            {_format_and_join("count({0})", " + ")} AS n_values,
            CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http'
                WHEN misshapen THEN 'layout'
                WHEN bool_or(unfit) THEN 'value'
                WHEN count(DISTINCT ts_hour) < count(is_hour) THEN 'repeat'
                ELSE 'sound' END AS verdict
        FROM response_series LEFT JOIN response_hours USING (location, run_ts)
        GROUP BY location, run_ts, http_status, misshapen)
),
sound_readings AS (
    SELECT location, run_ts, ts_hour, {_format_and_join("{0}")}, load_ok
    FROM response_hours JOIN response_verdicts USING (location, run_ts) WHERE verdict = 'sound'
)
"""
