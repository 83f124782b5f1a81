"""DuckDB SQL reference implementation of CSV parsing and validation, used by the tests.

It uses a different algorithm from the loader: the text is split on every line feed, and a line
is merged with the previous one if it is preceded by an odd number of quotes.
"""

from forecourt.schemas import LISTING_COLUMNS

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_AMOUNT_PATTERN = r"-?\d+(\.\d+)?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)
_TEXT_COLUMNS_SQL = ", ".join(
    f"fields[list_position(header, '{c}')] AS {c}_text" for c in LISTING_COLUMNS
)
_ANY_NULL_SQL = " OR ".join(f"{name} IS NULL" for name in LISTING_COLUMNS)

# Common table expressions that define `drop_records`, `drop_verdicts` and `sound_records`.
PARSED_CSV_FILES_SQL = rf"""
drop_lines AS (
    SELECT file_name, run_ts, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
        len(lines) AS n_lines
    FROM (
        SELECT *, string_split(regexp_replace(content, '^\x{{FEFF}}', ''), chr(10)) AS lines
        FROM listing_drops WHERE ends_with(file_name, '.csv'))
),
drop_texts AS (
    SELECT file_name, run_ts, start, string_agg(line, chr(10) ORDER BY place) AS joined,
        if(max(place) < max(n_lines), regexp_replace(joined, '\r$', ''), joined) AS text
    FROM (
        SELECT *, max(if(quotes_before % 2 = 0, place, NULL)) OVER by_line AS start
        FROM (
            SELECT *, len(line) - len(replace(line, '"', '')) AS quotes,
                sum(quotes) OVER (PARTITION BY file_name, run_ts ORDER BY place) - quotes
                    AS quotes_before
            FROM drop_lines)
        WINDOW by_line AS (PARTITION BY file_name, run_ts ORDER BY place))
    GROUP BY file_name, run_ts, start
),
drop_fields AS MATERIALIZED (
    SELECT file_name, run_ts,
        (row_number() OVER (PARTITION BY file_name, run_ts ORDER BY start) - 1)::INT AS line_no,
        if(regexp_full_match(text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*'),
            [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(text || ',', '({_FIELD_PATTERN}),', 1)],
            NULL) AS fields
    FROM drop_texts WHERE text != ''
),
drop_headers AS (
    SELECT file_name, run_ts, fields AS header FROM drop_fields
    WHERE line_no = 0
        AND list_sort([f FOR f IN fields IF list_contains({LISTING_COLUMNS}, f)])
            = list_sort({LISTING_COLUMNS})
),
drop_records AS MATERIALIZED (
    SELECT file_name, run_ts, line_no, len(fields) IS DISTINCT FROM len(header) AS misshapen,
        {_TEXT_COLUMNS_SQL},
        nullif(listing_id_text, '') AS listing_id,
        if(regexp_full_match(listing_ts_text, '{_TIMESTAMP_PATTERN}'),
            try_cast(listing_ts_text AS TIMESTAMPTZ), NULL) AS listing_ts,
        nullif(location_text, '') AS location,
        nullif(make_text, '') AS make,
        nullif(model_text, '') AS model,
        if(regexp_full_match(vehicle_year_text, '-?\d+'),
            try_cast(vehicle_year_text AS INT), NULL) AS vehicle_year,
        if(regexp_full_match(price_sek_text, '{_AMOUNT_PATTERN}'),
            try_cast(price_sek_text AS DECIMAL(24, 6)), NULL) AS price_sek,
        if(regexp_full_match(mileage_km_text, '{_AMOUNT_PATTERN}'),
            try_cast(mileage_km_text AS DECIMAL(24, 6)), NULL) AS mileage_km
    FROM drop_fields JOIN drop_headers USING (file_name, run_ts) WHERE line_no > 0
),
drop_verdicts AS MATERIALIZED (
    SELECT file_name, run_ts, verdict,
        if(verdict IN ('ignored', 'layout'), NULL, n_records) AS n_records,
        bool_and(verdict IN ('sound', 'ignored')) OVER (PARTITION BY run_ts) AS load_ok
    FROM (
        SELECT file_name, run_ts, count(line_no) AS n_records,
            CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
                WHEN count(header) = 0 OR bool_or(misshapen) THEN 'layout'
                WHEN bool_or(line_no IS NOT NULL AND ({_ANY_NULL_SQL})) THEN 'value'
                WHEN count(DISTINCT listing_id) < count(line_no) THEN 'repeat'
                ELSE 'sound' END AS verdict
        FROM listing_drops
        LEFT JOIN drop_headers USING (file_name, run_ts)
        LEFT JOIN drop_records USING (file_name, run_ts)
        GROUP BY file_name, run_ts)
),
sound_records AS (
    SELECT {", ".join(LISTING_COLUMNS)}, file_name AS source_file, line_no, run_ts, load_ok
    FROM drop_records JOIN drop_verdicts USING (file_name, run_ts) WHERE verdict = 'sound'
)
"""
