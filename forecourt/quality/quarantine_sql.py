"""DuckDB reference query for testing record quarantine."""

from forecourt.schemas import LISTING_COLUMNS
from forecourt.sources.drops_sql import PARSED_CSV_FILES_SQL

_ERRORS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"""
    SELECT file_name, run_ts, line_no, {position} AS place,
        if({name}_text = '', 'empty', 'unparsable') AS reason, '{name}' AS column_name,
        nullif({name}_text, '') AS field_text
    FROM intact WHERE {name} IS NULL""" for position, name in enumerate(LISTING_COLUMNS)
)

QUARANTINED_RECORDS_SQL = f"""
WITH {PARSED_CSV_FILES_SQL},
intact AS (FROM drop_records JOIN drop_verdicts USING (file_name, run_ts) WHERE verdict != 'layout')
SELECT * EXCLUDE (place)
FROM (
    {_ERRORS_BY_COLUMN_SQL}
    UNION ALL
    SELECT file_name, run_ts, line_no, {len(LISTING_COLUMNS)}, 'repeat', 'listing_id', listing_id
    FROM intact QUALIFY count(*) OVER (PARTITION BY file_name, run_ts, listing_id) > 1)
QUALIFY place = min(place) OVER (PARTITION BY file_name, run_ts, line_no)
"""
