"""DuckDB reference query for the rows written by recovery, used to verify results in tests."""

from forecourt.plans.models_sql import ATTRIBUTES_SQL
from forecourt.sources.drops_sql import PARSED_CSV_FILES_SQL

RECOVERED_ROWS_SQL = f"""
WITH {PARSED_CSV_FILES_SQL},
loaded AS (
    SELECT listing_id, max(run_ts) AS last_load FROM sound_records WHERE load_ok GROUP BY ALL
),
candidates AS (
    FROM sound_records WHERE NOT load_ok
    QUALIFY 1 = row_number() OVER (PARTITION BY listing_id ORDER BY run_ts DESC, source_file DESC)
)
SELECT listing_id, {ATTRIBUTES_SQL}, source_file, run_ts,
    if(last_load IS NOT NULL OR listing_id IN (SELECT listing_id FROM vehicle_listings),
        'update', 'insert') AS change_type
FROM candidates LEFT JOIN loaded USING (listing_id)
WHERE last_load IS NULL OR last_load < run_ts
"""
