"""DuckDB reference queries for testing file and response validation."""

from forecourt.sources.drops_sql import PARSED_CSV_FILES_SQL
from forecourt.sources.responses_sql import PARSED_RESPONSES_SQL

FILE_VALIDATION_SQL = f"WITH {PARSED_CSV_FILES_SQL} FROM drop_verdicts"

RESPONSE_VALIDATION_SQL = f"WITH {PARSED_RESPONSES_SQL} FROM response_verdicts"

VALID_READINGS_SQL = (
    f"WITH {PARSED_RESPONSES_SQL} SELECT * EXCLUDE (load_ok) FROM sound_readings"
)

LATEST_RECORDS_PER_RUN_SQL = f"""
WITH {PARSED_CSV_FILES_SQL}
SELECT * EXCLUDE (line_no, run_ts, load_ok), run_ts AS ingested_at FROM sound_records
QUALIFY source_file = max(source_file) OVER (PARTITION BY listing_id, run_ts)
"""

DUPLICATE_DROPS_SQL = """
SELECT file_name, run_ts, first(file_name) OVER copies AS first_file_name,
    first(run_ts) OVER copies AS first_run_ts, row_number() OVER copies - 1 AS copy_no
FROM listing_drops WHERE ends_with(file_name, '.csv') AND content != ''
WINDOW copies AS (PARTITION BY content ORDER BY run_ts, file_name)
QUALIFY copy_no > 0
"""
