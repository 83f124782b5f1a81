"""DuckDB reference SQL for the compacted archive, used by the tests to verify results."""

from forecourt.sources.drops_sql import PARSED_CSV_FILES_SQL

SUBMITTED_RECORDS_SQL = (
    f"WITH {PARSED_CSV_FILES_SQL} SELECT * EXCLUDE (load_ok) FROM sound_records"
)
