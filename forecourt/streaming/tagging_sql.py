"""DuckDB reference SQL for the tagged records, used in tests."""

from forecourt.plans.merges_sql import COMPLETE_UPDATES_SQL
from forecourt.plans.models_sql import MEASURES_SQL

TAGGED_RECORDS_SQL = f"""
SELECT r.run_ts, source_file, line_no, listing_id, r.location, r.ts_hour,
    w.run_ts AS weather_run_ts, {MEASURES_SQL}
FROM (SELECT *, date_trunc('hour', listing_ts) AS ts_hour FROM {COMPLETE_UPDATES_SQL}) r
LEFT JOIN weather_updates w
    ON w.location = r.location AND w.ts_hour = r.ts_hour AND w.run_ts <= r.run_ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.run_ts, source_file, line_no ORDER BY w.run_ts DESC, entry_no DESC)
"""
