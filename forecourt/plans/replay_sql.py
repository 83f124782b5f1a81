"""DuckDB reference queries for replaying the recorded runs, used to verify results in tests."""

from forecourt.plans.merges_sql import merged_listings_sql, merged_weather_sql
from forecourt.plans.models_sql import fact_sql
from forecourt.sources.drops_sql import PARSED_CSV_FILES_SQL
from forecourt.sources.responses_sql import PARSED_RESPONSES_SQL

LOADED_LISTINGS_SQL = f"""
WITH {PARSED_CSV_FILES_SQL} FROM {merged_listings_sql("(FROM sound_records WHERE load_ok)")}
"""

LOADED_WEATHER_SQL = f"""
WITH {PARSED_RESPONSES_SQL} FROM {merged_weather_sql("(FROM sound_readings WHERE load_ok)")}
"""

LOAD_LOG_SQL = f"""
WITH {PARSED_CSV_FILES_SQL}, {PARSED_RESPONSES_SQL},
loads AS (
    SELECT 'listings' AS feed, run_ts, load_ok, count(*) FILTER (verdict != 'ignored') AS inputs,
        sum(n_records) AS submitted
    FROM drop_verdicts GROUP BY ALL
    UNION ALL
    SELECT 'weather', run_ts, load_ok, count(*), sum(n_hours) FROM response_verdicts GROUP BY ALL
),
inserts AS (
    SELECT 'listings' AS feed, min(run_ts) AS run_ts
    FROM sound_records ANTI JOIN vehicle_listings USING (listing_id)
    WHERE load_ok GROUP BY listing_id
    UNION ALL
    SELECT 'weather', min(run_ts)
    FROM sound_readings ANTI JOIN weather_hourly USING (location, ts_hour)
    WHERE load_ok GROUP BY location, ts_hour
)
SELECT feed, run_ts, inputs, if(load_ok, 'loaded', 'failed') AS status,
    if(load_ok, coalesce(submitted, 0), 0)::BIGINT AS rows_submitted,
    if(feed = 'listings',
        (SELECT count(*) FROM vehicle_listings), (SELECT count(*) FROM weather_hourly))
    + (SELECT count(*) FROM inserts i WHERE i.feed = loads.feed AND i.run_ts <= loads.run_ts)
        AS table_rows
FROM loads
"""

_LAST_BUILD_FILTER_SQL = "load_ok AND run_ts <= (SELECT max(run_ts) FROM clean_runs)"

LAST_BUILT_FACT_SQL = f"""
WITH {PARSED_CSV_FILES_SQL}, {PARSED_RESPONSES_SQL},
clean_runs AS (
    SELECT run_ts FROM (FROM drop_verdicts UNION ALL BY NAME FROM response_verdicts)
    GROUP BY run_ts HAVING bool_and(load_ok)
),
listings AS {merged_listings_sql(f"(FROM sound_records WHERE {_LAST_BUILD_FILTER_SQL})")},
weather AS {merged_weather_sql(f"(FROM sound_readings WHERE {_LAST_BUILD_FILTER_SQL})")}
{fact_sql("listings", "weather")}
"""

FILE_RECONCILIATION_SQL = f"""
WITH {PARSED_CSV_FILES_SQL},
winners AS (
    SELECT listing_id, source_file AS file_name, run_ts FROM sound_records WHERE load_ok
    QUALIFY 1 = row_number() OVER (PARTITION BY listing_id ORDER BY run_ts DESC, source_file DESC)
)
SELECT file_name, run_ts,
    CASE WHEN verdict = 'ignored' THEN 'ignored' WHEN load_ok THEN 'archived' ELSE 'held' END
        AS state,
    count(listing_id) AS rows_current
FROM drop_verdicts LEFT JOIN winners USING (file_name, run_ts) GROUP BY ALL
"""
