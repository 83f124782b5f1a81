"""DuckDB reference queries for testing the staging checks."""

from forecourt.plans.models_sql import ATTRIBUTES_SQL, MEASURES_SQL

RECORDS_WITHOUT_ID_SQL = "FROM listing_updates WHERE listing_id IS NULL"

DUPLICATE_IDS_SQL = f"""
SELECT listing_id, count(*) AS n_rows, count(DISTINCT (run_ts, source_file)) AS n_files,
    count(DISTINCT ({ATTRIBUTES_SQL})) AS n_variants
FROM listing_updates WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING n_rows > 1
"""

DUPLICATE_ID_COUNTS_SQL = f"SELECT listing_id, n_rows FROM ({DUPLICATE_IDS_SQL})"

CHECK_OUTCOMES_SQL = f"""
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_vehicle_listings', 'listing_id', 'not_null',
        (SELECT count(*) - count(listing_id) FROM listing_updates)),
    ('stg_vehicle_listings', 'listing_id', 'unique', (SELECT count(*) FROM ({DUPLICATE_IDS_SQL}))),
    ('stg_weather_hourly', 'location', 'not_null',
        (SELECT count(*) - count(location) FROM weather_updates)),
    ('stg_weather_hourly', 'ts_hour', 'not_null',
        (SELECT count(*) - count(ts_hour) FROM weather_updates))
) checks(model_name, column_name, check_name, failures)
"""

FAILING_READINGS_SQL = f"""
SELECT column_name, location, run_ts, entry_no, ts_hour, {MEASURES_SQL}, count(*) AS n_rows
FROM weather_updates, (VALUES ('location'), ('ts_hour')) checked(column_name)
WHERE if(column_name = 'location', location IS NULL, ts_hour IS NULL) GROUP BY ALL
"""
