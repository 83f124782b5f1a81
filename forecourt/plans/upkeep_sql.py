"""DuckDB reference queries for testing incremental fact updates against full rebuilds."""

from forecourt.plans.merges_sql import MERGED_LISTINGS_SQL, MERGED_WEATHER_SQL
from forecourt.plans.models_sql import FACT_SQL, fact_sql

_HOURLY_TOTALS_SQL = """SELECT location, date_trunc('hour', listing_ts) AS ts_hour, count(*) AS n,
    sum(price_sek) AS total"""

RECOUNTED_FACT_ROWS_SQL = f"""
WITH was AS ({_HOURLY_TOTALS_SQL} FROM vehicle_listings GROUP BY ALL),
now AS ({_HOURLY_TOTALS_SQL} FROM {MERGED_LISTINGS_SQL} GROUP BY ALL)
SELECT location, ts_hour,
    CASE WHEN was.n IS NULL THEN 'insert' WHEN now.n IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    coalesce(was.n, 0) AS old_cnt, coalesce(now.n, 0) AS new_cnt,
    was.total::DOUBLE / was.n AS old_avg_price_sek, now.total::DOUBLE / now.n AS new_avg_price_sek
FROM was FULL JOIN now USING (location, ts_hour)
WHERE was.n IS DISTINCT FROM now.n OR was.total IS DISTINCT FROM now.total
"""

BACKFILLED_FACT_ROWS_SQL = f"""
SELECT changed.*, if(weather_hourly.ingested_at IS NULL, 'filled', 'revised') AS change_type
FROM ({fact_sql("vehicle_listings", MERGED_WEATHER_SQL)} EXCEPT {FACT_SQL}) changed
LEFT JOIN weather_hourly USING (location, ts_hour)
"""
