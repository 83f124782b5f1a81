"""DuckDB reference queries used to test the fact tables with imputed weather."""

from forecourt.plans.models_sql import HOURLY_LISTINGS_SQL, MEASURES_SQL

RECENT_WEATHER_SQL = f"""
SELECT h.*, w.ts_hour AS weather_ts, {MEASURES_SQL}
FROM ({HOURLY_LISTINGS_SQL}) h
LEFT JOIN weather_hourly w ON w.location = h.location
    AND epoch_us(h.ts_hour) - epoch_us(w.ts_hour) BETWEEN 0 AND 6 * 3600e6
QUALIFY row_number() OVER (PARTITION BY h.location, h.ts_hour ORDER BY w.ts_hour DESC) = 1
"""

NEIGHBOUR_WEATHER_SQL = f"""
WITH neighbours AS (
    SELECT location, (
        SELECT b.location FROM weather_locations b WHERE b.location != a.location
        ORDER BY pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2),
            b.location
        LIMIT 1) AS neighbour
    FROM weather_locations a
),
choices AS (
    SELECT h.*, if(own.ingested_at IS NULL, neighbour, location) AS chosen
    FROM ({HOURLY_LISTINGS_SQL}) h
    LEFT JOIN weather_hourly own USING (location, ts_hour)
    LEFT JOIN neighbours USING (location)
)
SELECT c.* EXCLUDE (chosen), w.location AS weather_from, {MEASURES_SQL}
FROM choices c LEFT JOIN weather_hourly w ON w.location = chosen AND w.ts_hour = c.ts_hour
"""
