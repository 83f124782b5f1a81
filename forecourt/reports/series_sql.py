"""DuckDB reference queries used to test the time series reports."""

from forecourt.plans.models_sql import HOURLY_LISTINGS_SQL

DAILY_ROLLUP_SQL = """
WITH listed AS (
    SELECT location, listing_ts::DATE AS utc_day, count(*) AS listings_cnt,
        count(DISTINCT hour(listing_ts)) AS active_hours, avg(price_sek)::DOUBLE AS avg_price_sek
    FROM vehicle_listings GROUP BY ALL
)
SELECT listed.*, count(ts_hour) AS weather_rows, min(temperature_2m) AS min_temperature,
    max(temperature_2m) AS max_temperature, max(wind_speed_10m) AS max_wind,
    sum(precipitation)::DOUBLE AS total_precipitation
FROM listed LEFT JOIN weather_hourly w ON w.location = listed.location AND ts_hour::DATE = utc_day
GROUP BY ALL
"""

GAP_FILLED_SERIES_SQL = f"""
WITH hourly AS ({HOURLY_LISTINGS_SQL}),
hours AS (
    SELECT location, unnest(generate_series(min(ts_hour), max(ts_hour), INTERVAL 1 HOUR)) AS ts_hour
    FROM hourly GROUP BY location
)
SELECT hours.*, if(hourly.ts_hour = hours.ts_hour, listings_cnt, 0) AS listings_cnt, avg_price_sek,
    date_diff('hour', hourly.ts_hour, hours.ts_hour) AS hours_stale
FROM hours ASOF JOIN hourly ON hourly.location = hours.location AND hourly.ts_hour <= hours.ts_hour
"""

ROLLING_24H_STATS_SQL = f"""
WITH reach AS (
    SELECT location, price_sek, date_trunc('hour', listing_ts) AS own_hour,
        unnest(range(24) || range(168, 192)) AS hours_on
    FROM vehicle_listings
)
SELECT location, ts_hour,
    count(*) FILTER (hours_on < 24) AS cnt_24h,
    (avg(price_sek) FILTER (hours_on < 24))::DOUBLE AS avg_price_24h,
    count(*) FILTER (hours_on >= 168) AS cnt_week_before,
    (avg(price_sek) FILTER (hours_on >= 168))::DOUBLE AS avg_price_week_before
FROM (SELECT *, to_timestamp(epoch(own_hour) + 3600 * hours_on) AS ts_hour FROM reach)
SEMI JOIN ({HOURLY_LISTINGS_SQL}) USING (location, ts_hour)
GROUP BY location, ts_hour
"""

DAILY_EXTREMES_SQL = """
WITH hourly AS (
    SELECT location, date_trunc('hour', listing_ts) AS ts_hour, count(*) AS n,
        sum((price_sek * 1000000)::HUGEINT) AS micros
    FROM vehicle_listings GROUP BY ALL
),
levelled AS (
    SELECT *, ts_hour::DATE AS utc_day, sign(micros) * ((2 * abs(micros) + n) // (2 * n)) AS level
    FROM hourly
)
SELECT location, ts_hour, micros / 1e6 / n AS avg_price_sek,
    row_number() OVER (same_day ORDER BY ts_hour) = 1 AS is_first,
    row_number() OVER (same_day ORDER BY ts_hour DESC) = 1 AS is_last,
    row_number() OVER (same_day ORDER BY level, ts_hour) = 1 AS is_low,
    row_number() OVER (same_day ORDER BY level DESC, ts_hour) = 1 AS is_high
FROM levelled
WINDOW same_day AS (PARTITION BY location, utc_day)
QUALIFY is_first OR is_last OR is_low OR is_high
"""

WEEKLY_PROFILE_SQL = """
SELECT location, isodow(listing_ts)::INT AS day_of_week, hour(listing_ts)::INT AS hour_of_day,
    count(*) AS listings_cnt, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share,
    avg(price_sek)::DOUBLE AS avg_price_sek
FROM vehicle_listings GROUP BY location, day_of_week, hour_of_day
"""
