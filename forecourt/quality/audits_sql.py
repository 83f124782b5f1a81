"""Brute-force DuckDB reference queries for testing the audits."""

from forecourt.plans.models_sql import HOURLY_LISTINGS_SQL

IMPLAUSIBLE_LISTINGS_SQL = """
SELECT listing_id, NOT coalesce(list_contains(models, model), false) AS unknown_vehicle,
    vehicle_year < 2010 OR vehicle_year > 2024 AS odd_year,
    price_sek < greatest(25000, base - 15000 * age - 15000)
        OR price_sek > greatest(25000, base - 8000 * age + 20000) AS odd_price,
    mileage_km < 10000 * age OR mileage_km > 22000 * age + 15000 AS odd_mileage
FROM (
    SELECT *, greatest(2026 - vehicle_year::BIGINT, 0) AS age,
        coalesce(base_price_sek, 170000) AS base
    FROM vehicle_listings LEFT JOIN vehicle_catalogue USING (make))
WHERE unknown_vehicle OR odd_year OR odd_price OR odd_mileage
"""

# DuckDB's built-in edit distance counts bytes, so check each possible edit on code points instead.
LOCATIONS_WITHOUT_WEATHER_SQL = """
WITH unmatched AS (
    SELECT location, count(*) AS listings_cnt, lower(trim(location, ' ')) AS a
    FROM vehicle_listings ANTI JOIN weather_locations USING (location) GROUP BY location
),
known AS (SELECT location AS suggestion, lower(trim(location, ' ')) AS b FROM weather_locations),
near AS (
    SELECT location, suggestion, (a != b)::INT AS distance
    FROM unmatched JOIN known ON abs(len(a) - len(b)) <= 1
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
            OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN range(len(a) + 1)])
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY distance, suggestion) = 1
)
SELECT location, listings_cnt, suggestion, distance FROM unmatched LEFT JOIN near USING (location)
"""

COVERAGE_GAPS_SQL = f"""
WITH readings AS (FROM weather_hourly WHERE ts_hour = date_trunc('hour', ts_hour)),
wanted AS (
    SELECT location, unnest((
        SELECT generate_series(min(ts_hour), max(ts_hour), INTERVAL 1 HOUR) FROM readings))
        AS ts_hour
    FROM weather_locations
),
missing AS (
    SELECT *, epoch(ts_hour) / 3600 - row_number() OVER (PARTITION BY location ORDER BY ts_hour)
        AS stretch
    FROM wanted ANTI JOIN readings USING (location, ts_hour)
)
SELECT location, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour, count(*) AS n_hours,
    coalesce(sum(listings_cnt), 0)::BIGINT AS listings_cnt
FROM missing LEFT JOIN ({HOURLY_LISTINGS_SQL}) USING (location, ts_hour) GROUP BY location, stretch
"""

FRESHNESS_SQL = """
WITH listed AS (
    SELECT location, ingested_at, (epoch_us(ingested_at) - epoch_us(listing_ts)) / 1e6 AS lag_s
    FROM vehicle_listings
),
fetched AS (SELECT location, max(ingested_at) AS fetched_at FROM weather_hourly GROUP BY location)
SELECT location, count(lag_s) AS listings_cnt, max(ingested_at) AS last_listing_load,
    max(fetched_at) AS last_weather_load, count(*) FILTER (lag_s > 10800) AS late_cnt,
    count(*) FILTER (lag_s < 0) AS early_cnt, median(lag_s) AS median_lag_s, max(lag_s) AS max_lag_s
FROM listed FULL JOIN fetched USING (location) GROUP BY location
"""
