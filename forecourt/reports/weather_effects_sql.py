"""DuckDB reference queries used to test the weather reports."""

from forecourt.plans.merges_sql import TIMED_READINGS_SQL
from forecourt.plans.models_sql import HOURLY_LISTINGS_SQL

_WEATHER_WITH_TOTALS_SQL = f"""(
    SELECT w.*, coalesce(listings_cnt, 0) AS n, avg_price_sek AS price
    FROM weather_hourly w LEFT JOIN ({HOURLY_LISTINGS_SQL}) USING (location, ts_hour)
    WHERE ts_hour = date_trunc('hour', ts_hour)
)"""
_UNPIVOT_MEASURES_SQL = (
    "UNPIVOT (amount FOR measure IN (temperature_2m, precipitation, wind_speed_10m))"
)

BY_WEATHER_CODE_SQL = f"""
SELECT weather_code, count(*) AS n_hours, count(*) FILTER (n = 0) AS quiet_hours,
    sum(n)::BIGINT AS listings_cnt, avg(n) AS listings_per_hour,
    sum(n * price) / sum(n) AS avg_price_sek
FROM {_WEATHER_WITH_TOTALS_SQL} WHERE weather_code IS NOT NULL GROUP BY weather_code
"""

WEATHER_CORRELATIONS_SQL = f"""
SELECT location, measure, count(*) AS n_hours,
    if(count(DISTINCT amount) > 1 AND count(DISTINCT n) > 1, corr(amount, n), NULL) AS count_corr,
    count(price) AS n_listed_hours,
    if(count(DISTINCT amount) FILTER (n > 0) > 1 AND count(DISTINCT round(price, 8)) > 1,
        corr(amount, price), NULL) AS price_corr
FROM {_WEATHER_WITH_TOTALS_SQL} {_UNPIVOT_MEASURES_SQL} GROUP BY location, measure
"""

_SPELL_LISTING_COUNT_SQL = """(
    SELECT count(*) FROM vehicle_listings v WHERE v.location = spells.location
        AND listing_ts + {0} >= start_ts AND listing_ts + {0} < end_ts)"""

WET_SPELLS_SQL = f"""
WITH wet AS (
    SELECT *, lag(ts_hour) OVER (PARTITION BY location ORDER BY ts_hour)
        IS DISTINCT FROM ts_hour - INTERVAL 1 HOUR AS starts
    FROM weather_hourly WHERE ts_hour = date_trunc('hour', ts_hour) AND precipitation > 0
),
spells AS (
    SELECT location, min(ts_hour) AS start_ts, max(ts_hour) + INTERVAL 1 HOUR AS end_ts,
        count(*) AS n_hours, sum(precipitation)::DOUBLE AS total_precipitation
    FROM (
        SELECT *, sum(starts::INT) OVER (PARTITION BY location ORDER BY ts_hour) AS spell FROM wet)
    GROUP BY location, spell
)
SELECT *, {_SPELL_LISTING_COUNT_SQL.format("INTERVAL 0 HOUR")} AS listings_cnt,
    {_SPELL_LISTING_COUNT_SQL.format("INTERVAL 24 HOUR")} AS listings_day_before
FROM spells
"""

FORECAST_ERRORS_SQL = f"""
WITH kept AS (
    SELECT *, run_ts = max(run_ts) OVER (PARTITION BY location, ts_hour) AS is_newest
    FROM {TIMED_READINGS_SQL}
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY location, ts_hour, run_ts)
),
amounts AS (FROM kept {_UNPIVOT_MEASURES_SQL})
SELECT measure, (epoch_us(ts_hour) - epoch_us(f.run_ts)) // 21600000000 * 6 AS lead_hours,
    count(*) AS n_pairs, avg(f.amount - o.amount)::DOUBLE AS bias,
    avg(abs(f.amount - o.amount))::DOUBLE AS mean_abs_error,
    max(abs(f.amount - o.amount))::DOUBLE AS max_abs_error
FROM amounts f JOIN amounts o USING (location, ts_hour, measure)
WHERE f.run_ts < ts_hour AND o.is_newest AND o.run_ts >= ts_hour
GROUP BY measure, lead_hours
"""
