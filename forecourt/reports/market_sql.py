"""Brute-force DuckDB reference queries used to test the market reports."""

PRICE_ROLLUP_SQL = """
SELECT (3 - grouping(location) - grouping(make) - grouping(model))::INT AS depth,
    location, make, model, count(*) AS listings_cnt, avg(price_sek)::DOUBLE AS avg_price_sek,
    median(price_sek::DOUBLE) AS median_price_sek,
    min(price_sek) AS min_price_sek, max(price_sek) AS max_price_sek
FROM vehicle_listings GROUP BY ROLLUP (location, make, model) HAVING count(*) > 0
"""

PRICE_OUTLIERS_SQL = """
WITH peers AS (
    SELECT make, model, vehicle_year, count(*) AS n_peers,
        quantile_cont(price_sek::DECIMAL(28, 8), 0.25) AS lower,
        quantile_cont(price_sek::DECIMAL(28, 8), 0.75) AS upper
    FROM vehicle_listings GROUP BY ALL HAVING n_peers >= 8
)
SELECT listing_id, price_sek, n_peers, lower::DOUBLE AS q1, upper::DOUBLE AS q3,
    CASE WHEN price_sek < lower - 1.5 * (upper - lower) THEN 'low'
        WHEN price_sek > upper + 1.5 * (upper - lower) THEN 'high' END AS side
FROM vehicle_listings JOIN peers USING (make, model, vehicle_year) WHERE side IS NOT NULL
"""

CHEAPEST_OFFERS_SQL = """
SELECT location, make, model,
    (row_number() OVER (
        PARTITION BY location, make, model ORDER BY price_sek, listing_ts DESC, listing_id))::INT
        AS price_rank,
    listing_id, listing_ts, vehicle_year, price_sek, mileage_km
FROM vehicle_listings WHERE price_sek > 0 QUALIFY price_rank <= 3
"""

MIX_ADJUSTED_INDEX_SQL = """
SELECT location, listing_ts::DATE AS utc_day, count(*) AS listings_cnt,
    100 * sum(price_sek)::DOUBLE / sum(usual) AS price_index
FROM (
    SELECT *, avg(price_sek::DOUBLE) OVER (PARTITION BY make, model, vehicle_year) AS usual
    FROM vehicle_listings WHERE price_sek > 0)
GROUP BY ALL
"""
