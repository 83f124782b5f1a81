"""Brute-force DuckDB reference query used to test the relisting groups."""

RELISTING_GROUPS_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.listing_id AS one, b.listing_id AS other
    FROM vehicle_listings a JOIN vehicle_listings b USING (location, make, model, vehicle_year)
    WHERE abs(a.mileage_km - b.mileage_km) <= 100
        AND abs(epoch_us(a.listing_ts) - epoch_us(b.listing_ts)) <= 72 * 3600e6
),
reached(listing_id, origin) AS (
    SELECT listing_id, listing_id FROM vehicle_listings
    UNION
    SELECT other, origin FROM reached JOIN links ON one = listing_id WHERE origin < other
)
SELECT listing_id, group_id, count(*) OVER members AS group_size,
    min(listing_ts) OVER members AS first_listed_ts
FROM vehicle_listings
JOIN (SELECT listing_id, min(origin) AS group_id FROM reached GROUP BY ALL) USING (listing_id)
WINDOW members AS (PARTITION BY group_id)
"""
