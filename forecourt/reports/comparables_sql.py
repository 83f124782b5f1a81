"""Brute-force DuckDB reference query for testing comparable listings."""

COMPARABLES_SQL = """
WITH nearest AS (
    SELECT a.listing_id,
        min({'gap': abs(a.mileage_km - b.mileage_km), 'id': b.listing_id, 'price': b.price_sek}, 5)
            AS five
    FROM vehicle_listings a JOIN vehicle_listings b USING (make, model, vehicle_year)
    WHERE b.price_sek > 0 AND b.listing_id != a.listing_id GROUP BY a.listing_id
)
SELECT listing_id, price_sek, coalesce(len(five), 0)::INT AS n_comparables,
    five[1].id AS nearest_id, list_avg([o.price FOR o IN five])::DOUBLE AS comparable_price_sek
FROM vehicle_listings LEFT JOIN nearest USING (listing_id)
"""
