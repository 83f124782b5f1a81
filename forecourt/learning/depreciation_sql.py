"""DuckDB reference query for the least-squares regression, used to verify results in tests."""

LEAST_SQUARES_FITS_SQL = """
WITH moments AS (
    SELECT make, model, count(*) AS listings_cnt, avg(a) AS mean_a, avg(x) AS mean_x,
        avg(y) AS mean_y, var_pop(a) AS aa, var_pop(x) AS xx, var_pop(y) AS yy,
        covar_pop(a, x) AS ax, covar_pop(a, y) AS ay, covar_pop(x, y) AS xy
    FROM (
        SELECT make, model, greatest(2026 - vehicle_year::BIGINT, 0) AS a,
            mileage_km::DOUBLE / 1000 AS x, price_sek::DOUBLE AS y
        FROM vehicle_listings WHERE price_sek > 0)
    GROUP BY make, model HAVING count(*) >= 10
),
slopes AS (
    SELECT *, if(aa * xx - ax * ax > 1e-12 * aa * xx, aa * xx - ax * ax, NULL) AS determinant,
        (ay * xx - xy * ax) / determinant AS sek_per_year,
        (xy * aa - ay * ax) / determinant AS sek_per_1000_km
    FROM moments
)
SELECT make, model, listings_cnt,
    mean_y - sek_per_year * mean_a - sek_per_1000_km * mean_x AS intercept_sek,
    sek_per_year, sek_per_1000_km,
    (sek_per_year * ay + sek_per_1000_km * xy) / nullif(yy, 0) AS r_squared
FROM slopes
"""
