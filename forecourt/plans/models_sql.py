"""DuckDB reference queries for the staging views and fact, used to verify results in tests."""

MEASURES_SQL = "temperature_2m, precipitation, wind_speed_10m, weather_code"
ATTRIBUTES_SQL = (
    "listing_ts, location, make, model, vehicle_year, price_sek, mileage_km"
)

STAGED_LISTINGS_SQL = """
SELECT listing_id, date_trunc('hour', listing_ts) AS ts_hour, location, make, model, vehicle_year,
    price_sek, mileage_km
FROM vehicle_listings
"""

STAGED_WEATHER_SQL = f"SELECT location, ts_hour, {MEASURES_SQL} FROM weather_hourly"


def hourly_listings_sql(listings: str) -> str:
    """Build a query for count and average price per location and hour from a table or subquery."""
    return f"""
    SELECT location, date_trunc('hour', listing_ts) AS ts_hour, count(*) AS listings_cnt,
        sum(price_sek)::DOUBLE / count(*) AS avg_price_sek
    FROM {listings} GROUP BY ALL
    """


def fact_sql(listings: str, weather: str) -> str:
    """Build the fact table query from two tables or subqueries."""
    return f"""
    SELECT hourly.*, {MEASURES_SQL}
    FROM ({hourly_listings_sql(listings)}) hourly LEFT JOIN {weather} USING (location, ts_hour)
    """


HOURLY_LISTINGS_SQL = hourly_listings_sql("vehicle_listings")
FACT_SQL = fact_sql("vehicle_listings", "weather_hourly")
