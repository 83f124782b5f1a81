"""DuckDB reference queries used to test the dashboard reports."""

from forecourt.plans.models_sql import FACT_SQL, HOURLY_LISTINGS_SQL

_NUMBERED_SELECT_SQL = """SELECT row_number() OVER (ORDER BY ts_hour DESC, location) AS row_no, ts_hour,
    * EXCLUDE (ts_hour)"""
_CHART_FILTER_SQL = "location IN ('Alvermo', 'Brintuna', 'Kelvhamn')"

FACT_FEED_SQL = f"{_NUMBERED_SELECT_SQL} FROM ({FACT_SQL})"

LOCATION_CHOICES_SQL = f"""
SELECT row_number() OVER (ORDER BY location) AS row_no, location FROM ({FACT_SQL}) GROUP BY location
"""

FILTERED_FACT_SQL = f"FROM ({FACT_SQL}) WHERE {_CHART_FILTER_SQL}"

LATEST_ROWS_SQL = f"""
{_NUMBERED_SELECT_SQL} FROM ({FACT_SQL}) WHERE location IN ('Alvermo', 'Kelvhamn', 'Nowhere')
QUALIFY row_no <= 30
"""

PRICE_PIVOT_SQL = f"""
SELECT ts_hour,
    max(avg_price_sek) FILTER (location = 'Alvermo') AS alvermo,
    max(avg_price_sek) FILTER (location = 'Brintuna') AS brintuna,
    max(avg_price_sek) FILTER (location = 'Kelvhamn') AS kelvhamn
FROM ({HOURLY_LISTINGS_SQL}) WHERE {_CHART_FILTER_SQL} GROUP BY ts_hour
"""
