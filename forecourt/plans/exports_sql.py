"""DuckDB reference SQL for the exports, used by the tests to verify results."""

from forecourt.plans.models_sql import ATTRIBUTES_SQL, FACT_SQL

EXPORTED_LISTINGS_SQL = f"""
SELECT listing_id, {ATTRIBUTES_SQL},
    strftime(ingested_at, 'listings_drop_%Y%m%d_%H0000.csv') AS source_file
FROM vehicle_listings
"""

EXPORTED_FACT_SQL = f"SELECT ts_hour, * EXCLUDE (ts_hour) FROM ({FACT_SQL})"
