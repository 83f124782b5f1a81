"""DuckDB reference query for each stage's control totals, used to verify results in tests."""

from forecourt.plans.merges_sql import MERGED_LISTINGS_SQL, MERGED_WEATHER_SQL
from forecourt.plans.models_sql import fact_sql


def _control_totals_sql(is_merged: bool, listings: str, weather: str) -> str:
    return f"""
    SELECT {is_merged}, 'listings', count(*), sum(price_sek) FROM {listings}
    UNION ALL SELECT {is_merged}, 'weather', count(*), sum(temperature_2m) FROM {weather}
    UNION ALL SELECT {is_merged}, 'fact', count(*), sum(temperature_2m)
    FROM ({fact_sql(listings, weather)})"""


CONTROL_TOTALS_SQL = f"""
WITH totals(is_merged, content, n_rows, total) AS (
    {_control_totals_sql(False, "vehicle_listings", "weather_hourly")}
    UNION ALL {_control_totals_sql(True, MERGED_LISTINGS_SQL, MERGED_WEATHER_SQL)}
)
SELECT warehouse, stage, relation_name, n_rows, coalesce(total, 0)::DECIMAL(38, 6) AS total
FROM (VALUES ('live'), ('other')) warehouses(warehouse),
    (VALUES ('start'), ('loaded'), ('rebuilt')) stages(stage),
    (VALUES ('vehicle_listings', 'listings'), ('stg_vehicle_listings', 'listings'),
        ('weather_hourly', 'weather'), ('stg_weather_hourly', 'weather'),
        ('fact_listings_weather_hourly', 'fact')) relations(relation_name, content)
JOIN totals USING (content)
WHERE is_merged
    = (warehouse = 'live' AND (stage = 'rebuilt' OR stage = 'loaded' AND content != 'fact'))
"""
