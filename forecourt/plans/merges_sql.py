"""DuckDB reference queries for the merged tables, used to verify results in tests."""

from forecourt.plans.models_sql import ATTRIBUTES_SQL, MEASURES_SQL, fact_sql

COMPLETE_UPDATES_SQL = (
    "(SELECT DISTINCT * FROM listing_updates WHERE COLUMNS(*) IS NOT NULL)"
)
TIMED_READINGS_SQL = (
    "(SELECT DISTINCT * FROM weather_updates WHERE ts_hour IS NOT NULL)"
)


def merged_listings_sql(updates: str) -> str:
    """Build a subquery that merges the latest update per id into the stored listings."""
    return f"""(
    SELECT listing_id, {ATTRIBUTES_SQL}, source_file, coalesce(run_ts, ingested_at) AS ingested_at
    FROM (FROM vehicle_listings UNION ALL BY NAME FROM {updates})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_id ORDER BY run_ts DESC NULLS LAST, source_file DESC, line_no DESC)
    )"""


def merged_weather_sql(updates: str, order_by: str = "run_ts DESC NULLS LAST") -> str:
    """Build a subquery that merges the latest update per location and hour into stored weather."""
    return f"""(
    SELECT location, ts_hour, {MEASURES_SQL}, coalesce(run_ts, ingested_at) AS ingested_at
    FROM (FROM weather_hourly UNION ALL BY NAME FROM {updates})
    QUALIFY 1 = row_number() OVER (PARTITION BY location, ts_hour ORDER BY {order_by})
    )"""


_LATEST_ENTRY_ORDER_SQL = "run_ts DESC NULLS LAST, entry_no DESC"
_AS_OF_FILTER_SQL = "run_ts <= TIMESTAMPTZ '2026-03-31 12:00:00Z'"

MERGED_LISTINGS_SQL = merged_listings_sql(COMPLETE_UPDATES_SQL)
MERGED_WEATHER_SQL = merged_weather_sql(TIMED_READINGS_SQL, _LATEST_ENTRY_ORDER_SQL)

FACT_AS_OF_SQL = fact_sql(
    merged_listings_sql(f"(FROM {COMPLETE_UPDATES_SQL} WHERE {_AS_OF_FILTER_SQL})"),
    merged_weather_sql(
        f"(FROM {TIMED_READINGS_SQL} WHERE {_AS_OF_FILTER_SQL})",
        _LATEST_ENTRY_ORDER_SQL,
    ),
)
