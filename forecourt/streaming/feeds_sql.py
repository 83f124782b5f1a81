"""DuckDB reference SQL for the tables after the live feeds are processed, used in tests."""

from forecourt.plans.merges_sql import (
    MERGED_LISTINGS_SQL,
    MERGED_WEATHER_SQL,
    merged_weather_sql,
)
from forecourt.plans.models_sql import fact_sql
from forecourt.sources.responses_sql import PARSED_RESPONSES_SQL

CURRENT_WEATHER_SQL = (
    f"WITH {PARSED_RESPONSES_SQL} FROM {merged_weather_sql('sound_readings')}"
)

CURRENT_FACT_SQL = fact_sql(MERGED_LISTINGS_SQL, MERGED_WEATHER_SQL)
