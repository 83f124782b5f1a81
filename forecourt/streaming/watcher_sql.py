"""DuckDB reference SQL for the fact table after the inbox is drained, used in tests."""

from forecourt.plans.merges_sql import merged_listings_sql, merged_weather_sql
from forecourt.plans.models_sql import fact_sql
from forecourt.sources.drops_sql import PARSED_CSV_FILES_SQL
from forecourt.sources.responses_sql import PARSED_RESPONSES_SQL

DRAINED_FACT_SQL = f"""
WITH {PARSED_CSV_FILES_SQL}, {PARSED_RESPONSES_SQL},
triggered_readings AS (
    FROM sound_readings SEMI JOIN (FROM drop_verdicts WHERE verdict != 'ignored') USING (run_ts)
)
{fact_sql(merged_listings_sql("sound_records"), merged_weather_sql("triggered_readings"))}
"""
