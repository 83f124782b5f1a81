"""DuckDB reference SQL for batch validation, used by the tests to verify results."""

from forecourt.schemas import HOUR_KEY, LISTING_COLUMNS, LISTING_KEY


def _batch_validation_sql(
    table: str, feed: str, batch_col: str, keys: list[str], required_cols: list[str]
) -> str:
    key_sql = ", ".join(keys)
    return f"""(
    WITH rows AS (SELECT DISTINCT *, {batch_col} AS batch_name FROM {feed}),
    verdicts AS (
        SELECT run_ts, batch_name, count(*) AS n_rows,
            count(*) FILTER ({" IS NULL OR ".join(required_cols)} IS NULL) AS null_rows,
            count(*) FILTER (nth = 2 AND {" IS NOT NULL AND ".join(keys)} IS NOT NULL)
                AS repeated_keys,
            null_rows = 0 AND repeated_keys = 0 AS accepted
        FROM (SELECT *, row_number() OVER (PARTITION BY run_ts, batch_name, {key_sql}) AS nth FROM rows)
        GROUP BY run_ts, batch_name),
    standing AS (
        SELECT run_ts, batch_name, 1 AS stands FROM rows JOIN verdicts USING (run_ts, batch_name)
        WHERE accepted
        QUALIFY 1 = row_number() OVER (PARTITION BY {key_sql} ORDER BY run_ts DESC, batch_name DESC))
    SELECT '{table}' AS table_name, verdicts.*, count(stands) AS rows_current
    FROM verdicts LEFT JOIN standing USING (run_ts, batch_name) GROUP BY ALL
    )"""


BATCH_VALIDATION_SQL = f"""
{_batch_validation_sql("vehicle_listings", "listing_updates", "source_file", LISTING_KEY, LISTING_COLUMNS)}
UNION ALL {_batch_validation_sql("weather_hourly", "weather_updates", "location", HOUR_KEY, HOUR_KEY)}
"""
