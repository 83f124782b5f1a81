"""DuckDB reference SQL for the monitors' final tables, used in tests."""

from forecourt.plans.merges_sql import COMPLETE_UPDATES_SQL
from forecourt.schemas import LISTING_COLUMNS

_MISSING_COLUMNS_SQL = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in LISTING_COLUMNS
)

RECORD_STATUSES_SQL = f"""
SELECT DISTINCT run_ts, source_file, line_no, listing_id,
    if(missing IS NULL, 'accepted', 'rejected') AS status, missing
FROM (SELECT *, nullif(concat_ws(',', {_MISSING_COLUMNS_SQL}), '') AS missing FROM listing_updates)
"""

HOURLY_ARRIVALS_SQL = f"""
SELECT location, date_trunc('hour', listing_ts) AS ts_hour, count(*) AS n_records,
    avg(price_sek)::DOUBLE AS avg_price_sek,
    count(*) FILTER (run_ts > listing_ts + INTERVAL 3 HOUR) AS n_late, max(run_ts) AS last_run_ts
FROM {COMPLETE_UPDATES_SQL} GROUP BY ALL
"""

PRICE_WINDOWS_SQL = f"""
SELECT make, window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS n_records,
    avg(price_sek)::DOUBLE AS avg_price_sek, min(price_sek) AS min_price_sek,
    max(price_sek) AS max_price_sek
FROM (
    SELECT *, date_trunc('hour', run_ts) - to_hours(unnest(range(6))) AS window_start
    FROM {COMPLETE_UPDATES_SQL})
GROUP BY ALL
"""

PRICE_CUT_ALERTS_SQL = f"""
WITH latest AS (
    SELECT *, count(*) OVER same_id AS n_records, max(price_sek) OVER same_id AS highest
    FROM {COMPLETE_UPDATES_SQL}
    WINDOW same_id AS (PARTITION BY listing_id)
    QUALIFY row_number() OVER (same_id ORDER BY run_ts DESC, source_file DESC, line_no DESC) = 1
)
SELECT listing_id, u.location, u.price_sek, greatest(highest, s.price_sek) AS peak_price_sek,
    1 - u.price_sek::DOUBLE / peak_price_sek::DOUBLE AS cut_share, n_records, run_ts
FROM latest u LEFT JOIN vehicle_listings s USING (listing_id)
WHERE u.price_sek > 0 AND u.price_sek <= 0.95 * peak_price_sek
"""
