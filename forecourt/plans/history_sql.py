"""DuckDB reference SQL for listing history and lineage, used by the tests to verify results."""

from forecourt.plans.merges_sql import COMPLETE_UPDATES_SQL
from forecourt.plans.models_sql import ATTRIBUTES_SQL
from forecourt.schemas import LISTING_ATTRIBUTES

_ORDER_BY_LATEST_SQL = "ORDER BY run_ts DESC, source_file DESC, line_no DESC"
_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(u.{a} != s.{a}, '{a}', NULL)" for a in LISTING_ATTRIBUTES
)

_LISTING_STATES_SQL = f"""
records AS (SELECT DISTINCT * FROM listing_updates),
complete AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id {_ORDER_BY_LATEST_SQL}) = 1 AS is_current,
        row_number() OVER (PARTITION BY listing_id, run_ts {_ORDER_BY_LATEST_SQL}) = 1 AS wins_load
    FROM {COMPLETE_UPDATES_SQL}
),
states AS (
    SELECT *, struct_pack({ATTRIBUTES_SQL}) AS attributes,
        lag(attributes) OVER (PARTITION BY listing_id ORDER BY run_ts NULLS FIRST) AS previous
    FROM (FROM vehicle_listings UNION ALL BY NAME FROM complete WHERE wins_load)
)
"""

VERSION_HISTORY_SQL = f"""
WITH {_LISTING_STATES_SQL}
SELECT listing_id, (row_number() OVER history)::INT AS version_no, {ATTRIBUTES_SQL},
    coalesce(run_ts, ingested_at) AS valid_from, lead(run_ts) OVER history AS valid_to
FROM states WHERE attributes IS DISTINCT FROM previous
WINDOW history AS (PARTITION BY listing_id ORDER BY run_ts NULLS FIRST)
"""

NET_CHANGES_SQL = f"""
WITH {_LISTING_STATES_SQL}
SELECT u.listing_id, if(s.listing_id IS NULL, 'insert', 'update') AS change_type,
    nullif(concat_ws(',', {_CHANGED_COLUMNS_SQL}), '') AS changed_columns,
    s.price_sek AS old_price_sek, u.price_sek AS new_price_sek, run_ts
FROM complete u LEFT JOIN vehicle_listings s ON u.listing_id = s.listing_id
WHERE is_current AND (s.listing_id IS NULL OR changed_columns IS NOT NULL)
"""

COUNTS_PER_LOAD_SQL = f"""
WITH {_LISTING_STATES_SQL}
SELECT run_ts, count(*) AS submitted, count(*) - count(complete.wins_load) AS rejected,
    count(*) FILTER (NOT complete.wins_load) AS superseded,
    count(*) FILTER (complete.wins_load AND previous IS NULL) AS inserted,
    count(*) FILTER (previous != attributes) AS updated,
    count(*) FILTER (previous = attributes) AS unchanged
FROM records
LEFT JOIN complete USING (run_ts, source_file, line_no)
LEFT JOIN states USING (run_ts, source_file, line_no)
GROUP BY run_ts
"""

FILE_LINEAGE_SQL = f"""
WITH {_LISTING_STATES_SQL}
SELECT run_ts, source_file, count(*) AS n_records, count(*) - count(is_current) AS n_rejected,
    count(*) FILTER (is_current) AS n_current, count(*) FILTER (NOT is_current) AS n_superseded,
    count(DISTINCT (c.location, date_trunc('hour', c.listing_ts))) FILTER (is_current)
        AS n_fact_rows
FROM records LEFT JOIN complete c USING (run_ts, source_file, line_no)
GROUP BY run_ts, source_file
"""
