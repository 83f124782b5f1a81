"""Helpers for UTC hours, dates and ISO 8601 strings.

All calculations use microseconds since the epoch, so they are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import batched, chain, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

MINUTE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_AND_ZONE = r":\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"


def _floor_micros_sql(ts: str, unit_micros: int) -> str:
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {unit_micros}))"


def utc_hour_sql(ts: str) -> str:
    """Return `utc_hour` as a SQL string, for use in view definitions."""
    return f"timestamp_micros({_floor_micros_sql(ts, HOUR_MICROS)})"


def utc_hour(ts: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(utc_hour_sql(ts))


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    days = f"{_floor_micros_sql(ts, DAY_MICROS)} div {DAY_MICROS}"
    return F.expr(f"date_from_unix_date(CAST({days} AS INT))")


def hour_number(ts: str) -> Column:
    """Return the number of whole UTC hours since the epoch, for hour arithmetic."""
    return F.expr(f"{_floor_micros_sql(ts, HOUR_MICROS)} div {HOUR_MICROS}")


def hour_start(epoch_hour: str) -> Column:
    """Convert an `hour_number` to the timestamp at the start of that hour."""
    return F.expr(f"timestamp_micros(({epoch_hour}) * {HOUR_MICROS})")


def hour_of_week(epoch_hour: str) -> Column:
    """Convert an `hour_number` to the hour of the week, from 0 (Monday 00:00 UTC) to 167.

    The three-day offset accounts for the epoch falling on a Thursday.
    """
    return F.expr(f"CAST(pmod(({epoch_hour}) + 3 * 24, 7 * 24) AS INT)")


def is_on_the_hour(ts: str) -> Column:
    """Return whether a timestamp is exactly at the start of a UTC hour."""
    return F.expr(f"unix_micros({ts}) % {HOUR_MICROS} = 0")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def parse_instant(text: str) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.ffffff]` followed by `Z` or an offset; otherwise return null."""
    pattern = rf"\A{MINUTE_PATTERN}{_SECONDS_AND_ZONE}\z"
    return F.expr(f"if({text} RLIKE r'{pattern}', try_cast({text} AS TIMESTAMP), NULL)")


def from_utc_clock_sql(ts_ntz: str) -> str:
    """Return SQL that converts a `TIMESTAMP_NTZ` value to a timestamp, interpreting it as UTC."""
    return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {ts_ntz}))"


def _format_utc_sql(ts: str) -> str:
    ts_ntz = f"timestampadd(MICROSECOND, unix_micros({ts}), TIMESTAMP_NTZ '1970-01-01')"
    return f"CAST({ts_ntz} AS STRING)"


def iso_utc(ts: str) -> Column:
    """Format a timestamp as ISO 8601 ending in `Z`, with fractional seconds only if non-zero."""
    return F.expr(f"replace({_format_utc_sql(ts)}, ' ', 'T') || 'Z'")


def format_utc_stamp(ts: str) -> Column:
    """Format as `yyyyMMdd_HHmmss` in UTC plus any fractional seconds, for file and folder names."""
    return F.expr(f"translate({_format_utc_sql(ts)}, ' -:', '_')")


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (dt - EPOCH) // timedelta(microseconds=1)


def format_datetime_stamp(dt: datetime) -> str:
    """Format a Python datetime that is already in UTC the same way as `format_utc_stamp`."""
    return f"{dt:%Y%m%d_%H%M%S}" + f".{dt:%f}".rstrip(".0")


def distinct_days_sql(ts: str) -> str:
    """Return a SQL aggregate collecting a column's distinct UTC days for `day_range_filter_sql`."""
    return f"collect_set({_floor_micros_sql(ts, DAY_MICROS)})"


def day_range_filter_sql(ts: str, days: Iterable[int], max_ranges: int = 16) -> str:
    """Return a SQL filter covering the given days that supports Parquet predicate pushdown.

    The filter uses at most `max_ranges` ranges and excludes only the largest gaps between the
    days, so it may also match other days.
    """
    days = sorted(days)
    gaps = [
        (prev_day + DAY_MICROS, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > DAY_MICROS
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = sorted(
        [*days[:1], *chain(*largest_gaps), *(day + DAY_MICROS for day in days[-1:])]
    )
    ranges = [
        f"{ts} >= timestamp_micros({start}) AND {ts} < timestamp_micros({end})"
        for start, end in batched(bounds, 2)
    ]
    return " OR ".join(ranges) or "false"


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, and `None` means now."""
    if dt is None:
        return datetime.now(UTC)
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def hours_since_epoch(dt: datetime | None) -> int:
    """Return the whole hours since the epoch for a Python datetime, like `hour_number`."""
    return (as_utc(dt) - EPOCH) // timedelta(hours=1)
