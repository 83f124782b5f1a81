"""The listing feed's pricing rules, and predicates on listing records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.schemas import LISTING_COLUMNS

# The feed's pricing rules. Ranges are inclusive.
PRICING_YEAR = 2026
VEHICLE_YEARS = (2010, 2024)
DEFAULT_BASE_PRICE_SEK = 170_000
MIN_PRICE_SEK = 25_000
YEARLY_DEPRECIATION_SEK = (8_000, 15_000)
PRICE_SPREAD_SEK = (-15_000, 20_000)
YEARLY_MILEAGE_KM = (10_000, 22_000)
MILEAGE_SPREAD_KM = (0, 15_000)

# A listing is late if it is loaded more than this many hours after it was posted.
LATE_AFTER_HOURS = 3


def vehicle_age(pricing_year: int = PRICING_YEAR) -> Column:
    """Return the vehicle's age in years as of `pricing_year`, with a minimum of zero."""
    return F.expr(f"greatest({pricing_year:d} - CAST(vehicle_year AS BIGINT), 0)")


def is_complete_listing() -> Column:
    """Return whether all eight listing columns are non-null, as the listings table requires."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in LISTING_COLUMNS))
