"""Time-based train/test split that prevents test listings from leaking into training."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.timestamps import as_utc

DEFAULT_CUTOFF = datetime(2026, 3, 23, tzinfo=UTC)


def split_by_cutoff(
    listings: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split listings into those posted before `cutoff` and those posted at or after it."""
    is_before_cutoff = F.col("listing_ts") < F.lit(as_utc(cutoff))
    return listings.filter(is_before_cutoff), listings.filter(~is_before_cutoff)
