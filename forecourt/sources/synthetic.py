"""Synthetic listings that follow the feed's pricing rules, for seeding and load tests.

Every random value is a hash of the seed, the row number and a per-value salt. The output is
therefore independent of partitioning, and a retried task produces the same rows.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import vehicles
from forecourt.functions.timestamps import hour_start, hours_since_epoch
from forecourt.operators.ordering import with_row_number
from forecourt.schemas import LISTING
from forecourt.session import run_concurrently
from forecourt.sources.datasets import read_table

ID_PREFIXES = ("ALV", "BRIN", "KELVH")
DEFAULT_REFERENCE_TIME = datetime(2026, 4, 2, tzinfo=UTC)
LOOKBACK_HOURS_RANGE = (0, 2)

_IDS_PER_PREFIX = 1 << 32
_ROWS_PER_TASK = 2_000_000


def _build_random_int_sql(
    seed: int, salt: str, bounds: tuple[int | str, int | str], of: str = "id"
) -> str:
    """Build SQL for a uniformly distributed integer within the inclusive bounds."""
    low, high = bounds
    return f"({low} + pmod(xxhash64({seed:d}L, '{salt}', {of}), {high} - ({low}) + 1))"


def _with_listing_id(df: DataFrame, seed: int, prefixes: Sequence[str]) -> DataFrame:
    """Add a unique, pseudorandom `listing_id` using a seeded permutation of the row number."""
    # A Feistel network is a bijection on 32 bits regardless of the hash function.
    feistel_df = df.selectExpr("*", "id >> 16 & 65535 AS high", "id & 65535 AS low")
    for round_index in range(4):
        next_low = f"high ^ {_build_random_int_sql(seed, f'serial {round_index}', (0, 65535), of='low')}"
        feistel_df = feistel_df.selectExpr(
            *df.columns, "low AS high", f"{next_low} AS low"
        )
    # Rows 2^32 apart share a serial, so rotate through the prefixes to keep their ids unique.
    prefix_offset = _build_random_int_sql(
        seed, "prefix", (0, len(prefixes) - 1), of=f"id % {_IDS_PER_PREFIX}"
    )
    prefix_index = F.expr(
        f"CAST(({prefix_offset} + id div {_IDS_PER_PREFIX}) % {len(prefixes)} AS INT)"
    )
    serial = F.expr("lpad(hex(high << 16 | low), 8, '0')")
    listing_id = F.concat_ws("-", F.get(F.lit(list(prefixes)), prefix_index), serial)
    return feistel_df.select(*df.columns, listing_id.alias("listing_id"))


def _round_to_thousands(amount: str, min_value: int) -> Column:
    return F.expr(f"greatest(bround({amount}, -3), {min_value})")


def _generate_price(seed: int) -> Column:
    base_price = f"coalesce(base_price_sek, {vehicles.DEFAULT_BASE_PRICE_SEK})"
    yearly_depreciation = _build_random_int_sql(
        seed, "yearly loss", vehicles.YEARLY_DEPRECIATION_SEK
    )
    spread = _build_random_int_sql(seed, "price spread", vehicles.PRICE_SPREAD_SEK)
    return _round_to_thousands(
        f"{base_price} - age * {yearly_depreciation} + {spread}", vehicles.MIN_PRICE_SEK
    )


def _generate_mileage(seed: int) -> Column:
    yearly_mileage = _build_random_int_sql(
        seed, "yearly mileage", vehicles.YEARLY_MILEAGE_KM
    )
    spread = _build_random_int_sql(seed, "mileage spread", vehicles.MILEAGE_SPREAD_KM)
    return _round_to_thousands(f"age * {yearly_mileage} + {spread}", 0)


def _index_rows(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the DataFrame with a 1-based row number in `<key>_no`, and its row count."""
    indexed_df = with_row_number(df, [key], f"{key}_no")
    return indexed_df, indexed_df.count()


def synthetic_listings(
    catalogue: DataFrame,
    locations: DataFrame,
    n_rows: int,
    seed: int = 0,
    clock: datetime | None = None,
    prefixes: Sequence[str] = ID_PREFIXES,
    pricing_year: int = vehicles.PRICING_YEAR,
) -> DataFrame:
    """Generate `n_rows` listings of catalogue vehicles.

    Timestamps fall in the three hours up to `clock`, which defaults to now. Each prefix supports
    2^32 ids; a larger table needs more prefixes.
    """
    spark = catalogue.sparkSession
    prefixes = list(dict.fromkeys(prefixes))
    if n_rows > len(prefixes) * _IDS_PER_PREFIX:
        raise ValueError(
            f"{len(prefixes)} id prefixes are too few for {n_rows} listings."
        )
    cleaned_catalogue = catalogue.withColumn(
        "models", F.expr("array_distinct(array_compact(models))")
    )
    (makes_df, n_makes), (locations_df, n_locations) = run_concurrently(
        spark,
        lambda: _index_rows(cleaned_catalogue.filter("size(models) > 0"), "make"),
        lambda: _index_rows(locations.select("location"), "location"),
    )
    if n_rows and not (n_makes and n_locations):
        raise ValueError(
            "Listings need at least one location and one make with a model."
        )

    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
    base_df = _with_listing_id(
        spark.range(0, n_rows, 1, n_partitions), seed, prefixes
    ).selectExpr(
        "*",
        f"{_build_random_int_sql(seed, 'make', (1, n_makes))} AS make_no",
        f"{_build_random_int_sql(seed, 'location', (1, n_locations))} AS location_no",
        f"{_build_random_int_sql(seed, 'year', vehicles.VEHICLE_YEARS)} AS vehicle_year",
    )
    model_no = _build_random_int_sql(seed, "model", (1, "size(models)"))
    derived_cols = {
        "listing_ts": hour_start(
            f"{hours_since_epoch(clock)} - {_build_random_int_sql(seed, 'hour', LOOKBACK_HOURS_RANGE)}"
        ),
        "model": F.expr(f"element_at(models, CAST({model_no} AS INT))"),
        "price_sek": _generate_price(seed),
        "mileage_km": _generate_mileage(seed),
    }
    return (
        base_df.join(makes_df, "make_no")
        .join(locations_df, "location_no")
        .withColumn("age", vehicles.vehicle_age(pricing_year))
        .withColumns(derived_cols)
        .selectExpr(
            *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in LISTING)
        )
    )


def generate_listings(
    spark: SparkSession,
    data_dir: str,
    n_rows: int | None = None,
    seed: int = 0,
    clock: datetime = DEFAULT_REFERENCE_TIME,
) -> DataFrame:
    """Generate synthetic listings from the dataset's catalogue and locations.

    `n_rows` defaults to the row count of `vehicle_listings`.
    """
    if n_rows is None:
        n_rows = read_table(spark, data_dir, "vehicle_listings").count()
    catalogue = read_table(spark, data_dir, "vehicle_catalogue")
    locations = read_table(spark, data_dir, "weather_locations")
    return synthetic_listings(catalogue, locations, n_rows, seed, clock)
