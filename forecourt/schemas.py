"""Explicit schemas and key columns for all feeds and tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(24, 6)
AMOUNT_SUM = DecimalType(34, 6)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LISTING = build_schema(
    listing_id=TEXT,
    listing_ts=TIMESTAMP,
    location=TEXT,
    make=TEXT,
    model=TEXT,
    vehicle_year=INT,
    price_sek=AMOUNT,
    mileage_km=AMOUNT,
)
LOCATION_HOUR = build_schema(location=TEXT, ts_hour=TIMESTAMP)
READING = build_schema(
    temperature_2m=AMOUNT, precipitation=AMOUNT, wind_speed_10m=AMOUNT, weather_code=INT
)

LISTING_COLUMNS = LISTING.fieldNames()
LISTING_KEY = LISTING_COLUMNS[:1]
LISTING_ATTRIBUTES = LISTING_COLUMNS[1:]
VEHICLE_TYPE = ["make", "model", "vehicle_year"]
HOUR_KEY = LOCATION_HOUR.fieldNames()
MEASURES = READING.fieldNames()
CONTINUOUS_MEASURES = MEASURES[:3]

# Sort columns that define the order in which each typed feed's updates are applied.
LISTING_LOAD_ORDER = ["run_ts", "source_file", "line_no"]
WEATHER_LOAD_ORDER = ["run_ts", "entry_no"]

VEHICLE_LISTINGS = build_schema(LISTING, source_file=TEXT, ingested_at=TIMESTAMP)
WEATHER_HOURLY = build_schema(LOCATION_HOUR, READING, ingested_at=TIMESTAMP)
FACT = build_schema(
    LOCATION_HOUR, build_schema(listings_cnt=BIGINT, avg_price_sek=DOUBLE), READING
)
DASHBOARD_COLUMNS = ["ts_hour", "location", "listings_cnt", "avg_price_sek", *MEASURES]

LISTING_DROPS = build_schema(file_name=TEXT, run_ts=TIMESTAMP, content=TEXT)
WEATHER_PAYLOADS = build_schema(
    location=TEXT, run_ts=TIMESTAMP, http_status=INT, payload=TEXT
)
LISTING_UPDATES = build_schema(LISTING, source_file=TEXT, line_no=INT, run_ts=TIMESTAMP)
WEATHER_UPDATES = build_schema(LOCATION_HOUR, READING, entry_no=INT, run_ts=TIMESTAMP)
WEATHER_LOCATIONS = build_schema(location=TEXT, latitude=DOUBLE, longitude=DOUBLE)
VEHICLE_CATALOGUE = build_schema(make=TEXT, models=ArrayType(TEXT), base_price_sek=INT)

DATASET_TABLES = {
    "vehicle_listings": VEHICLE_LISTINGS,
    "weather_hourly": WEATHER_HOURLY,
    "listing_drops": LISTING_DROPS,
    "weather_payloads": WEATHER_PAYLOADS,
    "listing_updates": LISTING_UPDATES,
    "weather_updates": WEATHER_UPDATES,
    "weather_locations": WEATHER_LOCATIONS,
    "vehicle_catalogue": VEHICLE_CATALOGUE,
}
