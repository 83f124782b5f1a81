"""Default location and vehicle seed data for a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import DATASET_TABLES

_DEFAULT_ROWS = {
    # Cities in southern Sweden, with latitude and longitude in degrees.
    "weather_locations": [
        ("Lund", 55.7047, 13.1910),
        ("Malmo", 55.6050, 13.0038),
        ("Goteborg", 57.7089, 11.9746),
    ],
    # Makes, their models, and the price when new in SEK.
    "vehicle_catalogue": [
        ("Volvo", ["V60", "V90", "XC40", "XC60"], 220_000),
        ("Volkswagen", ["Golf", "Passat", "Tiguan"], 160_000),
        ("BMW", ["320i", "330e", "X3"], 210_000),
        ("Audi", ["A3", "A4", "Q3"], 200_000),
        ("Toyota", ["Corolla", "RAV4", "Yaris"], 150_000),
    ],
}


def create_default_table(spark: SparkSession, name: str) -> DataFrame:
    """Create the default `weather_locations` or `vehicle_catalogue` DataFrame."""
    return spark.createDataFrame(_DEFAULT_ROWS[name], DATASET_TABLES[name])
