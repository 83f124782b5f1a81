"""Helpers for building small test inputs and comparing results. All data is synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from forecourt.schemas import DATASET_TABLES
from forecourt.sources.drops import CSV_HEADER
from forecourt.sources.storage import get_table_path

START = datetime(2026, 3, 2, tzinfo=UTC)

# Force conditions that small inputs never hit: many partitions, no broadcasts, non-UTC time zone.
STRESS_TEST_CONFIG = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `START` (Monday 00:00 UTC)."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


_DEFAULT_LISTING = {
    "listing_id": "A",
    "listing_ts": START,
    "location": "Alvermo",
    "make": "Norvane",
    "model": "N60",
    "vehicle_year": 2020,
    "price_sek": 200_000,
    "mileage_km": 80_000,
    "source_file": "a.csv",
}
_DEFAULT_READING = {
    "location": "Alvermo",
    "ts_hour": START,
    "temperature_2m": 1.5,
    "precipitation": 0,
    "wind_speed_10m": 10,
    "weather_code": 3,
}
_DEFAULTS = {
    "vehicle_listings": {**_DEFAULT_LISTING, "ingested_at": START},
    "weather_hourly": {**_DEFAULT_READING, "ingested_at": START},
    "listing_updates": {**_DEFAULT_LISTING, "line_no": 1, "run_ts": START},
    "weather_updates": {**_DEFAULT_READING, "entry_no": 1, "run_ts": START},
    "listing_drops": {"file_name": "a.csv", "run_ts": START},
    "weather_payloads": {"location": "Alvermo", "run_ts": START, "http_status": 200},
    "weather_locations": {"latitude": 59.0, "longitude": 15.0},
    "vehicle_catalogue": {},
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, using defaults for omitted columns."""
    schema = DATASET_TABLES[table_name]
    decimal_columns = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    records = [{**_DEFAULTS[table_name], **row} for row in rows]
    for row in records:
        row.update(
            {
                column: Decimal(str(row[column]))
                for column in decimal_columns
                if row[column]
            }
        )
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), DATASET_TABLES[table_name]
    )


def add_parquet_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to a dataset table."""
    table_dir = Path(get_table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a dataset with the given rows and return its path. Unspecified tables are empty."""
    for name in DATASET_TABLES:
        add_parquet_file(data_dir, name, make_arrow_table(name, tables.get(name, [])))
    return str(data_dir)


def make_csv_record(listing_id: str, price: object = 200000, **fields: object) -> str:
    """Build a CSV record for one listing. Fields are inserted verbatim, without quoting."""
    record = {**_DEFAULT_LISTING, "listing_ts": "2026-03-02T00:00:00Z", **fields}
    record.update(listing_id=listing_id, price_sek=price)
    return ",".join(str(record[name]) for name in CSV_HEADER.split(","))


def drop(*records: str) -> str:
    """Build the contents of a CSV drop file with the standard header."""
    return "\n".join([CSV_HEADER, *records, ""])


def write_raw_files(directory: Path, files: Mapping[str, str | bytes]) -> None:
    """Write files byte for byte."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def list_file_names(directory: Path) -> list[str]:
    """Return the sorted names of all files under a directory, recursively."""
    return sorted(path.name for path in Path(directory).rglob("*") if path.is_file())


def make_weather_payload(hours: Iterable[float], **measures: object) -> str:
    """Build a JSON weather response for the given hour offsets from `START`."""
    timestamps = [f"{at(hour):%Y-%m-%dT%H:%M}" for hour in hours]
    return json.dumps({"hourly": {"time": timestamps, **measures}})


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving DataFrame order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = values(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


@contextmanager
def settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[SparkSession]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over a dataset's tables and any named `extra_tables`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASET_TABLES:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        rows = (table.select(exact_columns).to_pylist() for table in (actual, expected))
        for actual_values, expected_values in zip(*rows):
            assert (
                actual_values == expected_values
            ), f"{actual_values} is not {expected_values}"
    for name in set(actual.column_names) - set(exact_columns):
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_values, expected_values = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, 1e-9, 1e-9, equal_nan=False, err_msg=name
        )
