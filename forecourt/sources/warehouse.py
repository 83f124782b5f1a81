"""The warehouse: two raw tables and the hourly fact table under one root directory."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.schemas import HOUR_KEY, LISTING_KEY, build_schema
from forecourt.session import new_scratch_path
from forecourt.sources.catalogue import Namespace
from forecourt.sources.storage import get_table_path
from forecourt.sources.tables import KeyedTable, CommitMetadata

FACT_TABLE_NAME = "fact_listings_weather_hourly"

# CSV and streaming loads record the load order on each raw row, so that a late-arriving record
# can't overwrite a newer one. They also store the latest run timestamp in the commit metadata.
LOAD_ORDER_COLUMN = "arrival"
LATEST_RUN_KEY = "newest_run_micros"
_LOAD_ORDER_TYPE = build_schema(
    run_ts=schemas.TIMESTAMP, source=schemas.TEXT, position=schemas.INT
)


class RawTableSpec(NamedTuple):
    """A raw table's schema, primary key and non-nullable columns."""

    schema: StructType
    key: list[str]
    required: list[str]


RAW_TABLES = {
    "vehicle_listings": RawTableSpec(
        schemas.VEHICLE_LISTINGS, LISTING_KEY, schemas.VEHICLE_LISTINGS.fieldNames()
    ),
    "weather_hourly": RawTableSpec(
        schemas.WEATHER_HOURLY, HOUR_KEY, [*HOUR_KEY, "ingested_at"]
    ),
}


def with_ingestion_metadata(df: DataFrame, load_order: Sequence[str]) -> DataFrame:
    """Add `ingested_at` and `LOAD_ORDER_COLUMN`, the (run, source, position) in `load_order`."""
    order_expr = f"CAST(struct({', '.join(load_order)}) AS {_LOAD_ORDER_TYPE.simpleString()}) AS {LOAD_ORDER_COLUMN}"
    return df.selectExpr("*", order_expr, "run_ts AS ingested_at")


def build_latest_run_metadata(table: KeyedTable, run_micros: int) -> CommitMetadata:
    """Build commit metadata with the later of `run_micros` and the table's latest recorded run."""
    return {
        LATEST_RUN_KEY: max(
            table.version().notes.get(LATEST_RUN_KEY, run_micros), run_micros
        )
    }


def _open_raw_table_at(
    spark: SparkSession, location: str, name: str, namespace: Namespace | None = None
) -> KeyedTable:
    base_schema, key, required = RAW_TABLES[name]
    schema = build_schema(base_schema, **{LOAD_ORDER_COLUMN: _LOAD_ORDER_TYPE})
    view = "{}_raw." + name
    return KeyedTable(
        spark, location, schema, key, [LOAD_ORDER_COLUMN], required, namespace, view
    )


def listings_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open a standalone raw listings table with the current state of each `listing_id`."""
    return _open_raw_table_at(spark, location, "vehicle_listings")


def weather_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open a standalone raw weather table with the latest reading per location and hour."""
    return _open_raw_table_at(spark, location, "weather_hourly")


def open_raw_table(
    spark: SparkSession, root: str, name: str, namespace: Namespace | None = None
) -> KeyedTable:
    """Open one of the `RAW_TABLES` in the warehouse at `root`."""
    return _open_raw_table_at(spark, f"{root}/raw/{name}", name, namespace)


def open_fact_table(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> KeyedTable:
    """Open the hourly fact table. Its exact price sums let corrections retract earlier values."""
    schema = build_schema(schemas.FACT, price_sum_sek=schemas.AMOUNT_SUM)
    return KeyedTable(
        spark,
        location,
        schema,
        HOUR_KEY,
        ["price_sum_sek"],
        namespace=namespace,
        view="{}." + FACT_TABLE_NAME,
    )


class RawTableVersions(NamedTuple):
    """Version numbers of the two raw tables. The fact table records the pair it was built from."""

    listings_version: int | None = None
    weather_version: int | None = None


class Warehouse:
    """The tables under `root`, with catalog namespace `name`. Construction writes nothing."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.namespace = Namespace(spark, self.root, name)
        self.listings = open_raw_table(
            spark, self.root, "vehicle_listings", self.namespace
        )
        self.weather = open_raw_table(
            spark, self.root, "weather_hourly", self.namespace
        )
        self.fact = open_fact_table(
            spark, f"{self.root}/marts/{FACT_TABLE_NAME}", self.namespace
        )
        self._further: dict[str, KeyedTable] = {}
        self._published: set[str] = set()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in a new scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def starting_from(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        verify: bool = False,
    ) -> "Warehouse":
        """Seed a warehouse's raw tables from a dataset, without copying or modifying the dataset.

        `root` defaults to a new scratch directory. Existing tables keep their rows. The dataset
        is treated as stored state, and is validated against table constraints only with `verify`.
        """
        warehouse = cls(spark, root) if root else cls.in_scratch(spark)
        for name, table in zip(RAW_TABLES, (warehouse.listings, warehouse.weather)):
            if table.exists():
                continue
            if (source_table := open_raw_table(spark, data_dir, name)).exists():
                table.branch_from(source_table, kept_notes=[LATEST_RUN_KEY])
            else:
                table.adopt(get_table_path(data_dir, name), verify)
        return warehouse

    def create_raw_tables(self) -> None:
        """Create the raw schema and both raw tables if absent, preserving existing rows."""
        self.listings.create_if_absent()
        self.weather.create_if_absent()
        self.publish_tables()

    def publish_tables(self) -> None:
        """Register the raw and fact tables in the catalog, where each write keeps them current.

        This also repairs a view left stale by an interruption just after a commit.
        """
        self.namespace.create_if_absent()
        for table in self.main_tables:
            if table.view not in self._published:
                table.publish_view()
                self._published.add(table.view)

    def publish_view(self, name: str, query: str) -> None:
        """Register a view over the published tables in the fact table's namespace."""
        if name not in self._published:
            self.namespace.point(self.name_of(name), query)
            self._published.add(name)

    def name_of(self, model: str) -> str:
        """Return the qualified name of a staging view or the fact table."""
        return f"{self.namespace.name}.{model}"

    def fold_changes(self) -> None:
        """Compact the tables to keep reads fast. Call at the end of a job, after it commits."""
        for table in (*self.main_tables, *self._further.values()):
            table.fold_changes()

    @property
    def main_tables(self) -> list[KeyedTable]:
        """The two raw tables and the fact table."""
        return [self.listings, self.weather, self.fact]

    def reflected_versions(self) -> RawTableVersions:
        """Return the raw table versions used by the last fact refresh, each `None` if absent."""
        metadata = self.fact.version().notes
        return RawTableVersions(*map(metadata.get, RawTableVersions._fields))

    def unused_folders(self, kept_versions: int) -> list[str]:
        """List the data directories that can be deleted to free space while no job is running.

        Each table retains its latest `kept_versions`, plus any the next fact refresh needs.
        """
        unused = []
        for table, last_processed in zip(
            self.main_tables, (*self.reflected_versions(), None)
        ):
            oldest = table.version().number - kept_versions + 1
            unused += table.unused_folders(
                oldest if last_processed is None else min(oldest, last_processed)
            )
        return unused

    def raw_versions(self) -> RawTableVersions:
        """Return the latest version of each raw table."""
        return RawTableVersions(
            self.listings.version().number, self.weather.version().number
        )

    def table(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        """Open an auxiliary table under the root, such as a job's output or quarantine table."""
        if name not in self._further:
            self._further[name] = KeyedTable(
                self.spark, f"{self.root}/{name}", schema, keys
            )
        return self._further[name]
