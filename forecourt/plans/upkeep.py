"""Incrementally update the fact table from the raw tables.

The fact table records the raw table versions it was built from. A refresh reads the change sets
written since, subtracts the replaced listings, adds the new ones and applies weather revisions.
Listing scans are limited to the affected keys, and weather and fact scans to the affected days.
The new rows and source versions are committed atomically, so an interruption can neither lose a
change nor apply it twice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import mean_from_total
from forecourt.functions.timestamps import distinct_days_sql, day_range_filter_sql
from forecourt.operators.joins import lookup
from forecourt.operators.sizing import prepare_join_side, hint_shuffle_join
from forecourt.plans.merges import merge_listing_updates, merge_weather_updates
from forecourt.plans.models import (
    ModelBuild,
    run_staging_checks,
    register_tables_and_views,
    rebuild_models,
    stage_listings,
    stage_weather,
    read_staged_at_versions,
    rebuild_fact,
)
from forecourt.schemas import HOUR_KEY, MEASURES
from forecourt.session import materialize_with_metrics
from forecourt.sources.datasets import read_table
from forecourt.sources.tables import DELETED, ChangeSet, count_change_rows
from forecourt.sources.warehouse import RawTableVersions, Warehouse

# Up to this many changed ids are pushed down as a scan filter, to prune buckets and pages.
_MAX_FILTER_IDS = 1000


@dataclass(frozen=True)
class Backlog:
    """Raw table change sets that have not yet been applied to the fact table."""

    warehouse: Warehouse
    reflected: RawTableVersions
    current: RawTableVersions
    listing_sets: Sequence[ChangeSet]
    weather_sets: Sequence[ChangeSet]

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Backlog | None":
        """Return the backlog, or `None` if there is no fact table or a raw table was replaced."""
        applied = warehouse.reflected_versions()
        if None in applied:
            return None
        current = warehouse.raw_versions()
        tables = (warehouse.listings, warehouse.weather)
        pending = [
            table.upserts_between(*span)
            for table, *span in zip(tables, applied, current)
        ]
        return None if None in pending else cls(warehouse, applied, current, *pending)

    def new_listings(self) -> DataFrame:
        """Return the staged listings that were inserted or updated."""
        changes = self.warehouse.listings.net_changes(self.listing_sets)
        return stage_listings(changes.filter(f"NOT {DELETED}"))

    def new_weather(self) -> DataFrame:
        """Return the staged weather changes. Deleted readings have null measures."""
        changes = self.warehouse.weather.net_changes(self.weather_sets)
        null_if_deleted = {
            name: F.expr(f"if({DELETED}, NULL, {name})") for name in MEASURES
        }
        return stage_weather(changes.withColumns(null_if_deleted))

    def apply(self) -> None:
        """Commit all fact table inserts, updates and deletes atomically."""
        if self.listing_sets or self.weather_sets:
            self.warehouse.fact.upsert(self.fact_changes(), self.current._asdict())

    def fact_changes(self) -> DataFrame:
        """Return the fact rows to upsert or delete."""
        changes = self._revised_rows()
        if count_change_rows(self.listing_sets):
            deltas, metrics = materialize_with_metrics(
                self.total_shifts(),
                n_rows="count(*)",
                days=distinct_days_sql("ts_hour"),
            )
            n_deltas = metrics["n_rows"]
            day_filter = day_range_filter_sql("ts_hour", metrics["days"])
            weather_only = changes.join(
                hint_shuffle_join(deltas, n_deltas), HOUR_KEY, "left_anti"
            )
            recomputed = self._recounted_rows(deltas, n_deltas, day_filter)
            changes = recomputed.unionByName(weather_only, allowMissingColumns=True)
        return changes

    def total_shifts(self) -> DataFrame:
        """Return count and price sum deltas for each location and hour where either changed."""
        listings = self.warehouse.listings
        id_filter = F.lit(True)
        ids = listings.changed_keys(self.listing_sets)
        if count_change_rows(self.listing_sets) <= _MAX_FILTER_IDS:
            id_filter = F.col("listing_id").isin(
                [row.listing_id for row in ids.collect()]
            )
        replaced = listings.rows_with(ids, self.reflected.listings_version, id_filter)
        additions = self.new_listings().selectExpr(*HOUR_KEY, "1 AS sign", "price_sek")
        retractions = stage_listings(replaced).selectExpr(*HOUR_KEY, "-1", "-price_sek")
        return (
            additions.union(retractions)
            .groupBy(*HOUR_KEY)
            .agg(
                F.expr("sum(sign) AS count_shift"),
                F.expr("sum(price_sek) AS sum_shift"),
            )
            .filter("count_shift != 0 OR sum_shift != 0")
        )

    def _recounted_rows(
        self, deltas: DataFrame, n_deltas: int, day_filter: str
    ) -> DataFrame:
        """Return the fact rows whose listings changed, with updated totals and current weather."""
        keys = prepare_join_side(deltas.selectExpr(*HOUR_KEY), n_deltas)
        totals = self.warehouse.fact.rows_with(keys, within=day_filter).drop(*MEASURES)
        weather = self.warehouse.weather.rows_with(
            keys, self.current.weather_version, day_filter
        )
        return (
            deltas.join(hint_shuffle_join(totals, n_deltas), HOUR_KEY, "left")
            .join(hint_shuffle_join(stage_weather(weather), n_deltas), HOUR_KEY, "left")
            .selectExpr(
                *HOUR_KEY,
                *MEASURES,
                "coalesce(listings_cnt, 0) + count_shift AS listings_cnt",
                "coalesce(price_sum_sek, 0) + sum_shift AS price_sum_sek",
            )
            .withColumn(
                "avg_price_sek", mean_from_total("price_sum_sek", "listings_cnt")
            )
            .withColumn(DELETED, F.expr("listings_cnt = 0"))
        )

    def _revised_rows(self) -> DataFrame:
        """Return the fact rows whose weather changed, keeping their existing listing totals."""
        keys = self.warehouse.weather.changed_keys(self.weather_sets)
        (days,) = keys.selectExpr(distinct_days_sql("ts_hour")).first()
        fact = self.warehouse.fact.rows_with(
            keys, within=day_range_filter_sql("ts_hour", days)
        )
        stored = fact.withColumnsRenamed({name: f"old_{name}" for name in MEASURES})
        unchanged = " AND ".join(f"{name} <=> old_{name}" for name in MEASURES)
        readings = hint_shuffle_join(
            self.new_weather(), count_change_rows(self.weather_sets)
        )
        return (
            stored.join(readings, HOUR_KEY)
            .filter(f"NOT ({unchanged})")
            .selectExpr(*fact.columns)
        )


def refresh_fact_incrementally(warehouse: Warehouse) -> None:
    """Update the fact table to match a full rebuild, rebuilding only as a fallback."""
    backlog = Backlog.of(warehouse)
    if backlog is None:
        rebuild_fact(warehouse)
    else:
        backlog.apply()


def update_models(warehouse: Warehouse) -> ModelBuild:
    """Run the same checks as `rebuild_models`, but write only the changed fact rows."""
    backlog = Backlog.of(warehouse)
    if backlog is None:
        return rebuild_models(warehouse)
    register_tables_and_views(warehouse)
    result = run_staging_checks(*read_staged_at_versions(warehouse, backlog.current))
    if result.passed:
        backlog.apply()
    return result


def _get_changed_fact_rows(
    warehouse: Warehouse, since: int, previous: DataFrame
) -> DataFrame:
    """Return the fact rows written after version `since`, left-joined to `previous`."""
    fact = warehouse.fact
    change_sets = fact.upserts_between(since, fact.version().number)
    if change_sets is None:
        return fact.read().join(previous, HOUR_KEY, "left")
    return lookup(
        fact.net_changes(change_sets),
        count_change_rows(change_sets),
        previous,
        HOUR_KEY,
    )


def apply_listing_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge listing updates, refresh the fact table, and return the changed fact rows.

    A listing whose location or hour changes affects both its old and new rows, regardless of age.
    """
    refresh_fact_incrementally(warehouse)
    base_version = warehouse.fact.version().number
    merge_listing_updates(warehouse, updates)
    refresh_fact_incrementally(warehouse)
    previous = warehouse.fact.read(base_version).selectExpr(
        *HOUR_KEY, "listings_cnt AS old_cnt", "avg_price_sek AS old_avg_price_sek"
    )
    return _get_changed_fact_rows(warehouse, base_version, previous).selectExpr(
        *HOUR_KEY,
        """CASE WHEN old_cnt IS NULL THEN 'insert' WHEN listings_cnt = 0 THEN 'delete'
            ELSE 'update' END AS change_type""",
        "coalesce(old_cnt, 0) AS old_cnt",
        "listings_cnt AS new_cnt",
        "old_avg_price_sek",
        "avg_price_sek AS new_avg_price_sek",
    )


def apply_weather_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge weather updates, refresh the fact table, and return the changed fact rows.

    A row is `filled` if its hour had no reading before, and otherwise `revised`.
    """
    refresh_fact_incrementally(warehouse)
    base_version = warehouse.fact.version().number
    existing_keys = warehouse.weather.read().selectExpr(*HOUR_KEY, "true AS known")
    merge_weather_updates(warehouse, updates)
    refresh_fact_incrementally(warehouse)
    return _get_changed_fact_rows(warehouse, base_version, existing_keys).selectExpr(
        *HOUR_KEY,
        "listings_cnt",
        "avg_price_sek",
        *MEASURES,
        "if(known, 'revised', 'filled') AS change_type",
    )


def fact_incremental_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending listing updates to the fact table incrementally and return the changed rows."""
    updates = read_table(spark, data_dir, "listing_updates")
    return apply_listing_updates(Warehouse.starting_from(spark, data_dir), updates)


def late_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table with late or corrected weather and return the changed rows."""
    updates = read_table(spark, data_dir, "weather_updates")
    return apply_weather_updates(Warehouse.starting_from(spark, data_dir), updates)
