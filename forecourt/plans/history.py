"""Listing history that upserts discard: versions, net changes, load counts and file lineage.

A listing ID may have any number of records, but they are deduplicated to one per load before any
window over the ID, so a window partition is bounded by the number of loads.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.text import matching_column_names
from forecourt.functions.timestamps import utc_hour
from forecourt.functions.vehicles import is_complete_listing
from forecourt.operators.ranking import latest_per_key
from forecourt.plans.merges import get_latest_listings
from forecourt.schemas import LISTING_ATTRIBUTES, LISTING_KEY, LISTING_LOAD_ORDER
from forecourt.session import new_scratch_path
from forecourt.sources.datasets import read_table
from forecourt.sources.tables import KeyedTable

_FILE_KEY = ["run_ts", "source_file"]


def _load_order_window() -> WindowSpec:
    return Window.partitionBy(*LISTING_KEY).orderBy("is_update", "valid_from")


def _build_listing_states(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each listing's stored row and last complete record per load, with their `effect`."""
    complete = updates.filter(is_complete_listing())
    latest_per_load = latest_per_key(
        complete, [*LISTING_KEY, "run_ts"], LISTING_LOAD_ORDER[1:]
    )
    attributes = f"struct({', '.join(LISTING_ATTRIBUTES)}) AS attributes"
    states = listings.selectExpr(
        *LISTING_KEY, attributes, "false AS is_update", "ingested_at AS valid_from"
    ).union(latest_per_load.selectExpr(*LISTING_KEY, attributes, "true", "run_ts"))
    effect = """CASE WHEN previous IS NULL THEN 'inserted'
        WHEN previous = attributes THEN 'unchanged' ELSE 'updated' END AS effect"""
    return states.withColumn(
        "previous", F.lag("attributes").over(_load_order_window())
    ).selectExpr(*LISTING_KEY, "attributes.*", "is_update", "valid_from", effect)


def _deduplicate_records(updates: DataFrame) -> DataFrame:
    """Deduplicate redelivered records and flag incomplete ones as `rejected`."""
    is_rejected = ~is_complete_listing()
    return updates.select(*LISTING_LOAD_ORDER, is_rejected.alias("rejected")).distinct()


def build_version_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each listing with its validity period (SCD Type 2).

    A load that repeats the current values creates no new version, and a stored row that was never
    updated is left unchanged. Stored rows are shuffled once, however many IDs are updated.
    """
    full_window = _load_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states = _build_listing_states(listings, updates).withColumn(
        "updated", F.max("is_update").over(full_window)
    )
    has_updates = F.col("updated")
    return states.filter("effect != 'unchanged' OR NOT updated").select(
        *LISTING_KEY,
        F.when(has_updates, F.row_number().over(_load_order_window()))
        .otherwise(1)
        .alias("version_no"),
        *LISTING_ATTRIBUTES,
        "valid_from",
        F.when(has_updates, F.lead("valid_from").over(_load_order_window())).alias(
            "valid_to"
        ),
    )


def net_listing_changes(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the net inserts and updates from merging `updates`, with the changed columns."""
    existing = listings.selectExpr(
        *LISTING_KEY,
        "true AS known",
        *(f"{name} AS old_{name}" for name in LISTING_ATTRIBUTES),
    )
    changed_columns = F.when(
        F.col("known"), matching_column_names(LISTING_ATTRIBUTES, "{0} != old_{0}")
    )
    return (
        get_latest_listings(updates)
        .join(existing, LISTING_KEY, "left")
        .withColumn("changed_columns", changed_columns)
        .filter("NOT changed_columns <=> ''")
        .selectExpr(
            *LISTING_KEY,
            "if(known, 'update', 'insert') AS change_type",
            "changed_columns",
            "old_price_sek",
            "price_sek AS new_price_sek",
            "run_ts",
        )
    )


def count_outcomes_per_load(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each load's records by outcome, as if the loads were applied sequentially."""
    submitted_counts = (
        _deduplicate_records(updates)
        .groupBy("run_ts")
        .agg(F.expr("count(*) AS submitted"), F.expr("count_if(rejected) AS rejected"))
    )
    effects = ["inserted", "updated", "unchanged"]
    affected = listings.join(
        updates.select(*LISTING_KEY).distinct(), LISTING_KEY, "left_semi"
    )
    effect_counts = (
        _build_listing_states(affected, updates)
        .filter("is_update")
        .groupBy(F.col("valid_from").alias("run_ts"))
        .agg(
            *(
                F.expr(f"count_if(effect = '{effect}') AS {effect}")
                for effect in effects
            )
        )
    )
    superseded = f"submitted - rejected - {' - '.join(effects)} AS superseded"
    counts = submitted_counts.join(effect_counts, "run_ts", "left").fillna(0, effects)
    return counts.selectExpr("run_ts", "submitted", "rejected", superseded, *effects)


def build_file_lineage(updates: DataFrame) -> DataFrame:
    """Count each source file's records by status, and the fact rows its current records feed."""
    submitted_counts = (
        _deduplicate_records(updates)
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("count(*) AS n_records"), F.expr("count_if(rejected) AS n_rejected")
        )
    )
    current_counts = (
        get_latest_listings(updates)
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("count(*) AS n_current"),
            F.count_distinct("location", utc_hour("listing_ts")).alias("n_fact_rows"),
        )
    )
    counts = submitted_counts.join(current_counts, _FILE_KEY, "left").fillna(
        0, ["n_current", "n_fact_rows"]
    )
    return counts.selectExpr(
        *_FILE_KEY,
        "n_records",
        "n_rejected",
        "n_current",
        "n_records - n_rejected - n_current AS n_superseded",
        "n_fact_rows",
    )


def _read_listings_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("vehicle_listings", "listing_updates")
    ]


def listing_version_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store every listing version with its validity period, preserving history lost on upsert."""
    history = build_version_history(*_read_listings_and_updates(spark, data_dir))
    location = location or new_scratch_path(spark, "listing_versions")
    table = KeyedTable(spark, location, history.schema, [*LISTING_KEY, "version_no"])
    table.replace(history)
    return table.read()


def listing_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog's net inserts and updates as a change feed for downstream replicas."""
    return net_listing_changes(*_read_listings_and_updates(spark, data_dir))


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, superseded, inserted, updated and unchanged records in each load."""
    return count_outcomes_per_load(*_read_listings_and_updates(spark, data_dir))


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records per source file are current and how many fact rows they feed."""
    return build_file_lineage(read_table(spark, data_dir, "listing_updates"))
