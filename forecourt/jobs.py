"""Registry of dataset jobs, grouped by topic. Each takes a SparkSession and the dataset directory.

Jobs never modify the dataset: any data they write goes to a new folder under
`spark.checkpoint.dir`. The first line of a job's docstring is used as its CLI help text.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.learning import (
    depreciation,
    fair_prices,
    price_cuts,
    price_levels,
    robust_lines,
    segments,
    volume,
)
from forecourt.plans import (
    archive,
    batches,
    exports,
    history,
    merges,
    models,
    publishing,
    recovery,
    replay,
    upkeep,
)
from forecourt.quality import audits, deliveries, gate, quarantine
from forecourt.reports import (
    comparables,
    dashboard,
    estimates,
    market,
    relistings,
    series,
    weather_effects,
    weather_fill,
)
from forecourt.sources import synthetic
from forecourt.streaming import feeds, monitors, tagging, watcher

Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Models": [
        models.stg_vehicle_listings,
        models.stg_weather_hourly,
        models.listings_hourly,
        models.fact_listings_weather_hourly,
        models.refresh_models,
        publishing.publish_warehouse_names,
    ],
    "Loads": [
        replay.ingest_listing_drops,
        replay.ingest_weather_payloads,
        replay.fetch_weather_service,
        replay.refresh_raw,
        replay.refresh_full,
        replay.resume_interrupted_load,
        recovery.recover_held_drops,
        archive.compact_drop_archive,
    ],
    "Merges and history": [
        merges.upsert_listings,
        merges.upsert_weather,
        batches.enforce_table_constraints,
        merges.fact_as_of_run,
        upkeep.fact_incremental_changes,
        upkeep.late_weather_backfill,
        history.listing_version_history,
        history.listing_change_feed,
        history.load_change_counts,
        history.source_file_lineage,
    ],
    "Exports and synthetic data": [
        exports.export_listing_drops,
        exports.warehouse_db_round_trip,
        synthetic.generate_listings,
    ],
    "Data quality": [
        gate.quality_gate,
        gate.check_not_null,
        gate.weather_check_failures,
        gate.check_unique,
        gate.repeated_listing_ids,
        deliveries.validate_listing_drops,
        deliveries.validate_weather_payloads,
        deliveries.flatten_weather_payloads,
        deliveries.last_file_wins,
        deliveries.resent_drops,
        quarantine.quarantine_listing_records,
        audits.listing_plausibility_audit,
        audits.unmatched_locations,
        audits.weather_coverage_gaps,
        audits.feed_freshness,
    ],
    "Dashboard and charts": [
        dashboard.dashboard_fact_feed,
        dashboard.dashboard_locations,
        dashboard.filter_locations,
        dashboard.dashboard_latest_rows,
        dashboard.dashboard_price_pivot,
        dashboard.dashboard_price_pivot_all,
        series.fact_daily_rollup,
        series.dense_hourly_series,
        series.rolling_price_24h,
        series.chart_downsample,
        series.hour_of_week_profile,
    ],
    "Weather": [
        weather_fill.fact_recent_weather,
        weather_fill.fact_neighbour_weather,
        weather_effects.listings_by_weather_code,
        weather_effects.listing_weather_correlation,
        weather_effects.precipitation_spells,
        weather_effects.forecast_revision_error,
    ],
    "Market": [
        market.market_rollup,
        market.price_outliers,
        market.cheapest_listings,
        market.daily_price_index,
        comparables.comparable_listings,
        relistings.relisted_vehicle_groups,
    ],
    "Sketches and samples": [
        estimates.approx_distinct_listings,
        estimates.approx_price_quantiles,
        estimates.approx_frequent_offers,
        estimates.approx_known_ids,
        estimates.listing_sample_by_location,
    ],
    "Streams": [
        watcher.stream_csv_drops,
        feeds.stream_weather_upsert,
        feeds.stream_fact_upkeep,
        monitors.stream_clean_listings,
        monitors.stream_hourly_arrivals,
        monitors.stream_sliding_prices,
        monitors.stream_price_cut_alerts,
        tagging.stream_listing_weather_join,
    ],
    "Fitted models": [
        depreciation.depreciation_by_model,
        robust_lines.robust_depreciation,
        price_levels.location_price_levels,
        fair_prices.price_estimates,
        price_cuts.price_cut_scores,
        volume.listing_volume_forecast,
        segments.market_segments,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for topic_jobs in JOBS_BY_TOPIC.values() for job in topic_jobs
}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return job.__doc__.partition("\n")[0]
