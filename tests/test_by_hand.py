"""Test reports and audits on small inputs against hand-computed results."""

from decimal import Decimal

import pytest
from pytest import approx

from forecourt.plans import batches, history, replay, upkeep
from forecourt.quality import audits, deliveries, gate
from forecourt.reports import dashboard, market, series, weather_effects, weather_fill
from tests.support import (
    at,
    make_weather_payload,
    drop,
    make_csv_record,
    values,
    write_dataset,
)

_TIMESTAMP_COLUMNS = ("listing_ts", "ts_hour", "run_ts", "ingested_at")


def rows(columns, *records):
    """Build row dicts for the named columns, converting hour offsets to timestamps."""
    named_rows = (zip(columns.split(), row, strict=True) for row in records)
    return [
        {c: at(v) if c in _TIMESTAMP_COLUMNS and v is not None else v for c, v in row}
        for row in named_rows
    ]


def make_price_rows(*records):
    return rows("listing_ts price_sek", *records)


@pytest.fixture
def given(spark, tmp_path):
    def make_job_runner(**tables):
        listings = enumerate(tables.pop("vehicle_listings", []))
        listings_with_ids = [{"listing_id": str(i), **row} for i, row in listings]
        data_dir = write_dataset(tmp_path, vehicle_listings=listings_with_ids, **tables)
        return lambda job, columns="": sorted(
            values(job(spark, data_dir), *columns.split()),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return make_job_runner


@pytest.fixture
def backlog(given):
    """Stage updates where A's price drops then reverts, and B is inserted then resent unchanged."""
    return given(
        vehicle_listings=rows("listing_id price_sek", ("A", 10), ("C", 30)),
        listing_updates=rows(
            "run_ts source_file line_no listing_id price_sek make",
            (1, "a", 1, "A", 8, "Norvane"),
            (1, "b", 1, "A", 9, "Norvane"),
            (1, "b", 2, "B", 20, "Norvane"),
            (1, "b", 2, "B", 20, "Norvane"),
            (2, "a", 1, "A", 10, "Norvane"),
            (2, "a", 2, "B", 20, "Norvane"),
            (2, "a", 3, None, 1, "Norvane"),
            (2, "a", 4, "C", 31, "norvane"),
        ),
    )


def test_history_adds_version_for_revert_but_not_unchanged_repost(backlog):
    assert backlog(
        history.listing_version_history, "listing_id version_no price_sek valid_to"
    ) == [
        ("A", 1, 10, at(1)),
        ("A", 2, 9, at(2)),
        ("A", 3, 10, None),
        ("B", 1, 20, None),
        ("C", 1, 30, at(2)),
        ("C", 2, 31, None),
    ]


def test_change_feed_contains_only_net_changes(backlog):
    assert backlog(history.listing_change_feed) == [
        ("B", "insert", None, None, 20, at(2)),
        ("C", "update", "make,price_sek", 30, 31, at(2)),
    ]


def test_counts_changes_per_load(backlog):
    expected = [(at(1), 3, 0, 1, 1, 1, 0), (at(2), 4, 1, 0, 0, 2, 1)]
    assert backlog(history.load_change_counts) == expected


def test_reports_lineage_per_source_file(backlog):
    expected = [
        (at(1), "a", 1, 0, 0, 1, 0),
        (at(1), "b", 2, 0, 0, 2, 0),
        (at(2), "a", 4, 1, 3, 0, 1),
    ]
    assert backlog(history.source_file_lineage) == expected


def test_quality_checks_report_null_and_duplicate_keys(backlog):
    assert backlog(gate.check_not_null, "run_ts line_no") == [(at(2), 3)]
    assert backlog(gate.check_unique) == [("A", 3), ("B", 3)]
    assert backlog(gate.repeated_listing_ids) == [("A", 3, 3, 3), ("B", 3, 2, 1)]


def test_constraints_reject_batch_with_null_but_allow_exact_duplicates(backlog):
    columns = "run_ts batch_name n_rows null_rows repeated_keys accepted rows_current"
    assert backlog(batches.enforce_table_constraints, columns) == [
        (at(1), "a", 1, 0, 0, True, 0),
        (at(1), "b", 2, 0, 0, True, 2),
        (at(2), "a", 4, 1, 0, False, 0),
    ]


def test_late_weather_backfill_returns_only_filled_and_revised_rows(given):
    readings = [
        (0, 1, 3),
        (1, 2, 61),
        (1, 3, None),
        (2, 4, 2),
        (9, 5, 2),
        (None, 6, 2),
        (None, 6, 2),
    ]
    run = given(
        vehicle_listings=make_price_rows((0, 1), (1, 1), (2.5, 1)),
        weather_hourly=rows("ts_hour", (0,), (1,)),
        weather_updates=rows("ts_hour entry_no weather_code", *readings),
    )
    changed_rows = run(upkeep.late_weather_backfill, "ts_hour weather_code change_type")
    assert changed_rows == [(at(1), None, "revised"), (at(2), 2, "filled")]
    assert run(gate.weather_check_failures, "column_name entry_no n_rows") == [
        ("ts_hour", 6, 2)
    ]


@pytest.fixture
def delivered(given):
    initial_csv = drop(make_csv_record("A", 1), make_csv_record("B", 1))
    updated_csv = drop(make_csv_record("A", 2))
    return given(
        vehicle_listings=rows("listing_id", ("A",)),
        listing_drops=rows(
            "run_ts file_name content",
            (1, "B.csv", initial_csv),
            (1, "a.csv", updated_csv),
            (1, "c.CSV", updated_csv),
            (2, "0.csv", updated_csv),
            (2, "crlf.csv", updated_csv.replace("\n", "\r\n")),
            (2, "empty.csv", ""),
        ),
        weather_payloads=rows(
            "run_ts http_status payload",
            (1, 500, ""),
            (2, 200, make_weather_payload([0, 1])),
        ),
    )


def test_feeds_fail_independently(delivered):
    assert delivered(replay.refresh_raw) == [
        ("listings", at(1), 2, "loaded", 3, 2),
        ("listings", at(2), 3, "failed", 0, 2),
        ("weather", at(1), 1, "failed", 0, 0),
        ("weather", at(2), 1, "loaded", 2, 2),
    ]


def test_resumed_load_reports_state_of_every_file(delivered):
    assert delivered(
        replay.resume_interrupted_load, "file_name state rows_current"
    ) == [
        ("0.csv", "held", 0),
        ("B.csv", "archived", 1),
        ("a.csv", "archived", 1),
        ("c.CSV", "ignored", 0),
        ("crlf.csv", "held", 0),
        ("empty.csv", "held", 0),
    ]


def test_file_names_sort_by_code_point_and_resends_require_identical_content(delivered):
    latest_records = delivered(
        deliveries.last_file_wins, "ingested_at listing_id source_file"
    )
    assert latest_records == [
        (at(1), "A", "a.csv"),
        (at(1), "B", "B.csv"),
        (at(2), "A", "crlf.csv"),
    ]
    assert delivered(deliveries.resent_drops) == [("0.csv", at(2), "a.csv", at(1), 1)]


def test_coverage_gaps_extend_to_time_range_boundaries(given):
    run = given(
        weather_locations=rows("location", ("Alvermo",), ("Dry",)),
        weather_hourly=rows(
            "location ts_hour",
            ("Alvermo", 2),
            ("Alvermo", 3.5),
            ("Other", 0),
            ("Other", 5),
        ),
        vehicle_listings=make_price_rows((1.99, 1), (2, 1), (5.5, 1), (6, 1)),
    )
    assert run(audits.weather_coverage_gaps) == [
        ("Alvermo", at(0), at(1), 2, 1),
        ("Alvermo", at(3), at(5), 3, 1),
        ("Dry", at(0), at(5), 6, 0),
    ]


def test_ingestion_lag_of_exactly_three_hours_is_not_late(given):
    run = given(
        vehicle_listings=rows("ingested_at", (-1,), (0,), (3,), (4,)),
        weather_hourly=rows("location ingested_at", ("Quiet", 7)),
    )
    assert run(audits.feed_freshness) == [
        ("Alvermo", 4, at(4), None, 1, 1, 5400, 14400),
        ("Quiet", 0, None, at(7), 0, 0, None, None),
    ]


def test_price_pivot_sorts_by_hour_and_leaves_missing_values_null(
    strained_spark, tmp_path
):
    hours = [17, 3, 40, 8, 25, 1, 33]
    listings = make_price_rows(*((hour, -hour) for hour in hours))
    listings += rows(
        "location listing_ts price_sek", ("Kelvhamn", 2, 5), ("alvermo", 4, 1)
    )
    data_dir = write_dataset(tmp_path, vehicle_listings=listings)
    expected = sorted(
        [(at(2), None, None, 5), *((at(hour), -hour, None, None) for hour in hours)]
    )
    assert values(dashboard.dashboard_price_pivot(strained_spark, data_dir)) == expected


def test_daily_rollup_averages_over_listings_and_uses_all_weather_readings(given):
    run = given(
        vehicle_listings=make_price_rows((0, 1), (0.5, 2), (23.9, 9), (24, 7)),
        weather_hourly=rows(
            "ts_hour temperature_2m precipitation", (5, -2, 1), (6.5, None, 0.5)
        ),
    )
    assert run(series.fact_daily_rollup) == [
        ("Alvermo", at(0).date(), 3, 2, 4, 2, -2, -2, 10, 1.5),
        ("Alvermo", at(24).date(), 1, 1, 7, 0, None, None, None, None),
    ]


def test_dense_series_forward_fills_price_for_empty_hours(given):
    run = given(vehicle_listings=make_price_rows((1, 2), (1.5, 4), (4, 9)))
    dense_series = run(
        series.dense_hourly_series, "ts_hour listings_cnt avg_price_sek hours_stale"
    )
    assert dense_series == [
        (at(1), 2, 3, 0),
        (at(2), 0, 3, 1),
        (at(3), 0, 3, 2),
        (at(4), 1, 9, 0),
    ]


def test_rolling_window_includes_preceding_23_hours(given):
    run = given(
        vehicle_listings=make_price_rows(
            (0, 1), (0, 2), (23, 6), (24, 10), (191, 5), (216, 5)
        )
    )
    assert [row[1:] for row in run(series.rolling_price_24h)] == [
        (at(0), 2, 1.5, 0, None),
        (at(23), 3, 3, 0, None),
        (at(24), 2, 8, 0, None),
        (at(191), 1, 5, 3, 3),
        (at(216), 1, 5, 0, None),
    ]


def test_downsampling_keeps_earliest_of_tied_extremes(given):
    run = given(
        vehicle_listings=make_price_rows(
            (0, 5), (1, 9), (2, 9), (3, 1), (4, 1), (24, 3)
        )
    )
    assert run(series.chart_downsample, "ts_hour is_first is_last is_low is_high") == [
        (at(0), True, False, False, False),
        (at(1), False, False, False, True),
        (at(3), False, False, True, False),
        (at(4), False, True, False, False),
        (at(24), True, True, True, True),
    ]


def test_hour_of_week_profile_starts_on_monday(given):
    run = given(vehicle_listings=make_price_rows((0, 1), (0.9, 2), (168, 6), (-0.1, 7)))
    expected = [("Alvermo", 1, 0, 3, 0.75, 3), ("Alvermo", 7, 23, 1, 0.25, 7)]
    assert run(series.hour_of_week_profile) == expected


def test_weather_asof_join_has_inclusive_six_hour_tolerance(given):
    run = given(
        vehicle_listings=make_price_rows((0, 1), (7.5, 1), (8, 1), (10.9, 1), (11, 1)),
        weather_hourly=rows("ts_hour", (1,), (10.5,)),
    )
    matched_timestamps = [
        weather_ts
        for _, weather_ts in run(weather_fill.fact_recent_weather, "ts_hour weather_ts")
    ]
    assert matched_timestamps == [None, at(1), None, None, at(10.5)]


def test_missing_weather_falls_back_to_nearest_location_only(given):
    run = given(
        weather_locations=rows(
            "location longitude", ("Alvermo", 179), ("Near", -179), ("Far", 175)
        ),
        vehicle_listings=make_price_rows((0, 1), (1, 1), (2, 1)),
        weather_hourly=rows(
            "location ts_hour", ("Alvermo", 0), ("Near", 0), ("Near", 1), ("Far", 2)
        ),
    )
    weather_sources = run(weather_fill.fact_neighbour_weather, "ts_hour weather_from")
    assert weather_sources == [(at(0), "Alvermo"), (at(1), "Near"), (at(2), None)]


def test_weather_code_summary_includes_hours_without_listings(given):
    run = given(
        vehicle_listings=make_price_rows((0, 1), (0.5, 2), (0.7, 6), (3, 1)),
        weather_hourly=rows(
            "ts_hour weather_code", (0, 1), (1, 1), (2, 61), (3, None), (3.5, 1)
        ),
    )
    expected = [(1, 2, 1, 3, 1.5, 3), (61, 1, 1, 0, 0, None)]
    assert run(weather_effects.listings_by_weather_code) == expected


def test_correlations_include_hours_without_listings_and_are_null_for_constants(given):
    run = given(
        vehicle_listings=make_price_rows((1, 9), (2, 4), (2, 6)),
        weather_hourly=rows(
            "ts_hour temperature_2m precipitation", *((n, n, None) for n in range(3))
        ),
    )
    assert run(weather_effects.listing_weather_correlation) == [
        ("Alvermo", "temperature_2m", 3, approx(1), 2, approx(-1)),
        ("Alvermo", "wind_speed_10m", 3, None, 2, None),
    ]


def test_precipitation_spell_ends_at_missing_or_dry_hour(given):
    run = given(
        vehicle_listings=make_price_rows((0, 1), (2, 1), (24, 1), (25.9, 1), (26, 1)),
        weather_hourly=rows(
            "ts_hour precipitation", (24, 1), (25, 0.5), (26.5, 9), (27, 2), (28, 0)
        ),
    )
    expected = [
        ("Alvermo", at(24), at(26), 2, 1.5, 2, 1),
        ("Alvermo", at(27), at(28), 1, 2, 0, 0),
    ]
    assert run(weather_effects.precipitation_spells) == expected


def test_forecast_error_uses_latest_fetch_at_or_after_target_hour(given):
    fetches = [
        (12, 0, 1, 99),
        (12, 0, 2, 8),
        (12, 1, 1, 4),
        (12, 6, 1, 8),
        (12, 12, 1, 5),
        (13, 0, 3, 1),
    ]
    run = given(
        weather_updates=rows("ts_hour run_ts entry_no temperature_2m", *fetches)
    )
    errors = run(weather_effects.forecast_revision_error)
    temperature_errors = [row[1:] for row in errors if row[0] == "temperature_2m"]
    assert temperature_errors == [(6, 2, 1, 2, 3), (12, 1, 3, 3, 3)]


def test_market_rollup_computes_exact_medians_at_every_level(given):
    run = given(
        vehicle_listings=rows(
            "model price_sek", ("a", -1), ("a", 2), ("a", 8), ("A", 3)
        )
    )
    overall_stats = (4, 3, 2.5, -1, 8)
    assert run(market.market_rollup) == [
        (0, None, None, None, *overall_stats),
        (1, "Alvermo", None, None, *overall_stats),
        (2, "Alvermo", "Norvane", None, *overall_stats),
        (3, "Alvermo", "Norvane", "A", 1, 3, 3, 3, 3),
        (3, "Alvermo", "Norvane", "a", 3, 3, 2, -1, 8),
    ]


def test_price_equal_to_iqr_fence_is_not_an_outlier(given):
    peers = [("many", price) for price in (-5, 10, 10, 12, 15, 18, 20, 20, "35.000001")]
    run = given(
        vehicle_listings=rows(
            "model price_sek", *peers, *[("few", 1)] * 6, ("few", 999)
        )
    )
    assert run(market.price_outliers) == [
        ("8", Decimal("35.000001"), 9, 10, 20, "high")
    ]


def test_price_ranking_breaks_ties_by_latest_timestamp_then_lowest_id(given):
    run = given(
        vehicle_listings=make_price_rows((0, 0), (0, 5), (0, 5), (1, 5), (0, 4))
    )
    assert run(market.cheapest_listings, "price_rank listing_id") == [
        (1, "4"),
        (2, "3"),
        (3, "1"),
    ]


def test_price_index_adjusts_for_vehicle_mix(given):
    listings = [
        (0, "small", 10),
        (24, "small", 30),
        (24, "large", 180),
        (48, "large", 0),
    ]
    run = given(vehicle_listings=rows("listing_ts model price_sek", *listings))
    price_index = run(market.daily_price_index, "utc_day listings_cnt price_index")
    assert price_index == [
        (at(0).date(), 1, approx(50)),
        (at(24).date(), 2, approx(105)),
    ]
