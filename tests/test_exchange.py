"""Tests for the weather service client and synthetic listing generation."""

import io
import math
import re
from collections import Counter
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F
from forecourt.plans.loads import load_weather
from forecourt.plans.models import fact_listings_weather_hourly
from forecourt.plans.replay import fetch_weather_service
from forecourt.plans.setup import import_raw_tables
from forecourt.quality.audits import find_implausible_listings
from forecourt.schemas import WEATHER_PAYLOADS
from forecourt.sources import weather_service
from forecourt.sources.datasets import read_table
from forecourt.sources.synthetic import generate_listings
from forecourt.sources.weather_service import WeatherService, http_get
from tests.support import (
    at,
    make_weather_payload,
    make_dataframe,
    settings,
    values,
    write_dataset,
)


def test_request_url_specifies_four_days_of_four_measures_in_utc():
    assert dict(
        parse_qsl(urlsplit(WeatherService().request_url(59.5, -15.25)).query)
    ) == {
        "latitude": "59.5",
        "longitude": "-15.25",
        "hourly": "temperature_2m,precipitation,wind_speed_10m,weather_code",
        "timezone": "GMT",
        "past_days": "2",
        "forecast_days": "2",
        "timeformat": "iso8601",
    }


@pytest.mark.parametrize(("status", "rows"), [(200, 4), (429, 0), (None, 0)])
def test_responses_are_saved_and_any_error_fails_the_load(
    spark, warehouse, tmp_path, status, rows
):
    payload = make_weather_payload([0, 1])

    def fake_transport(url, timeout_seconds):
        is_second_location = "latitude=2.0" in url and timeout_seconds == 30
        return (status if is_second_location else 200), payload

    location_rows = [
        {"location": "One", "latitude": 1},
        {"location": "Two", "latitude": 2},
    ]
    locations_df = make_dataframe(spark, "weather_locations", location_rows)
    responses_df = WeatherService(transport=fake_transport).fetch(
        locations_df, str(tmp_path), at(3)
    )
    assert sorted(values(responses_df)) == [
        ("One", at(3), 200, payload),
        ("Two", at(3), status, payload),
    ]
    assert load_weather(warehouse.weather, responses_df).succeeded == bool(rows)
    assert warehouse.weather.read().count() == rows


def test_replays_recorded_runs_and_loads_only_valid_ones(spark, tmp_path):
    recorded_responses = [
        ("One", at(1), 200, make_weather_payload([0])),
        ("Two", at(1), 200, make_weather_payload([1])),
        ("One", at(2), 200, make_weather_payload([2])),
        ("Two", at(2), 503, "closed"),
        ("One", at(3), 200, make_weather_payload([3])),
    ]
    data_dir = write_dataset(
        tmp_path,
        weather_locations=[{"location": "One", "latitude": 1}, {"location": "Two"}],
        weather_payloads=[
            dict(zip(WEATHER_PAYLOADS.fieldNames(), row)) for row in recorded_responses
        ],
    )
    expected = [
        (*row, row[1] == at(1))
        for row in [*recorded_responses, ("Two", at(3), None, None)]
    ]
    assert sorted(values(fetch_weather_service(spark, data_dir))) == sorted(expected)


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (HTTPError("", 503, "", None, io.BytesIO(b"closed")), (503, "closed")),
        (TimeoutError(), (None, None)),
    ],
)
def test_default_transport_reports_failures(monkeypatch, error, answer):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(weather_service, "urlopen", failing_urlopen)
    assert http_get("https://weather.example", 30) == answer


def test_synthetic_listings_are_valid_and_uniformly_distributed(spark, sample_dir):
    listings_df = generate_listings(spark, sample_dir, clock=at(10.5))
    ids = [row[0] for row in values(listings_df, "listing_id")]
    assert (
        len(ids)
        == len(set(ids))
        == read_table(spark, sample_dir, "vehicle_listings").count()
    )
    assert all(
        re.fullmatch(r"(ALV|BRIN|KELVH)-[0-9A-F]{8}", listing_id) for listing_id in ids
    )
    catalogue_df = read_table(spark, sample_dir, "vehicle_catalogue")
    assert find_implausible_listings(listings_df, catalogue_df).isEmpty()
    assert listings_df.filter(
        "price_sek % 1000 != 0 OR mileage_km % 1000 != 0"
    ).isEmpty()
    allowed_values_by_expr = {
        "split(listing_id, '-')[0]": [("ALV",), ("BRIN",), ("KELVH",)],
        "listing_ts": [(at(hour),) for hour in (8, 9, 10)],
        "vehicle_year": [(year,) for year in range(2010, 2025)],
        "make": values(catalogue_df, "make"),
        "location": values(
            read_table(spark, sample_dir, "weather_locations"), "location"
        ),
    }
    for expr, allowed_values in allowed_values_by_expr.items():
        counts, expected = Counter(values(listings_df.selectExpr(expr))), len(
            ids
        ) / len(allowed_values)
        assert set(counts) == set(allowed_values)
        assert all(
            abs(count - expected) < 4 * math.sqrt(expected) for count in counts.values()
        )


def test_synthetic_listings_are_deterministic_per_seed(spark, awkward_dir):
    def generate_rows(n_rows, seed):
        return set(values(generate_listings(spark, awkward_dir, n_rows, seed)))

    baseline_rows = generate_rows(50, seed=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert baseline_rows < generate_rows(333, seed=1)
    assert baseline_rows.isdisjoint(generate_rows(50, seed=2))
    assert {row[3:5] for row in baseline_rows} == {("Norvane", "N60"), ("QMV", "NA")}


def test_generate_listings_raises_on_empty_reference_data(spark, empty_dir):
    with pytest.raises(ValueError, match="at least one location"):
        generate_listings(spark, empty_dir, n_rows=1)
