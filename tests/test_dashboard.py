"""Tests for dashboard location filters, row ordering and column names."""

import pyarrow as pa
import pytest

from forecourt.plans.models import fact_listings_weather_hourly
from forecourt.reports import dashboard
from tests.support import at, settings, values


@pytest.fixture
def fact(strained_spark, awkward_dir):
    return fact_listings_weather_hourly(strained_spark, awkward_dir)


def test_feed_is_sorted_with_latest_rows_first(fact):
    feed = values(dashboard.build_fact_feed(fact))
    assert [row[0] for row in feed] == list(range(1, len(feed) + 1))
    assert values(dashboard.latest_rows(fact)) == feed[:30]


def test_location_filter_applies_before_limit(fact):
    assert (
        values(dashboard.latest_rows(fact, ["Alvermo"]), "location")
        == [("Alvermo",)] * 30
    )


def test_empty_location_filter_returns_no_rows(fact):
    assert dashboard.latest_rows(fact, []).isEmpty()
    assert values(dashboard.price_chart(fact, [])) == []


def test_chart_omits_selected_locations_without_rows(fact):
    chart_df = dashboard.price_chart(fact, ["Kelvhamn", "Nowhere", "Alvermo"])
    assert chart_df.columns == ["ts_hour", "Alvermo", "Kelvhamn"]


def test_default_chart_has_all_points_and_unique_column_names(fact, tmp_path):
    points = sorted(values(fact, "ts_hour", "location", "avg_price_sek"))
    locations = sorted({location for _, location, _ in points})
    chart_df = dashboard.price_chart(fact)
    unpivoted_points = [
        (hour, location, price)
        for hour, *prices in values(chart_df)
        for location, price in zip(locations, prices, strict=True)
        if price is not None
    ]
    assert unpivoted_points == points
    assert {"ALVERMO", "Alvermo (2)", "alvermo (3)", "ts_hour (2)"} < set(
        chart_df.columns
    )
    chart_df.write.parquet(str(tmp_path / "chart"))


def test_chart_is_not_limited_by_pivot_max_values(spark, fact):
    with settings(spark, {"spark.sql.pivotMaxValues": "5"}):
        chart_df = dashboard.price_chart(fact)
    assert len(chart_df.columns) == 1 + fact.select("location").distinct().count()


def test_price_points_returns_long_format(fact):
    points = values(dashboard.price_points(fact))
    assert points == sorted(values(fact, "ts_hour", "location", "avg_price_sek"))


def test_wide_chart_avoids_arrow_and_preserves_names_and_precision(spark, capsys):
    edge_case_names = [
        "_corrupt_record",
        'a "b"',
        "a.b",
        "back\\slash",
        "`",
        "line\nbreak",
        "cells",
        "Å",
    ]
    locations = sorted([*edge_case_names, *(f"place {n}" for n in range(300))])
    prices = [(n - 100) / 7 * 10.0 ** (n % 30 - 15) for n in range(len(locations))]
    hours = [at(n % 2) for n in range(len(locations))]
    points = pa.table(
        {"ts_hour": hours, "location": locations, "avg_price_sek": prices}
    )
    chart_df = dashboard.price_chart(spark.createDataFrame(points))
    chart_df.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert chart_df.columns == ["ts_hour", *locations]
    assert values(chart_df) == [
        (
            row_hour,
            *(
                price if hour == row_hour else None
                for hour, price in zip(hours, prices)
            ),
        )
        for row_hour in (at(0), at(1))
    ]
