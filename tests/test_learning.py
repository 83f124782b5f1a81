"""Test fitted models against reference solutions and holdout listings."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.learning.depreciation import fit_least_squares
from forecourt.learning.fair_prices import PriceModel, price_estimates
from forecourt.learning.holdout import DEFAULT_CUTOFF
from forecourt.learning.price_cuts import predict_price_cuts, price_cut_scores
from forecourt.learning.price_levels import location_price_levels, estimate_price_levels
from forecourt.learning.robust_lines import (
    HUBER_DELTA_SEK,
    robust_depreciation,
    fit_huber_regression,
)
from forecourt.learning.segments import FEATURES, Segmentation, market_segments
from forecourt.learning.volume import forecast_volume, listing_volume_forecast
from forecourt.schemas import VEHICLE_TYPE
from forecourt.sources.datasets import read_table
from tests.support import (
    assert_same_table,
    at,
    make_dataframe,
    collect_as_dict,
    run_sql,
    values,
    write_dataset,
)


def to_pandas(df):
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.toArrow().to_pandas().astype(dict.fromkeys(decimal_cols, float))


def read_listings(spark, data_dir):
    return read_table(spark, data_dir, "vehicle_listings")


@pytest.mark.parametrize(
    "job",
    [
        robust_depreciation,
        location_price_levels,
        price_estimates,
        price_cut_scores,
        listing_volume_forecast,
        market_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_least_squares_is_exact_and_null_for_collinear_features(spark):
    generators = {
        "plane": lambda n: (n % 4, n * n * 1000, 300_000 - 9000 * (n % 4) - 50 * n * n),
        "slanted line": lambda n: (n, f"{n * 15_000}.{n}", 1000 + n * n),
        "one age": lambda n: (-n, n, 1000 + n),
        "barely off": lambda n: (n, f"{n * 15_000}.00{int(n == 5)}", 1000 + n),
        "one price": lambda n: (n, n * n, "1000.1"),
    }
    rows = [
        {
            "model": model,
            "vehicle_year": 2026 - age,
            "mileage_km": km,
            "price_sek": price,
        }
        for model, generator in generators.items()
        for age, km, price in map(generator, range(10))
    ]
    actual = values(fit_least_squares(make_dataframe(spark, "vehicle_listings", rows)))
    fits = {model: fit for _, model, _, *fit in actual}
    assert fits["plane"] == pytest.approx([300_000, -9000, -50, 1])
    assert fits["slanted line"] == fits["one age"] == [None] * 4
    assert fits["barely off"] == pytest.approx([1000, 1, 0, 1], abs=1e-4)
    assert fits["one price"] == pytest.approx([1000.1, 0, 0, None], abs=1e-6)


def huber_loss(residuals):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= HUBER_DELTA_SEK,
        abs_error**2 / 2,
        HUBER_DELTA_SEK * (abs_error - HUBER_DELTA_SEK / 2),
    ).mean()


def minimize_huber_loss(age, price):
    """Return the minimum mean Huber loss, using nested bisection on the slope and intercept."""

    def find_root(decreasing_fn):
        low, high = -1e9, 1e9
        for _ in range(55):
            middle = (low + high) / 2
            low, high = (middle, high) if decreasing_fn(middle) > 0 else (low, middle)
        return low

    def residuals(slope):
        detrended = price - slope * age
        return detrended - find_root(
            lambda intercept: (detrended - intercept)
            .clip(-HUBER_DELTA_SEK, HUBER_DELTA_SEK)
            .sum()
        )

    return huber_loss(
        residuals(
            find_root(
                lambda s: residuals(s).clip(-HUBER_DELTA_SEK, HUBER_DELTA_SEK) @ age
            )
        )
    )


def assert_minimal_huber_loss(listings, fits):
    listings_pdf = to_pandas(listings).assign(
        age=lambda pdf: (2026 - pdf.vehicle_year).clip(lower=0)
    )
    groups = {
        key: group
        for key, group in listings_pdf.groupby(["make", "model"])
        if len(group) >= 10 and group.age.nunique() > 1
    }
    fits = values(fits)
    assert sorted(fit[:2] for fit in fits) == sorted(groups)
    for make, model, group_size, intercept, slope, mean_loss in fits:
        age, price = groups[make, model][["age", "price_sek"]].to_numpy().T
        assert group_size == len(age)
        assert mean_loss == pytest.approx(
            minimize_huber_loss(age, price), rel=1e-8, abs=1e-3
        )
        assert mean_loss == pytest.approx(
            huber_loss(price - intercept - slope * age), abs=1e-3
        )


def test_huber_regression_minimizes_loss_with_outliers(spark):
    rng = Random(0)
    rows = [
        {
            "model": f"{spread}-{variant}",
            "vehicle_year": 2026 - age,
            "price_sek": 200_000 - 9000 * age + rng.randint(-spread, spread),
        }
        for spread in (0, 30_000, 5_000_000)
        for variant in range(6)
        for age in rng.choices(range(2 + 3 * variant), k=9 + variant)
    ]
    listings = make_dataframe(
        spark, "vehicle_listings", rows + [{"model": "one age"}] * 10
    )
    assert_minimal_huber_loss(listings, fit_huber_regression(listings))


def test_huber_regression_minimizes_loss_on_edge_cases(spark, awkward_dir):
    listings = read_listings(spark, awkward_dir)
    assert_minimal_huber_loss(listings, fit_huber_regression(listings))


def dense_price_levels(listings):
    """Compute price levels with dense least squares. Assumes all locations are connected."""
    priced_pdf = to_pandas(listings.where("price_sek > 0"))
    location_dummies = pd.get_dummies(priced_pdf.location, dtype=float)
    type_dummies = pd.get_dummies(
        priced_pdf.groupby(VEHICLE_TYPE).ngroup(), dtype=float
    )
    design = np.hstack([location_dummies, type_dummies])
    solution = np.linalg.lstsq(
        design.T @ design, design.T @ np.log(priced_pdf.price_sek), 1e-10
    )[0]
    effects = solution[: location_dummies.shape[1]]
    return dict(
        zip(
            location_dummies.columns,
            np.exp(effects - (location_dummies @ effects).mean()),
        )
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_price_levels_match_dense_least_squares_solution(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    actual = collect_as_dict(
        location_price_levels(spark, data_dir), "location", "price_level"
    )
    assert actual == pytest.approx(
        dense_price_levels(read_listings(spark, data_dir)), rel=1e-8
    )


def test_price_levels_are_normalized_per_connected_component(strained_spark):
    offers = [
        ("alone", "own", 5),
        ("alone", "own", 9),
        ("x", "pair", 100),
        ("y", "pair", 400),
    ]
    offers += [
        (f"{n + offset}", f"link {n}", 10 * (1 + offset))
        for n in range(8)
        for offset in (0, 1)
    ]
    rows = [dict(zip(("location", "model", "price_sek"), offer)) for offer in offers]
    levels = estimate_price_levels(
        make_dataframe(strained_spark, "vehicle_listings", rows + [{"price_sek": 0}])
    )
    expected = {"alone": 1, "x": 0.5, "y": 2} | {
        f"{n}": 2.0 ** (n - 4) for n in range(9)
    }
    assert collect_as_dict(levels, "location", "price_level") == pytest.approx(
        expected, rel=1e-8
    )


def test_price_estimates_beat_median_baseline_on_holdout(spark, sample_dir):
    listings_pdf = to_pandas(read_listings(spark, sample_dir))
    train_pdf = listings_pdf[listings_pdf.listing_ts < DEFAULT_CUTOFF]
    estimates_pdf = to_pandas(price_estimates(spark, sample_dir))
    assert sorted(estimates_pdf.listing_id) == sorted(
        listings_pdf.drop(train_pdf.index).listing_id
    )
    mae = np.mean(
        np.abs((estimates_pdf.estimated_price_sek - estimates_pdf.price_sek).to_numpy())
    )
    assert (
        mae
        <= 0.3 * (estimates_pdf.price_sek - train_pdf.price_sek.median()).abs().mean()
    )


def test_reloaded_model_handles_unseen_categories_and_ignores_listed_price(
    spark, awkward_dir, tmp_path
):
    PriceModel.fit(read_listings(spark, awkward_dir)).save(str(tmp_path))
    unseen_row = {"location": "?", "make": "?", "model": "?", "vehicle_year": -(2**31)}
    listings = make_dataframe(
        spark, "vehicle_listings", [{"price_sek": 1}, {"price_sek": 10**9}, unseen_row]
    )
    estimates = PriceModel.load(spark, tmp_path).estimate(listings)
    actual = collect_as_dict(estimates, "price_sek", "estimated_price_sek")
    assert actual[1] == actual[10**9] == pytest.approx(95_000, rel=0.1)
    assert 0 < actual[200_000] < np.inf


def test_predictions_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, vehicle_listings=[{"listing_ts": DEFAULT_CUTOFF}]
    )
    assert values(price_estimates(spark, data_dir)) == [("A", 200_000, 170_000)]
    assert values(price_cut_scores(spark, data_dir)) == [("A", False, 0)]


@pytest.mark.parametrize("dataset", ["sample_dir", "larger_dir"])
def test_price_cut_scores_meet_auc_threshold(spark, request, dataset):
    scores_pdf = to_pandas(price_cut_scores(spark, request.getfixturevalue(dataset)))
    n_positive = scores_pdf.was_cut.sum()
    n_negative = (~scores_pdf.was_cut).sum()
    u_statistic = (
        scores_pdf.cut_score.rank()[scores_pdf.was_cut].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.62
    assert scores_pdf.cut_score.between(0, 1).all()


def test_price_cut_labels_match_sql_and_holdout_labels_do_not_leak(spark, awkward_dir):
    labels_sql = """
    SELECT listing_id, EXISTS (
        FROM (FROM listing_updates WHERE COLUMNS(*) IS NOT NULL) u
        WHERE u.listing_id = v.listing_id AND u.price_sek < v.price_sek) AS was_cut
    FROM vehicle_listings v WHERE listing_ts >= '2026-03-23'
    """
    scores = price_cut_scores(spark, awkward_dir)
    assert_same_table(
        scores.drop("cut_score").toArrow(), run_sql(labels_sql, awkward_dir)
    )
    updates = read_table(spark, awkward_dir, "listing_updates")
    train_updates = updates.join(scores, "listing_id", "left_anti")
    leak_free_scores = predict_price_cuts(
        read_listings(spark, awkward_dir), train_updates, DEFAULT_CUTOFF
    )
    assert_same_table(
        leak_free_scores.drop("was_cut").toArrow(), scores.drop("was_cut").toArrow()
    )


def test_forecast_beats_location_mean_baseline(spark, sample_dir):
    sql = """
    SELECT count(*) / (SELECT count(*) FROM weather_locations) AS hours_each,
        bool_and(forecast_cnt >= 0 AND actual_cnt = coalesce(counted, 0)) AS well_formed,
        sum(pow(forecast_cnt - actual_cnt, 2)) / sum(pow(coalesce(mean, 0) - actual_cnt, 2))
            AS ratio
    FROM result
    LEFT JOIN (
        SELECT location, date_trunc('hour', listing_ts) AS ts_hour, count(*) AS counted
        FROM vehicle_listings GROUP BY ALL) USING (location, ts_hour)
    LEFT JOIN (
        SELECT location, count(*) / 504 AS mean FROM vehicle_listings
        WHERE listing_ts >= '2026-03-02' AND listing_ts < '2026-03-23'
        GROUP BY ALL) USING (location)
    """
    result = listing_volume_forecast(spark, sample_dir).toArrow()
    (metrics,) = run_sql(sql, sample_dir, result=result).to_pylist()
    assert (
        metrics["hours_each"] == 168
        and metrics["well_formed"]
        and metrics["ratio"] <= 0.8
    )


def test_forecast_uses_full_listing_history(spark):
    offers = [("Old", -5000 - hour) for hour in range(30)] + [
        ("New", hour) for hour in range(60)
    ]
    rows = [{"location": location, "listing_ts": at(hour)} for location, hour in offers]
    locations = make_dataframe(
        spark, "weather_locations", [{"location": "Old"}, {"location": "New"}]
    )
    tables = (
        make_dataframe(spark, "vehicle_listings", rows),
        make_dataframe(spark, "weather_hourly", []),
        locations,
    )
    weekly_totals = dict(
        forecast_volume(*tables, DEFAULT_CUTOFF)
        .groupBy("location")
        .sum("forecast_cnt")
        .collect()
    )
    assert (
        weekly_totals["New"] == pytest.approx(2 * weekly_totals["Old"])
        and weekly_totals["Old"] > 0
    )


def test_forecast_ignores_holdout_listings_and_is_zero_without_history(
    spark, awkward_dir
):
    listings, weather, locations = (
        read_table(spark, awkward_dir, name)
        for name in ("vehicle_listings", "weather_hourly", "weather_locations")
    )
    with_holdout_df, without_holdout_df = (
        forecast_volume(df, weather, locations, DEFAULT_CUTOFF).drop("actual_cnt")
        for df in (listings, listings.where(F.col("listing_ts") < DEFAULT_CUTOFF))
    )
    assert_same_table(with_holdout_df.toArrow(), without_holdout_df.toArrow())
    assert (
        values(with_holdout_df.where("location = 'Ödeby'"), "forecast_cnt")
        == [(0,)] * 168
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    listings = read_listings(spark, data_dir)
    segments_pdf = to_pandas(
        market_segments(spark, data_dir).join(listings, "listing_id", "full")
    )
    points = segments_pdf[list(FEATURES)].apply(
        lambda x: (x - x.mean()) / x.std(ddof=0)
    )
    centroids = points.groupby(segments_pdf.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.3 * (points**2).to_numpy().sum()
    )


def test_segmentation_handles_few_points_and_assigns_new_listings_after_reload(
    spark, tmp_path
):
    def make_listings(*prices):
        return make_dataframe(
            spark, "vehicle_listings", [{"price_sek": price} for price in prices]
        )

    assert values(
        Segmentation.fit(make_listings(5, 5)).assign(make_listings(5)), "segment"
    ) == [(0,)]
    Segmentation.fit(make_listings(10, 10, 90)).save(spark, tmp_path)
    assigned_df = Segmentation.load(spark, tmp_path).assign(make_listings(0, 20, 80))
    assert values(assigned_df, "segment") == [(0,), (0,), (1,)]
