"""Test generic operators against brute-force results, with groups that span many partitions."""

import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators.components import connected_components
from forecourt.operators.joins import join_per_group
from forecourt.operators.nearest import find_nearest_neighbours
from forecourt.operators.ordering import with_row_number, with_running_total
from forecourt.operators.quantiles import exact_quantiles, value_counts
from forecourt.operators.ranking import top_per_key
from forecourt.operators.spelling import find_closest_names
from forecourt.reports.comparables import with_comparables
from forecourt.reports.comparables_sql import COMPARABLES_SQL
from forecourt.reports.relistings import assign_relisting_groups
from tests.support import (
    assert_same_table,
    at,
    make_dataframe,
    collect_as_dict,
    run_sql,
    values,
    write_dataset,
)


def make_dataframe_from_columns(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(data) for name, data in columns.items()})
    )


@pytest.fixture
def skewed(strained_spark):
    """Return skewed groups with a unique `place` per row and a long run of mostly null values."""
    rng = Random(0)
    return make_dataframe_from_columns(
        strained_spark,
        team=rng.choices(["hot", "warm", "cold", None], [70, 20, 1, 9], k=600),
        place=range(600),
        value=[
            None if 100 < n < 500 and n % 97 else rng.randint(-5, 30)
            for n in range(600)
        ],
    )


# Thresholds that split every group, only the hot key's group, and no groups, respectively.
parametrize_window_size = pytest.mark.parametrize("rows_per_window", [0, 200, 599])


def test_row_numbers_are_consecutive_and_ordered(skewed):
    numbered_df = with_row_number(skewed, [F.desc("place")])
    assert values(numbered_df, "row_no", "place") == [
        (n + 1, 599 - n) for n in range(600)
    ]


@parametrize_window_size
def test_running_totals_match_window_function(skewed, rows_per_window):
    team_window = Window.partitionBy("team")
    expected = skewed.select(
        "*",
        (F.sum("place").over(team_window.orderBy("place")) - F.col("place")).alias(
            "weight_before"
        ),
        F.sum("place").over(team_window).alias("group_weight"),
    )
    actual = with_running_total(skewed, ["team"], ["place"], "place", rows_per_window)
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_comparables_handle_unpriced_slices_and_mileage_ties(spark, tmp_path):
    rng = Random(4)
    max_mileage = Decimal("999999999999999999.999999")
    mileages = [
        *[500] * 150,
        *rng.choices(range(0, 1000, 10), k=340),
        -max_mileage,
        max_mileage,
        499.5,
        500.5,
    ]
    rows = [
        {
            "listing_id": str(listing_id),
            "mileage_km": km,
            "price_sek": (
                0
                if 100 < km < 450 and listing_id % 37 or listing_id % 3 == 0
                else listing_id
            ),
            "model": rng.choices(["common", "rare", "unpriced"], [90, 2, 8])[0],
        }
        for listing_id, km in zip(rng.sample(range(5000), len(mileages)), mileages)
    ]
    rows = [
        {**row, "price_sek": -1} if row["model"] == "unpriced" else row for row in rows
    ]
    actual = with_comparables(
        make_dataframe(spark, "vehicle_listings", rows), listings_per_slice=17
    )
    expected = run_sql(COMPARABLES_SQL, write_dataset(tmp_path, vehicle_listings=rows))
    assert_same_table(actual.toArrow(), expected)


@parametrize_window_size
def test_quantiles_are_exact(skewed, rows_per_window):
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.9999, "most": 1}

    def compute_quantile(team, probability):
        sorted_values = sorted(v for t, v in pairs if t == team and v is not None)
        position = Fraction(str(probability)) * (len(sorted_values) - 1)
        lower = sorted_values[math.floor(position)]
        upper = sorted_values[math.ceil(position)]
        return lower + position % 1 * (upper - lower)

    pairs = values(skewed, "team", "value")
    counts = value_counts(skewed, ["team"], "value")
    actual = values(
        exact_quantiles(
            counts, ["team"], "value", probabilities, rows_per_window=rows_per_window
        )
    )
    assert len(actual) == 4
    for team, *quantiles in actual:
        assert quantiles == [
            compute_quantile(team, probability)
            for probability in probabilities.values()
        ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(skewed, how):
    totals = (
        skewed.filter("team != 'warm'")
        .groupBy("team")
        .agg(F.sum("place").alias("total"))
    )
    salted_df = join_per_group(
        skewed, totals, ["team"], "place", how, broadcast_bytes=0
    )
    assert_same_table(salted_df.toArrow(), skewed.join(totals, "team", how).toArrow())
    rows_per_partition = Counter(values(salted_df.select(F.spark_partition_id())))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


@pytest.mark.parametrize("count", [2, 1500])
def test_top_per_key_handles_small_and_large_counts(spark, count):
    df = spark.range(0, 4000, 1, 2).selectExpr("id < 3997 AS key", "id")
    top_rows = values(top_per_key(df, ["key"], ["id"], count), "id", "rank")
    ranks = {n: n + 1 if n < 3997 else n - 3996 for n in range(4000)}
    assert sorted(top_rows) == [(n, rank) for n, rank in ranks.items() if rank <= count]


@pytest.mark.parametrize("shuffle_names", [False, True])
def test_connected_components_of_chains_star_and_self_loop(
    strained_spark, shuffle_names
):
    rng = Random(1)
    names = [f"n{n:04}" for n in range(1501)]
    if shuffle_names:
        rng.shuffle(names)
    long_chain = names[:1000]
    short_chain = names[1000:1100]
    star = names[1100:1500]
    singleton = names[1500:]
    edges = [
        *pairwise(long_chain),
        *pairwise(short_chain),
        *product(star[-1:], star),
        (*singleton, *singleton),
    ]
    src, dst = zip(*rng.sample(edges, len(edges)))
    actual = connected_components(
        make_dataframe_from_columns(strained_spark, one=src, other=dst)
    )
    expected = {
        node: min(component)
        for component in (long_chain, short_chain, star, singleton)
        for node in component
    }
    assert collect_as_dict(actual, "node", "component") == expected


def test_relisting_thresholds_are_inclusive(strained_spark):
    def make_chain(model, km_step, hour_step):
        return [
            {
                "listing_id": f"{model}{n:02}",
                "model": model,
                "mileage_km": 408_000 + n * km_step,
                "listing_ts": at(n * hour_step),
            }
            for n in range(30)
        ]

    rows = (
        make_chain("up", 100, 72)
        + make_chain("down", 100, -72)
        + make_chain("far", 100.5, 0)
    )
    rows += make_chain("slow", 0, 72.001)
    groups = assign_relisting_groups(
        make_dataframe(strained_spark, "vehicle_listings", rows)
    )
    sizes = Counter(values(groups, "group_id", "group_size"))
    assert sizes.pop(("up00", 30)) == sizes.pop(("down00", 30)) == 30
    assert len(sizes) == 60 and {size for _, size in sizes} == {1}


def test_nearest_neighbours_in_dense_sparse_and_polar_regions(strained_spark):
    rng = Random(2)
    coordinates = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coordinates += [
        (59 + rng.gauss(0, 1e-4), 18 + rng.gauss(0, 1e-4)) for _ in range(150)
    ]
    coordinates += [
        (90, 0),
        (90, 120),
        (89.99, 5),
        (0, 180),
        (0, -180),
        (0, 179.9),
        *[(10, 10)] * 40,
    ]
    coordinates += [(-40, 20), (-40, 20.25), (-40, 19.75)]
    locations = dict(
        zip(map(str, rng.sample(range(1000), len(coordinates))), coordinates)
    )

    def to_cartesian(name):
        lat, lon = map(math.radians, locations[name])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    expected = {
        name: min(
            (round(math.dist(to_cartesian(name), to_cartesian(n)), 12), n)
            for n in locations
            if n != name
        )[1]
        for name in locations
    }
    rows = [
        {"location": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in locations.items()
    ]
    actual = find_nearest_neighbours(
        make_dataframe(strained_spark, "weather_locations", rows)
    )
    assert collect_as_dict(actual, "location", "neighbour") == expected


def test_nearest_neighbours_handle_antipodes_and_single_location(spark):
    rows = [{"location": "N", "latitude": 90}, {"location": "S", "latitude": -90}]
    assert sorted(
        values(
            find_nearest_neighbours(make_dataframe(spark, "weather_locations", rows))
        )
    ) == [
        ("N", "S"),
        ("S", "N"),
    ]
    assert values(
        find_nearest_neighbours(make_dataframe(spark, "weather_locations", rows[:1]))
    ) == [("N", None)]


def test_closest_names_match_brute_force_edit_distance(spark):
    @cache
    def edit_distance(a, b):
        if not (a and b):
            return len(a) + len(b)
        substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
        return min(
            substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
        )

    names = [
        "".join(chars)
        for length in range(5)
        for chars in product("åÅb𝔸 ", repeat=length)
    ]
    known_names = Random(3).sample(names, 12)
    normalized = {name: name.strip().lower() for name in names}
    best_matches = {
        name: min(
            (edit_distance(normalized[name], normalized[k]), k) for k in known_names
        )
        for name in names
    }
    actual = find_closest_names(
        make_dataframe_from_columns(spark, name=names),
        make_dataframe_from_columns(spark, name=known_names),
        "name",
    )
    assert sorted(values(actual, "name", "distance", "suggestion")) == sorted(
        (name, *match) for name, match in best_matches.items() if match[0] <= 1
    )
