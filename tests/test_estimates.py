"""Tests that sketches and samples stay within their documented error bounds."""

from decimal import Decimal

import pytest

from forecourt.reports import estimates
from forecourt.sources.datasets import read_table
from tests.support import make_dataframe, run_sql, values


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def find_violations(sql, data_dir, result_df):
    return run_sql(sql, data_dir, result=result_df.toArrow()).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
    FROM result FULL JOIN (
        SELECT location, period, count(DISTINCT listing_id) AS exact
        FROM (SELECT *, unnest([run_ts::DATE::VARCHAR, 'all']) AS period FROM listing_updates)
        WHERE location IS NOT NULL AND listing_id IS NOT NULL GROUP BY ALL
    ) USING (location, period)
    WHERE (approx_listings > 0 AND abs(approx_listings - exact) <= 0.05 * exact) IS NOT TRUE
    """
    assert (
        find_violations(
            sql, data_dir, estimates.approx_distinct_listings(spark, data_dir)
        )
        == []
    )


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    quantile_predicate = " AND ".join(
        f"""bool_or(price_sek = {name})
        AND sum((price_sek < {name})::INT) <= {p + 0.01} * count(*) + 1
        AND sum((price_sek <= {name})::INT) >= {p - 0.01} * count(*) - 1"""
        for name, p in estimates.PRICE_BANDS.items()
    )
    sql = f"""
    SELECT location, utc_day
    FROM (SELECT *, listing_ts::DATE AS utc_day FROM vehicle_listings)
    FULL JOIN result USING (location, utc_day) GROUP BY location, utc_day
    HAVING (count(*) = max(listings_cnt) AND bool_and(p50 BETWEEN p10 AND p90) AND {quantile_predicate})
        IS NOT TRUE
    """
    assert (
        find_violations(
            sql, data_dir, estimates.approx_price_quantiles(spark, data_dir)
        )
        == []
    )


@pytest.mark.parametrize(
    "price", ["999999999.999999", "-123456789012.345678", "9" * 18 + ".999999"]
)
def test_price_quantiles_preserve_decimal_precision(spark, price):
    quantiles_df = estimates.estimate_price_bands(
        make_dataframe(spark, "vehicle_listings", [{"price_sek": price}])
    )
    assert values(quantiles_df, *estimates.PRICE_BANDS) == [(Decimal(price),) * 3]


def test_finds_frequent_offers_and_excludes_rare_ones(spark, data_dir):
    sql = """
    FROM result FULL JOIN (
        SELECT location, make, model, count(*) AS exact, sum(count(*)) OVER () / 1000 AS unit
        FROM vehicle_listings GROUP BY location, make, model
    ) USING (location, make, model)
    WHERE if(approx_cnt IS NULL, exact < 2 * unit,
        exact >= unit AND abs(approx_cnt - exact) <= unit) IS NOT TRUE
    """
    assert (
        find_violations(
            sql, data_dir, estimates.approx_frequent_offers(spark, data_dir)
        )
        == []
    )


def test_finds_frequent_offers_when_cardinality_exceeds_sketch_capacity(spark):
    model_expr = "CASE WHEN id % 500 = 0 THEN 'common' WHEN id % 1010 = 1 THEN 'rare' ELSE hex(id) END"
    listings_df = spark.range(300_000).selectExpr(
        "'a' location", "'b' make", f"{model_expr} model"
    )
    ((model, count),) = values(
        estimates.find_frequent_offers(listings_df), "model", "approx_cnt"
    )
    assert model == "common" and abs(count - 600) < 150


def test_known_ids_have_no_false_negatives_and_few_false_positives(spark, data_dir):
    sql = """
    SELECT count(*) FILTER (maybe_stored IS NULL OR incoming IS NULL) AS unpaired,
        count(*) FILTER (stored AND NOT maybe_stored) AS missed,
        count(*) FILTER (stored IS NULL AND maybe_stored) AS false_alarms
    FROM result
    FULL JOIN (
        SELECT DISTINCT listing_id, true AS incoming FROM listing_updates WHERE listing_id NOT NULL
    ) USING (listing_id)
    LEFT JOIN (SELECT listing_id, true AS stored FROM vehicle_listings) USING (listing_id)
    HAVING unpaired + missed > 0 OR false_alarms > 0.02 * count(*) FILTER (stored IS NULL) + 5
    """
    assert (
        find_violations(sql, data_dir, estimates.approx_known_ids(spark, data_dir))
        == []
    )


@pytest.mark.parametrize("order", ["listing_ts", "price_sek", "listing_id"])
def test_sample_is_unbiased(spark, sample_dir, order):
    sql = f"""
    SELECT avg(place) AS mean_place FROM result JOIN (
        SELECT listing_id, (row_number() OVER (PARTITION BY location ORDER BY {order}, listing_id)
            - 0.5) / count(*) OVER (PARTITION BY location) AS place
        FROM vehicle_listings
    ) USING (listing_id)
    HAVING abs(mean_place - 0.5) > 1.5 / sqrt(count(*))
    """
    assert (
        find_violations(
            sql, sample_dir, estimates.listing_sample_by_location(spark, sample_dir)
        )
        == []
    )


def test_sample_size_is_capped_and_weights_sum_to_row_count(spark, data_dir):
    sql = """
    SELECT location FROM vehicle_listings NATURAL FULL JOIN result GROUP BY location
    HAVING count(weight) != least(count(source_file), 20) OR abs(sum(weight) - count(*)) > 1e-6
    """
    assert (
        find_violations(
            sql, data_dir, estimates.listing_sample_by_location(spark, data_dir, 20)
        )
        == []
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    def collect_sample(listings_df, seed):
        return sorted(values(estimates.sample_per_location(listings_df, 5, seed)))

    listings_df = read_table(spark, awkward_dir, "vehicle_listings")
    assert (
        collect_sample(listings_df, 1)
        == collect_sample(listings_df.repartition(7), 1)
        != collect_sample(listings_df, 2)
    )
