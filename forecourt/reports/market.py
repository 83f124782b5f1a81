"""Market-wide price statistics and price comparisons between similar vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import mean_from_total
from forecourt.functions.timestamps import utc_date
from forecourt.operators.joins import join_per_group
from forecourt.operators.quantiles import OCCURRENCES, exact_quantiles, value_counts
from forecourt.operators.ranking import top_per_key
from forecourt.schemas import VEHICLE_TYPE
from forecourt.sources.datasets import read_table

OFFER_GROUP = ["location", "make", "model"]
MIN_PEERS = 8


def price_rollup(listings: DataFrame) -> DataFrame:
    """Roll up counts and price statistics by location, make and model (depth 0 is the total)."""
    depth_expr = " - ".join(
        [str(len(OFFER_GROUP)), *(f"grouping({name})" for name in OFFER_GROUP)]
    )
    grouping_sets = [
        [*OFFER_GROUP[:depth], "price_sek"] for depth in range(len(OFFER_GROUP) + 1)
    ]
    price_counts = listings.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        F.expr(f"CAST({depth_expr} AS INT) AS depth"),
        F.expr(f"count(*) AS {OCCURRENCES}"),
    )
    statistics = exact_quantiles(
        price_counts,
        [*OFFER_GROUP, "depth"],
        "price_sek",
        {"median": 0.5},
        F.expr(f"sum({OCCURRENCES}) AS listings_cnt"),
        mean_from_total(f"sum(price_sek * {OCCURRENCES})", f"sum({OCCURRENCES})").alias(
            "avg_price_sek"
        ),
        F.expr("min(price_sek) AS min_price_sek"),
        F.expr("max(price_sek) AS max_price_sek"),
    )
    return statistics.selectExpr(
        "depth",
        *OFFER_GROUP,
        "listings_cnt",
        "avg_price_sek",
        "CAST(median AS DOUBLE) AS median_price_sek",
        "min_price_sek",
        "max_price_sek",
    )


def find_price_outliers(listings: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Return listings priced more than 1.5 * IQR below Q1 or above Q3 for their vehicle type."""
    quartiles = exact_quantiles(
        value_counts(listings, VEHICLE_TYPE, "price_sek"),
        VEHICLE_TYPE,
        "price_sek",
        {"q1": 0.25, "q3": 0.75},
        F.expr(f"sum({OCCURRENCES}) AS n_peers"),
    )
    outlier_bounds = quartiles.filter(f"n_peers >= {min_peers:d}").selectExpr(
        "*", "q1 - 1.5 * (q3 - q1) AS low_fence", "q3 + 1.5 * (q3 - q1) AS high_fence"
    )
    return (
        join_per_group(listings, outlier_bounds, VEHICLE_TYPE, "listing_id")
        .filter("price_sek NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            "listing_id",
            "price_sek",
            "n_peers",
            "CAST(q1 AS DOUBLE) AS q1",
            "CAST(q3 AS DOUBLE) AS q3",
            "if(price_sek < low_fence, 'low', 'high') AS side",
        )
    )


def find_cheapest_offers(listings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` cheapest listings per location, make and model.

    Only positive prices are included. Ties are broken by latest listing time.
    """
    order_by = ["price_sek", F.desc("listing_ts"), "listing_id"]
    cheapest = top_per_key(
        listings.filter("price_sek > 0"), OFFER_GROUP, order_by, top_n, "price_rank"
    )
    detail_columns = [
        "listing_id",
        "listing_ts",
        "vehicle_year",
        "price_sek",
        "mileage_km",
    ]
    return cheapest.select(*OFFER_GROUP, "price_rank", *detail_columns)


def mix_adjusted_index(listings: DataFrame) -> DataFrame:
    """Express asking prices as a percentage of vehicle type means, per location and UTC day."""
    priced_listings = listings.filter("price_sek > 0")
    baseline_prices = priced_listings.groupBy(*VEHICLE_TYPE).agg(
        mean_from_total("sum(price_sek)", "count(*)").alias("usual")
    )
    return (
        join_per_group(priced_listings, baseline_prices, VEHICLE_TYPE, "listing_id")
        .groupBy("location", utc_date("listing_ts").alias("utc_day"))
        .agg(
            F.expr("count(*) AS listings_cnt"),
            F.expr("100 * CAST(sum(price_sek) AS DOUBLE) / sum(usual) AS price_index"),
        )
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market counts and price statistics for drill-down by location, make and model."""
    return price_rollup(read_table(spark, data_dir, "vehicle_listings"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per vehicle type: likely data entry errors that distort hourly means."""
    return find_price_outliers(read_table(spark, data_dir, "vehicle_listings"))


def cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest listings per location, make and model."""
    return find_cheapest_offers(read_table(spark, data_dir, "vehicle_listings"))


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per location and day, adjusted for changes in the vehicle mix."""
    return mix_adjusted_index(read_table(spark, data_dir, "vehicle_listings"))
