"""Approximate reports from mergeable sketches and samples, for when exact ones are too costly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.timestamps import utc_date
from forecourt.operators.bloom import build_bloom_filter, with_membership
from forecourt.operators.ranking import top_per_key
from forecourt.reports.market import OFFER_GROUP
from forecourt.schemas import AMOUNT, LISTING_COLUMNS
from forecourt.session import materialize
from forecourt.sources.datasets import read_table

# 2^14 registers give a standard error below 1% and use at most 8 kB per sketch.
_DISTINCT_SKETCH_BITS = 14
# The rank error is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1000
PRICE_BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# At or above this threshold, a price with six decimal places exceeds double precision.
_LONG_PRICE_SEK = 10**9
FREQUENT_SHARE = 0.002
_MERGE_BUCKETS = 512
SAMPLE_SIZE = 100


def build_daily_id_sketches(updates: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the submitted listing IDs per location and `run_date`."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch_expr = (
        f"hll_sketch_agg(xxhash64(listing_id), {_DISTINCT_SKETCH_BITS}) AS sketch"
    )
    valid_updates = updates.filter("listing_id IS NOT NULL AND location IS NOT NULL")
    return valid_updates.groupBy("location", utc_date("run_ts").alias("run_date")).agg(
        F.expr(sketch_expr)
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ID counts per location and `period`: each day, and `all` days combined."""
    period_sketches = sketches.selectExpr(
        "*", "explode(array(CAST(run_date AS STRING), 'all')) AS period"
    )
    return period_sketches.groupBy("location", "period").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_listings")
    )


def estimate_price_bands(listings: DataFrame) -> DataFrame:
    """Estimate `PRICE_BANDS` per location and UTC day. Each is a price observed in that group."""
    group_keys = ["location", "utc_day"]
    prices = listings.select(
        "location",
        utc_date("listing_ts").alias("utc_day"),
        "price_sek",
        F.expr("CAST(price_sek AS DOUBLE) AS rough"),
    )
    probabilities = ", ".join(map(str, PRICE_BANDS.values()))
    quantiles = prices.groupBy(*group_keys).agg(
        F.expr("count(*) AS listings_cnt"),
        F.expr(
            f"percentile_approx(rough, array({probabilities}), {_QUANTILE_ACCURACY}) AS estimates"
        ),
    )
    # The sketch uses doubles, so join back the exact value of the rare prices that lose precision.
    large_prices = (
        prices.filter(
            f"price_sek >= {_LONG_PRICE_SEK} OR price_sek <= -{_LONG_PRICE_SEK}"
        )
        .groupBy(*group_keys, "rough")
        .agg(F.min("price_sek"))
    )
    return (
        quantiles.selectExpr(
            *group_keys, "listings_cnt", "posexplode(estimates) AS (band, rough)"
        )
        .join(
            large_prices.toDF(*group_keys, "rough", "exact"),
            [*group_keys, "rough"],
            "left",
        )
        .groupBy(*group_keys, "listings_cnt")
        .pivot("band", list(range(len(PRICE_BANDS))))
        .agg(F.min(F.coalesce("exact", F.col("rough").try_cast(AMOUNT))))
        .toDF(*group_keys, "listings_cnt", *PRICE_BANDS)
    )


def find_frequent_offers(
    listings: DataFrame, min_support: float = FREQUENT_SHARE
) -> DataFrame:
    """Find every (location, make, model) with at least `min_support` of all listings, in one pass.

    Groups below half that support are never returned, and the error in `approx_cnt` is less than
    `min_support / 4` of all listings. Each task builds a fixed-size frequent-items sketch, so no
    listings are shuffled. A two-stage merge bounds the number of sketches in the final task.
    """
    offer_key = f"to_json(array({', '.join(OFFER_GROUP)}))"
    top_k = round(2 / min_support)
    max_items_tracked = round(16 / min_support)
    sketch_expr = f"approx_top_k_accumulate({offer_key}, {max_items_tracked}) AS sketch"
    sketch_aggs = F.expr("count(*) AS n"), F.expr(sketch_expr)
    buckets = listings.withColumn(
        "lane", F.spark_partition_id() % _MERGE_BUCKETS
    ).groupBy("lane")
    # Add an empty sketch: the merge needs at least one, and an empty table has no buckets.
    sketches = (
        buckets.agg(*sketch_aggs)
        .drop("lane")
        .union(listings.limit(0).agg(*sketch_aggs))
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    summary = sketches.agg(
        F.expr("sum(n) AS total"), F.expr(f"{top_k_expr} AS frequent")
    )
    return (
        summary.selectExpr("total", "inline(frequent)")
        .filter(f"count >= {0.75 * min_support} * total")
        .selectExpr("from_json(item, 'ARRAY<STRING>') AS offer", "count")
        .selectExpr(
            *(f"offer[{index}] AS {name}" for index, name in enumerate(OFFER_GROUP)),
            "count AS approx_cnt",
        )
    )


def sample_per_location(
    listings: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `size` listings per location and add their sampling `weight`.

    Rows are ranked by a hash of the seed and ID, so the sample is independent of partitioning.
    """
    hashed_listings = listings.selectExpr(
        *LISTING_COLUMNS, f"xxhash64({seed:d}L, listing_id) AS lot"
    )
    weights = listings.groupBy("location").agg(
        F.expr(f"count(*) / least(count(*), {size:d}) AS weight")
    )
    sampled = top_per_key(hashed_listings, ["location"], ["lot", "listing_id"], size)
    return sampled.join(weights, "location").select(*LISTING_COLUMNS, "weight")


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate daily and overall distinct ID counts per location from materialized sketches."""
    sketches = materialize(
        build_daily_id_sketches(read_table(spark, data_dir, "listing_updates")),
        location,
    )
    return estimate_distinct_ids(sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles per location, which are more robust to outliers than means."""
    return estimate_price_bands(read_table(spark, data_dir, "vehicle_listings"))


def approx_frequent_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (location, make, model) combinations in one pass."""
    return find_frequent_offers(read_table(spark, data_dir, "vehicle_listings"))


def approx_known_ids(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Classify incoming IDs as definitely new or possibly already stored.

    Uses a materialized Bloom filter of about three bytes per stored ID, so definite inserts can
    be identified without scanning the listings.
    """
    bloom_filter = build_bloom_filter(
        read_table(spark, data_dir, "vehicle_listings"), "listing_id"
    )
    materialized_filter = materialize(
        bloom_filter.sortWithinPartitions("word"), location
    )
    incoming_ids = read_table(spark, data_dir, "listing_updates").select("listing_id")
    return with_membership(
        incoming_ids.dropna().distinct(),
        "listing_id",
        materialized_filter,
        "maybe_stored",
    )


def listing_sample_by_location(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample stratified by location, so that small locations are represented."""
    return sample_per_location(
        read_table(spark, data_dir, "vehicle_listings"), size, seed
    )
