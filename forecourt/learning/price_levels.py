"""Estimate each location's price level, controlling for vehicle type.

Log prices are fitted by least squares with fixed effects for location and vehicle type. Given the
location effects, the optimal type effects are simple means, which leaves one linear equation per
location. This system is solved by the conjugate gradient method. Each iteration runs two joins and
two aggregations on the table of (location, type) counts. The table is bucketed once by location and
once by type, so only vectors and partial sums are shuffled and only a few scalars reach the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.components import connected_components
from forecourt.operators.joins import join_per_group
from forecourt.operators.sizing import estimate_size_bytes
from forecourt.schemas import VEHICLE_TYPE
from forecourt.session import (
    run_concurrently,
    new_scratch_path,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from forecourt.sources import bucketed
from forecourt.sources.datasets import read_table

_CELLS_PER_SALT = 100_000
# Convergence threshold for the largest absolute preconditioned residual of any location.
_TOLERANCE = 1e-10


def _aggregate_cells(listings: DataFrame) -> DataFrame:
    """Aggregate listings into one cell per location and vehicle type.

    Each cell has a count `n`, its `share` of the type's listings, and `excess`, the summed log
    price deviation from the type's mean. To limit skew, types listed in very many locations are
    spread over `n_salts` salts.
    """
    cells = materialize(
        listings.filter("price_sek > 0")
        .groupBy("location", *VEHICLE_TYPE)
        .agg(F.expr("count(*) AS n"), F.expr("sum(ln(price_sek)) AS log_sum"))
    )
    type_stats = cells.groupBy(*VEHICLE_TYPE).agg(
        F.expr("sum(n) AS type_n"),
        F.expr("sum(log_sum) / sum(n) AS type_mean"),
        F.expr("min(location) AS hub"),
        F.expr(f"count(*) div {_CELLS_PER_SALT} + 1 AS n_salts"),
    )
    indexed_types = type_stats.withColumn("type_no", F.monotonically_increasing_id())
    return materialize(
        join_per_group(cells, indexed_types, VEHICLE_TYPE, "location").selectExpr(
            "location",
            "hub",
            "type_no",
            "n_salts",
            "pmod(xxhash64(location), n_salts) AS salt",
            "n",
            "n / type_n AS share",
            "log_sum - n * type_mean AS excess",
        )
    )


def _materialize_bucketed(cells: DataFrame, *keys: str) -> DataFrame:
    spark = cells.sparkSession
    path = new_scratch_path(spark, "cells")
    buckets = bucketed.write(cells, path, keys, estimate_size_bytes(cells))
    return bucketed.read(spark, path, cells.schema, keys, buckets)


def with_response(
    state: DataFrame, by_location: DataFrame, by_type: DataFrame
) -> DataFrame:
    """Add `response`, the product of the system matrix and the search `direction`."""
    type_shifts = (
        by_location.join(state, "location")
        .groupBy("type_no", "n_salts")
        .agg(F.expr("sum(share * direction) AS type_shift"))
        .selectExpr(
            "type_no", "explode(sequence(0, n_salts - 1)) AS salt", "type_shift"
        )
    )
    absorbed = (
        by_type.join(type_shifts, ["type_no", "salt"])
        .groupBy("location")
        .agg(F.expr("sum(n * type_shift) AS absorbed"))
    )
    return absorbed.join(state, "location").selectExpr(
        *state.columns, "listings_cnt * direction - absorbed AS response"
    )


def _fit_location_effects(cells: DataFrame) -> DataFrame:
    """Fit a least-squares `effect` per location, unique up to a shift per connected component."""
    layouts = _materialize_bucketed(cells, "location"), _materialize_bucketed(
        cells, "type_no", "salt"
    )
    # `gain` is the Jacobi preconditioner, 1 / diagonal. The diagonal is 0 where no type is shared.
    state, n_locations = materialize_with_count(
        layouts[0]
        .groupBy("location")
        .agg(
            F.expr("sum(n) AS listings_cnt"),
            F.expr("coalesce(try_divide(1, sum(n * (1 - share))), 0) AS gain"),
            F.expr("sum(excess) AS residual"),
            *(F.lit(0.0).alias(name) for name in ("effect", "direction", "response")),
        )
    )
    alpha = beta = 0.0
    # Exact arithmetic needs at most one iteration per location. The rest allow for rounding error.
    for _ in range(10 * n_locations + 10):
        residual = f"(residual - {alpha!r}D * response)"
        next_state = state.selectExpr(
            "location",
            "listings_cnt",
            "gain",
            f"effect + {alpha!r}D * direction AS effect",
            f"{residual} AS residual",
            f"gain * {residual} + {beta!r}D * direction AS direction",
        )
        state, metrics = materialize_with_metrics(
            with_response(next_state, *layouts),
            worst="coalesce(max(abs(gain * residual)), 0)",
            error="sum(gain * residual * residual)",
            curvature="sum(direction * response)",
            overlap="sum(gain * residual * response)",
            reach="sum(gain * response * response)",
        )
        if metrics["worst"] < _TOLERANCE:
            return state
        # Derive the error after the next step from these metrics to save a pass per iteration.
        alpha = metrics["error"] / metrics["curvature"]
        next_error = (
            metrics["error"]
            - 2 * alpha * metrics["overlap"]
            + alpha**2 * metrics["reach"]
        )
        beta = max(next_error, 0.0) / metrics["error"]
    raise RuntimeError("Rounding keeps the price levels from settling.")


def _find_connected_markets(cells: DataFrame) -> DataFrame:
    """Label each location with a `market`, the minimum location in its connected component.

    Locations are connected when they share a vehicle type.
    """
    edges = cells.select("location", "hub").distinct()
    return connected_components(edges).toDF("location", "market")


def estimate_price_levels(listings: DataFrame) -> DataFrame:
    """Estimate each location's `price_level`, where 1.05 is 5% above its market's average."""
    cells = _aggregate_cells(listings)
    effects, markets = run_concurrently(
        listings.sparkSession,
        lambda: _fit_location_effects(cells),
        lambda: _find_connected_markets(cells),
    )
    effects_with_market = effects.join(markets, "location")
    market_means = effects_with_market.groupBy("market").agg(
        F.expr("sum(listings_cnt * effect) / sum(listings_cnt) AS centre")
    )
    return join_per_group(
        effects_with_market, market_means, ["market"], "location"
    ).selectExpr("location", "listings_cnt", "exp(effect - centre) AS price_level")


def location_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's price level, adjusted for its vehicle mix."""
    return estimate_price_levels(read_table(spark, data_dir, "vehicle_listings"))
