"""Estimate a fair asking price from location, make, model, year and mileage.

The estimate is the sum of a linear age trend, effects for make, model and vehicle type, and a
mileage adjustment, scaled by a location factor. Effects are shrunk towards zero for small groups
and are zero for unseen categories. Training takes two aggregation passes. The effects are stored
as a table, so the model scales to any number of vehicles and locations.
"""

import json
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.vehicles import DEFAULT_BASE_PRICE_SEK, vehicle_age
from forecourt.learning.holdout import DEFAULT_CUTOFF, split_by_cutoff
from forecourt.operators.joins import join_per_group
from forecourt.schemas import DOUBLE, INT, TEXT, VEHICLE_TYPE, build_schema
from forecourt.session import new_scratch_path, materialize_with_metrics
from forecourt.sources.datasets import read_table
from forecourt.sources.storage import Folder

_VEHICLE_FACTORS = {"make": ["make"], "model": ["model"], "vehicle_type": VEHICLE_TYPE}
_FACTORS = {**_VEHICLE_FACTORS, "location": ["location"]}
_EFFECTS_SCHEMA = build_schema(
    factor=TEXT, location=TEXT, make=TEXT, model=TEXT, vehicle_year=INT, effect=DOUBLE
)

# Shrinkage pseudo-counts: each effect is averaged with this many extra zero-effect listings.
_VEHICLE_PRIOR = 3
_LOCATION_PRIOR = 10
# Clip deviations from the expected mileage, which also limits the impact of placeholder values.
_MAX_MILEAGE_DEVIATION_KM = 100_000
# Lower bound on estimates, as a fraction of the mean price.
_PRICE_FLOOR_RATIO = 0.1


@dataclass(frozen=True)
class Trend:
    """Global model parameters shared by all vehicles."""

    new_price: float = DEFAULT_BASE_PRICE_SEK
    price_per_year: float = 0
    new_km: float = 0
    km_per_year: float = 0
    price_per_km: float = 0
    floor: float = 0

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Add the age-based `trend_price` and `extra_km`, the clipped mileage residual."""
        km_deviation = (
            F.col("mileage_km").cast(DOUBLE)
            - self.new_km
            - self.km_per_year * vehicle_age()
        )
        max_deviation = F.lit(_MAX_MILEAGE_DEVIATION_KM)
        return df.withColumns(
            {
                "trend_price": float(self.new_price)
                + self.price_per_year * vehicle_age(),
                "extra_km": F.greatest(
                    -max_deviation, F.least(max_deviation, km_deviation)
                ),
            }
        )


def _fit_vehicle_trend(listings: DataFrame) -> tuple[DataFrame, Trend]:
    """Return the median price and mileage per vehicle type, and the age trend fitted to them."""
    medians = [
        F.expr(f"percentile_approx(CAST({name} AS DOUBLE), 0.5, 500) AS {name}")
        for name in ("price_sek", "mileage_km")
    ]
    type_stats = listings.groupBy(*VEHICLE_TYPE).agg(F.expr("count(*) AS n"), *medians)
    terms = {
        "age": "age",
        "age_age": "age * age",
        "price": "price_sek",
        "age_price": "age * price_sek",
        "km": "mileage_km",
        "age_km": "age * mileage_km",
    }
    type_stats, means = materialize_with_metrics(
        type_stats.withColumn("age", vehicle_age().cast(DOUBLE)),
        **{name: f"sum(n * {term}) / sum(n)" for name, term in terms.items()},
    )
    if means["age"] is None:
        return type_stats, Trend()

    def fit_line(target: str) -> tuple[float, float]:
        variance = means["age_age"] - means["age"] ** 2
        slope = (means[f"age_{target}"] - means["age"] * means[target]) / max(
            variance, 1e-3
        )
        return means[target] - slope * means["age"], slope

    return type_stats, Trend(
        *fit_line("price"), *fit_line("km"), floor=_PRICE_FLOOR_RATIO * means["price"]
    )


def _fit_vehicle_effects(type_stats: DataFrame, trend: Trend) -> list[DataFrame]:
    """Fit the factors from coarsest to finest, each on the residuals of the previous ones."""
    residuals = trend.applied_to(type_stats).selectExpr(
        *VEHICLE_TYPE, "n", "price_sek - trend_price AS rest"
    )
    effects = []
    for factor, keys in _VEHICLE_FACTORS.items():
        effect = residuals.groupBy(*keys).agg(
            F.expr(f"sum(n * rest) / (sum(n) + {_VEHICLE_PRIOR}) AS effect")
        )
        effects.append(effect.withColumn("factor", F.lit(factor)))
        residuals = residuals.join(effect, keys).selectExpr(
            *VEHICLE_TYPE, "n", "rest - effect AS rest"
        )
    return effects


@dataclass(frozen=True)
class PriceModel:
    """A fitted `Trend` and a lookup table with the `effect` of each known factor level."""

    trend: Trend
    effects: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> "PriceModel":
        """Fit the model on listings with a positive price.

        Outliers far from their vehicle type's median price have little influence.
        """
        listings = listings.filter("price_sek > 0")
        type_stats, trend = _fit_vehicle_trend(listings)
        median_prices = type_stats.selectExpr(*VEHICLE_TYPE, "price_sek AS typical")
        location_effects, metrics = materialize_with_metrics(
            trend.applied_to(
                join_per_group(listings, median_prices, VEHICLE_TYPE, "listing_id")
            )
            .selectExpr("*", "price_sek - typical AS surplus")
            .filter("abs(surplus) < typical / 2")
            .groupBy("location")
            .agg(
                F.expr(
                    f"sum(surplus) / avg(typical) / (count(*) + {_LOCATION_PRIOR}) AS effect"
                ),
                F.expr("sum(extra_km * surplus) AS km_surplus"),
                F.expr("sum(extra_km * extra_km) AS km_km"),
            ),
            price_per_km=f"coalesce(sum(km_surplus) / (sum(km_km) + {_MAX_MILEAGE_DEVIATION_KM**2}), 0)",
        )
        effect_tables = [
            *_fit_vehicle_effects(type_stats, trend),
            location_effects.selectExpr("'location' AS factor", "location", "effect"),
        ]
        effects = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), effect_tables
        )
        return cls(replace(trend, **metrics), effects)

    def save(self, location: str) -> None:
        """Write the model to a new folder."""
        self.effects.write.parquet(f"{location}/effects")
        folder = Folder(self.effects.sparkSession, location)
        folder.create_text("trend.json", json.dumps(asdict(self.trend)))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "PriceModel":
        """Load a model written by `save`."""
        trend = Trend(**json.loads(Folder(spark, location).read_text("trend.json")))
        return cls(
            trend, spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{location}/effects")
        )

    def estimate(self, listings: DataFrame) -> DataFrame:
        """Add `estimated_price_sek`, computed without using the listings' own prices."""
        df = self.trend.applied_to(listings)
        for factor, join_keys in _FACTORS.items():
            factor_rows = self.effects.filter(F.col("factor") == factor)
            effects = factor_rows.selectExpr(*join_keys, f"effect AS {factor}_effect")
            df = join_per_group(df, effects, join_keys, listings.columns[0], "left")
        vehicle_effect = sum(
            F.expr(f"coalesce({factor}_effect, 0)") for factor in _VEHICLE_FACTORS
        )
        base_price = (
            F.col("trend_price")
            + vehicle_effect
            + self.trend.price_per_km * F.col("extra_km")
        )
        local_price = base_price * F.expr("1 + coalesce(location_effect, 0)")
        estimate = F.greatest(local_price, F.lit(self.trend.floor)).alias(
            "estimated_price_sek"
        )
        return df.select(*listings.columns, estimate)


def price_estimates(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    location: str | None = None,
) -> DataFrame:
    """Train a price model on listings before the cutoff, save it, and score the holdout set."""
    train, holdout = split_by_cutoff(
        read_table(spark, data_dir, "vehicle_listings"), cutoff
    )
    location = location or new_scratch_path(spark, "price_model")
    PriceModel.fit(train).save(location)
    predictions = PriceModel.load(spark, location).estimate(holdout)
    return predictions.select("listing_id", "price_sek", "estimated_price_sek")
