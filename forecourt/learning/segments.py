"""Market segments: k-means over standardised year, price and mileage.

Listings are first binned into a fine grid, and k-means runs on the cell means weighted by count.
Every listing contributes to the fit, but the iterations don't rescan the listings.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import cached, run_concurrently, new_scratch_path, materialize
from forecourt.sources.datasets import read_table
from forecourt.sources.storage import Folder

FEATURES = ("vehicle_year", "price_sek", "mileage_km")
N_SEGMENTS = 8

_CELLS_PER_STDDEV = 16
# K-means converges to a local optimum, so keep the best of several initialisations.
_N_INITS = 3


def _fit_centroids(cells: DataFrame, k: int, seed: int) -> list[np.ndarray]:
    """Fit k-means centroids to weighted cells. With at most `k` cells, each is a centroid."""
    first_cells = cells.take(k + 1)
    if len(first_cells) <= k:
        return [cell.features.toArray() for cell in first_cells]
    estimators = [
        KMeans(k=k, weightCol="weight", seed=seed * _N_INITS + init_index, tol=0.01)
        for init_index in range(_N_INITS)
    ]
    models = run_concurrently(
        cells.sparkSession, *(partial(kmeans.fit, cells) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


@dataclass(frozen=True)
class Segmentation:
    """A fitted model: feature means and scales, and segment centroids in standardised space."""

    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, listings: DataFrame, n_segments: int = N_SEGMENTS, seed: int = 0
    ) -> "Segmentation":
        """Fit up to `n_segments` centroids. Constant features are scaled to 0."""
        stat_exprs = (
            f"struct(avg({x}) AS mean, if(min({x}) < max({x}), stddev_pop({x}), NULL) AS spread)"
            for x in (f"CAST({name} AS DOUBLE)" for name in FEATURES)
        )
        feature_stats = listings.selectExpr(*stat_exprs).first()
        scaler = cls(
            means=[stats.mean or 0.0 for stats in feature_stats],
            scales=[
                1 / stats.spread if stats.spread else 0.0 for stats in feature_stats
            ],
            centres=[[0.0] * len(FEATURES)],
        )
        if not any(scaler.scales):
            return scaler

        scaled = scaler._point()
        cells = listings.groupBy(
            *(F.expr(f"floor({x} * {_CELLS_PER_STDDEV})") for x in scaled)
        )
        cells = cells.agg(
            array_to_vector(F.array(*(F.expr(f"avg({x})") for x in scaled))).alias(
                "features"
            ),
            F.expr("count(*) AS weight"),
        )
        # Materialize first: a cached aggregate would keep every shuffle partition, even empty ones.
        with cached(materialize(cells.select("features", "weight"))) as weighted_cells:
            centroids = _fit_centroids(weighted_cells, n_segments, seed)
        return replace(
            scaler, centres=sorted(centroid.tolist() for centroid in centroids)
        )

    def _point(self) -> list[str]:
        return [
            f"((CAST({name} AS DOUBLE) - {mean!r}D) * {scale!r}D)"
            for name, mean, scale in zip(FEATURES, self.means, self.scales)
        ]

    def assign(self, listings: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid."""
        axes = [f"_axis_{index}" for index in range(len(FEATURES))]
        distances = ", ".join(
            " + ".join(
                f"pow({axis} - {value!r}D, 2)" for axis, value in zip(axes, centroid)
            )
            for centroid in self.centres
        )
        nearest = "CAST(array_position(_distances, array_min(_distances)) - 1 AS INT) AS segment"
        return (
            listings.selectExpr(
                "*", *(f"{x} AS {axis}" for x, axis in zip(self._point(), axes))
            )
            .selectExpr("*", f"array({distances}) AS _distances")
            .selectExpr(*listings.columns, nearest)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and centroids to a new folder."""
        Folder(spark, path).create_text("segmentation.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load a model written by `save`, to assign new listings to the same segments."""
        return cls(**json.loads(Folder(spark, path).read_text("segmentation.json")))


def market_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster the listings into eight segments by age, price and mileage, and save the model."""
    listings = read_table(spark, data_dir, "vehicle_listings")
    path = model_path or new_scratch_path(spark, "segmentation")
    Segmentation.fit(listings).save(spark, path)
    return (
        Segmentation.load(spark, path).assign(listings).select("listing_id", "segment")
    )
