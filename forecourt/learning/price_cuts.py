"""Predict the probability that a later update cuts a listing's price.

A logistic regression uses price relative to similar vehicles, age and mileage as features.
Training listings are first binned into a grid over those features, so the solver iterates over a
few thousand weighted cells regardless of the number of listings.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.vehicles import is_complete_listing, vehicle_age
from forecourt.learning.holdout import DEFAULT_CUTOFF, split_by_cutoff
from forecourt.operators.joins import join_per_group
from forecourt.operators.sizing import prepare_join_side
from forecourt.schemas import VEHICLE_TYPE
from forecourt.session import materialize_with_count, materialize_with_metrics
from forecourt.sources.datasets import read_table

# Knots of the piecewise linear markup effect, as log price ratios.
_MARKUP_KNOTS = (-0.4, -0.2, -0.1, 0.0, 0.1, 0.2, 0.4)
_MAX_AGE = 20
_GRID_STEPS = {"markup": 0.01, "age": 0.2, "wear": 0.25}
_TERMS = [
    *(
        f"greatest({lo}D, least({hi}D, markup)) / {hi - lo}D"
        for lo, hi in pairwise(_MARKUP_KNOTS)
    ),
    "age",
    "wear",
]


def with_cut_labels(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the `was_cut` label: whether any complete update of the listing has a lower price."""
    min_prices, n_updated = materialize_with_count(
        updates.filter(is_complete_listing())
        .groupBy("listing_id")
        .agg(F.expr("min(price_sek) AS lowest"))
    )
    return listings.join(
        prepare_join_side(min_prices, n_updated), "listing_id", "left"
    ).selectExpr(*listings.columns, "(lowest < price_sek) IS TRUE AS was_cut")


def _with_features(listings: DataFrame) -> DataFrame:
    """Add the clipped features `markup`, `wear` and `age`.

    `markup` and `wear` are the log ratios of price and mileage to the vehicle type's medians.
    """
    medians = listings.groupBy(*VEHICLE_TYPE).agg(
        F.expr("percentile_approx(CAST(price_sek AS DOUBLE), 0.5, 500) AS usual_price"),
        F.expr("percentile_approx(CAST(mileage_km AS DOUBLE), 0.5, 500) AS usual_km"),
    )

    def clipped_log_ratio(value_col: str, median_col: str, limit: float) -> Column:
        ratio = f"ln(greatest(double({value_col}), 1) / greatest({median_col}, 1))"
        return F.expr(f"greatest(-{limit}D, least({limit}D, {ratio}))")

    return join_per_group(listings, medians, VEHICLE_TYPE, "listing_id").withColumns(
        {
            "markup": clipped_log_ratio("price_sek", "usual_price", _MARKUP_KNOTS[-1]),
            "wear": clipped_log_ratio("mileage_km", "usual_km", 0.5),
            "age": F.least(vehicle_age() / _MAX_AGE, F.lit(1.0)),
        }
    )


def _fit_cut_model(train_df: DataFrame) -> Column:
    """Fit the model and return an expression for the probability of a price cut.

    If the training data has only one class, return the base rate as a constant.
    """
    binned_features = [
        F.expr(f"rint({name} / {step}) * {step} AS {name}")
        for name, step in _GRID_STEPS.items()
    ]
    cells, metrics = materialize_with_metrics(
        train_df.groupBy(
            F.expr("CAST(was_cut AS DOUBLE) AS label"), *binned_features
        ).count(),
        rate="coalesce(sum(label * count) / sum(count), 0)",
    )
    if metrics["rate"] in (0, 1):
        return F.lit(metrics["rate"])
    terms = [F.expr(term) for term in _TERMS]
    # This solver uses a line search. IRLS diverges on heavily weighted cells.
    estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
    model = estimator.fit(
        cells.withColumn("features", array_to_vector(F.array(*terms)))
    )
    weighted_sum = sum(
        float(weight) * term for weight, term in zip(model.coefficients, terms)
    )
    return 1 / (1 + F.exp(-(weighted_sum + model.intercept)))


def predict_price_cuts(
    listings: DataFrame, updates: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the listings before `cutoff` and return a `cut_score` for each of the rest."""
    train_df, test_df = split_by_cutoff(
        with_cut_labels(_with_features(listings), updates), cutoff
    )
    return test_df.select(
        "listing_id", "was_cut", _fit_cut_model(train_df).alias("cut_score")
    )


def price_cut_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a price cut model on earlier listings and score the newer ones."""
    listings = read_table(spark, data_dir, "vehicle_listings")
    return predict_price_cuts(
        listings, read_table(spark, data_dir, "listing_updates"), cutoff
    )
