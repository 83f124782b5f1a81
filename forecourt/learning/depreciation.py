"""Estimate depreciation due to age and mileage for each make and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.vehicles import vehicle_age
from forecourt.sources.datasets import read_table

MIN_LISTINGS = 10

_MODEL_KEY = ["make", "model"]


def _moments_per_age(listings: DataFrame) -> DataFrame:
    """Compute means, covariances and min/max of mileage and price per make, model and age.

    `x` is the mileage in thousands of kilometres and `y` is the price.
    """
    agg_exprs = [
        "count(*) AS n",
        "avg(x) AS x",
        "avg(y) AS y",
        "var_pop(x) AS xx",
        "var_pop(y) AS yy",
        "covar_pop(x, y) AS xy",
        "min(mileage_km) AS low_km",
        "max(mileage_km) AS high_km",
        "min(price_sek) AS low_price",
        "max(price_sek) AS high_price",
    ]
    points = listings.selectExpr(
        "*", "CAST(mileage_km AS DOUBLE) / 1000 AS x", "CAST(price_sek AS DOUBLE) AS y"
    )
    return points.groupBy(*_MODEL_KEY, vehicle_age().alias("age")).agg(
        *map(F.expr, agg_exprs)
    )


def fit_least_squares(
    listings: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Fit a least-squares regression of price on age and mileage for each make and model.

    Listings with a positive price are aggregated to moments per age in a single pass. The mileage
    coefficient is fitted on the residuals after regressing out age, which stays accurate even
    though age and mileage are correlated. Perfect collinearity, where the fit has no unique
    solution, is detected with exact decimal arithmetic.
    """
    age_window = f"PARTITION BY {', '.join(_MODEL_KEY)} ORDER BY age"
    over_model = (
        f"OVER ({age_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    prev_km_diff, next_km_diff = (
        f"(low_km - {func}(low_km) OVER ({age_window}))" for func in ("lag", "lead")
    )
    prev_age_diff, next_age_diff = (
        f"(age - {func}(age) OVER ({age_window}))" for func in ("lag", "lead")
    )
    moments = _moments_per_age(listings.filter("price_sek > 0"))
    centred = moments.selectExpr(
        "*",
        f"low_km < high_km OR {prev_km_diff} * {next_age_diff} != {next_km_diff} * {prev_age_diff} AS leaves_line",
        *(
            f"sum(n * {name}) {over_model} / sum(n) {over_model} AS mean_{name}"
            for name in ("age", "x", "y")
        ),
    ).selectExpr("*", "age - mean_age AS da", "x - mean_x AS dx", "y - mean_y AS dy")
    residuals = centred.selectExpr(
        "*",
        *(
            f"try_divide(sum(n * da * d{name}) {over_model}, sum(n * da * da) {over_model}) AS {name}_per_age"
            for name in "xy"
        ),
    ).selectExpr(
        "*", "dx - x_per_age * da AS extra_x", "dy - y_per_age * da AS extra_y"
    )
    model_stats = residuals.groupBy(
        *_MODEL_KEY, "mean_age", "mean_x", "mean_y", "x_per_age", "y_per_age"
    ).agg(
        F.expr("sum(n) AS listings_cnt"),
        F.expr("count(*) > 1 AND bool_or(leaves_line) AS is_unique"),
        F.expr("min(low_price) < max(high_price) AS prices_vary"),
        F.expr("sum(n * (xx + extra_x * extra_x)) AS extra_xx"),
        F.expr("sum(n * (xy + extra_x * extra_y)) AS extra_xy"),
        F.expr("sum(n * da * dy) AS age_y"),
        F.expr("sum(n * (yy + dy * dy)) AS total"),
    )
    explained_sum_squares = "y_per_age * age_y + per_km * extra_xy"
    return (
        model_stats.filter(f"listings_cnt >= {min_listings:d}")
        .selectExpr(
            "*",
            "if(is_unique, try_divide(extra_xy, extra_xx), NULL) AS per_km",
            "y_per_age - per_km * x_per_age AS per_year",
        )
        .selectExpr(
            *_MODEL_KEY,
            "listings_cnt",
            "mean_y - per_year * mean_age - per_km * mean_x AS intercept_sek",
            "per_year AS sek_per_year",
            "per_km AS sek_per_1000_km",
            f"if(prices_vary, try_divide({explained_sum_squares}, total), NULL) AS r_squared",
        )
    )


def depreciation_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate depreciation per year and per 1,000 km for each make and model."""
    return fit_least_squares(read_table(spark, data_dir, "vehicle_listings"))
