"""Regression of price on age per vehicle model, robust to typos and placeholder prices.

Each fit minimises the Huber loss. Listings are first reduced to weighted (age, price) points. Each
iteration is one aggregation over these points for all unconverged models: it evaluates several
damped Newton steps and keeps the best per model. A fit is parameterised by `level`, the intercept
at the model's mean age, and `tilt`, the slope with respect to the standardised age `z`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.vehicles import vehicle_age
from forecourt.learning.depreciation import MIN_LISTINGS
from forecourt.operators.joins import join_per_group
from forecourt.operators.ranking import top_per_key
from forecourt.operators.sizing import row_bytes_sql
from forecourt.session import materialize, materialize_with_metrics
from forecourt.sources.datasets import read_table

# The loss is quadratic for residuals up to this size and linear beyond it.
HUBER_DELTA_SEK = 20_000
# A fit converges once its mean loss is within this relative or absolute tolerance of the minimum.
TOLERANCE = 1e-7

_MODEL_KEY = ["make", "model"]
# Weights for the outliers' contribution to the Hessian. 1 gives reweighted least squares, which is
# slow but never overshoots. 0 would give Newton's step, which is exact near the minimum.
_DAMPING_FACTORS = [0.25**power for power in range(12)]


def _loss_aggregates_sql() -> list[str]:
    """Build the SQL aggregates for the loss, its gradient and Hessian, and its lower bound.

    `pull` is the clipped residual. `lift` and `turn` are the negative gradient with respect to the
    intercept and slope. `near*` and `far*` are the Hessian terms for inliers and outliers.
    """
    weights = {
        "near": "int(pull = residual)",
        "far": "if(pull = residual, 0, pull / residual)",
    }
    terms = {
        "mean_loss": "pull * (residual - pull / 2)",
        "lift": "pull",
        "turn": "pull * z",
        "pull_squared": "pull * pull",
        "offset": "residual",
        "slant": "residual * z",
        **{
            f"{group}{n}": expr + " * z" * n
            for group, expr in weights.items()
            for n in range(3)
        },
    }
    return [f"sum(weight * {term}) AS {name}" for name, term in terms.items()]


def _run_optimizer_step(points: DataFrame, fits: DataFrame, n_bytes: int) -> DataFrame:
    """Select each model's best candidate from `trials`, and generate new ones unless converged.

    By duality, any values within the Huber delta that are orthogonal to the intercept and `z` give
    a lower bound on the loss. They are obtained by projecting and scaling the clipped residuals.
    """
    evaluated = (
        join_per_group(
            points, fits.drop("level", "tilt"), _MODEL_KEY, "price", n_bytes=n_bytes
        )
        .selectExpr(*points.columns, "mean_loss AS last_loss", "inline(trials)")
        .withColumn("residual", F.expr("price - level - tilt * z"))
        .withColumn(
            "pull",
            F.expr(f"greatest(least(residual, {HUBER_DELTA_SEK}), -{HUBER_DELTA_SEK})"),
        )
        .groupBy(*_MODEL_KEY, "last_loss", "level", "tilt")
        .agg(F.expr("max(abs(z)) AS widest"), *map(F.expr, _loss_aggregates_sql()))
    )
    scale = (
        f"({HUBER_DELTA_SEK} / ({HUBER_DELTA_SEK} + abs(lift) + abs(turn) * widest))"
    )
    lower_bound = f"""{scale} * (mean_loss + pull_squared / 2 - lift * offset - turn * slant)
        - {scale} * {scale} * (pull_squared - lift * lift - turn * turn) / 2"""
    # The most damped step always lowers the loss, unless the improvement is lost to rounding.
    is_active = f"mean_loss - ({lower_bound}) > {TOLERANCE} * (mean_loss + 1) AND mean_loss < last_loss"
    s0, s1, s2 = (f"(near{n} + caution * far{n})" for n in range(3))
    damping_sql = ", ".join(f"{damping}D" for damping in _DAMPING_FACTORS)
    trials = f"""array_distinct(filter(
        transform(array({damping_sql}), caution -> named_struct(
            'level', level + try_divide({s2} * lift - {s1} * turn, {s0} * {s2} - {s1} * {s1}),
            'tilt', tilt + try_divide({s0} * turn - {s1} * lift, {s0} * {s2} - {s1} * {s1}))),
        line -> line.level IS NOT NULL) || array(struct(level, tilt)))"""
    return top_per_key(
        evaluated, _MODEL_KEY, ["mean_loss", "level", "tilt"], 1
    ).selectExpr(
        *_MODEL_KEY,
        "level",
        "tilt",
        "mean_loss",
        f"if({is_active}, {trials}, NULL) AS trials",
    )


def _fit_until_converged(points: DataFrame) -> DataFrame:
    """Iterate until every model converges, starting from the median price and a zero slope."""
    fits = points.groupBy(*_MODEL_KEY).agg(
        F.expr("percentile_approx(price, 0.5, 100) AS level")
    )
    fits = fits.selectExpr(
        "*",
        "0D AS tilt",
        "double('inf') AS mean_loss",
        "array(struct(level, 0D AS tilt)) AS trials",
    )
    active_bytes_sql = (
        f"sum(if(trials IS NULL, NULL, {row_bytes_sql(fits)} + 32 * size(trials)))"
    )
    while True:
        fits, metrics = materialize_with_metrics(fits, n_bytes=active_bytes_sql)
        if metrics["n_bytes"] is None:
            return fits
        updated = _run_optimizer_step(
            points, fits.filter("trials IS NOT NULL"), metrics["n_bytes"]
        )
        fits = fits.filter("trials IS NULL").union(updated)


def fit_huber_regression(
    listings: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Fit price against age per make and model, returning the coefficients and mean loss.

    Models with fewer than `min_listings` listings or only one distinct age are skipped.
    """
    counts = materialize(
        listings.groupBy(
            *_MODEL_KEY,
            vehicle_age().alias("age"),
            F.expr("CAST(price_sek AS DOUBLE) AS price"),
        ).count()
    )
    age_counts = counts.groupBy(*_MODEL_KEY, "age").agg(F.expr("sum(count) AS n"))
    window = f"OVER (PARTITION BY {', '.join(_MODEL_KEY)})"
    model_stats = materialize(
        age_counts.selectExpr(
            "*", f"sum(n * 1D * age) {window} / sum(n) {window} AS mean_age"
        )
        .groupBy(*_MODEL_KEY, "mean_age")
        .agg(
            F.expr("sum(n) AS listings_cnt"),
            F.expr("count(*) AS n_ages"),
            F.expr("sqrt(sum(n * pow(age - mean_age, 2)) / sum(n)) AS age_spread"),
        )
        .filter(f"listings_cnt >= {min_listings:d} AND n_ages > 1")
    )
    points = join_per_group(counts, model_stats, _MODEL_KEY, "price").selectExpr(
        *_MODEL_KEY,
        "(age - mean_age) / age_spread AS z",
        "price",
        "count / listings_cnt AS weight",
    )
    fits = _fit_until_converged(materialize(points))
    return fits.join(model_stats, _MODEL_KEY).selectExpr(
        *_MODEL_KEY,
        "listings_cnt",
        "level - tilt * mean_age / age_spread AS new_price_sek",
        "tilt / age_spread AS sek_per_year",
        "mean_loss",
    )


def robust_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's price against age, limiting the effect of typos and placeholder prices."""
    return fit_huber_regression(read_table(spark, data_dir, "vehicle_listings"))
