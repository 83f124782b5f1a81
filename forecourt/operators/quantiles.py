"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.ordering import ROWS_PER_WINDOW, with_running_total

OCCURRENCES = "occurrences"

# Positions are fixed-point integers, in ten-thousandths of a rank.
_QUANTILE_SCALE = 10_000


def value_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Count the occurrences of each non-null value per group, as input for `exact_quantiles`."""
    non_null = df.filter(F.isnotnull(value_col))
    return non_null.groupBy(*group_by, value_col).agg(
        F.expr(f"count(*) AS {OCCURRENCES}"), *aggregates
    )


def exact_quantiles(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Return one row per group with the named `quantiles` and any extra `aggregates` of `counts`.

    For n sorted values, quantile p (up to four decimals) is at zero-based position p * (n - 1),
    interpolated linearly. Integer and decimal inputs give exact decimals. Spark's built-in
    `percentile` holds all of a group's distinct values in one task's memory. This function ranks
    them instead, in slices for large groups, and keeps only the two around each position.
    """

    def quantile_sql(probability: float) -> str:
        def position_sql(group_size: str) -> str:
            return f"{round(probability * _QUANTILE_SCALE)} * ({group_size} - 1)"

        lower, upper = (
            f"max(if(weight_before * {_QUANTILE_SCALE} <= {position_sql('group_weight')} + {offset}, {value_col}, NULL))"
            for offset in (0, _QUANTILE_SCALE - 1)
        )
        remainder = f"CAST({position_sql('max(group_weight)')} % {_QUANTILE_SCALE} AS DECIMAL(4))"
        return f"{lower} + CAST({remainder} / {_QUANTILE_SCALE} AS DECIMAL(4, 4)) * ({upper} - {lower})"

    # Doubles sort faster than decimals. The exact value breaks ties caused by lost precision.
    with_sort_key = counts.withColumn("_rough", F.col(value_col).cast("double"))
    ranked = with_running_total(
        with_sort_key, group_by, ["_rough", value_col], OCCURRENCES, rows_per_window
    )
    quantile_cols = [
        F.expr(f"{quantile_sql(probability)} AS {name}")
        for name, probability in quantiles.items()
    ]
    return ranked.groupBy(*group_by).agg(*quantile_cols, *aggregates)
