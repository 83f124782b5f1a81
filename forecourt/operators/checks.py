"""Declarative data quality checks for not-null and uniqueness constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Check(NamedTuple):
    """A constraint on one column of a model."""

    model: str
    column: str
    rule: Literal["not_null", "unique"]


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null. Empty strings are not treated as null."""
    return rows.filter(F.isnull(column))


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of `column` with its row count, `n_rows`."""
    counts_df = (
        rows.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.expr("count(*) AS n_rows"))
    )
    return counts_df.filter("n_rows > 1")


_VIOLATION_FINDERS = {"not_null": null_rows, "unique": repeated_values}


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count and pass/fail status.

    Each check reads only its own column, and Parquet null count statistics let `not_null` checks
    skip row groups with no nulls.
    """
    violation_dfs = (
        _VIOLATION_FINDERS[rule](models[model], column).selectExpr(
            f"{check_index} AS number"
        )
        for check_index, (model, column, rule) in enumerate(checks)
    )
    result_exprs = (
        f"""struct('{model}' AS model_name, '{column}' AS column_name, '{rule}' AS check_name,
            count_if(number = {check_index}) AS failures)"""
        for check_index, (model, column, rule) in enumerate(checks)
    )
    results_df = reduce(DataFrame.union, violation_dfs).selectExpr(
        f"array({', '.join(result_exprs)}) AS each"
    )
    return results_df.selectExpr("inline(each)").selectExpr(
        "*", "failures = 0 AS passed"
    )
