"""Row numbers and running totals that never sort a large group in a single task.

A window sends each group to one task, which fails when a skewed group holds a third of the data.
These operators instead range-partition the rows into *slices* of about equal size, regardless of
group boundaries. Each slice is processed independently, and only boundary totals are exchanged.
Their volume depends on the number of shuffle partitions, not on the size of the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.sizing import get_shuffle_partitions
from forecourt.session import checkpoint_rows, materialize, materialize_with_count

# Maximum group size to process with a regular window.
ROWS_PER_WINDOW = 500_000

_SLICE_COLUMN = "_slice"


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition into slices. Bounds are sampled, so materialize the result before reuse."""
    return df.repartitionByRange(*order_by).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )


def _lookup_by_slice(values: dict[int, int]) -> Column:
    """Look up the value for each row's slice."""
    literals = ", ".join(
        f"{values.get(index, 0)}L" for index in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({literals})[{_SLICE_COLUMN}]")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and prepend a 1-based row number column."""
    indexed = checkpoint_rows(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    offsets, rows_before = {}, 0
    slice_stats = (
        indexed.groupBy(_SLICE_COLUMN).agg(F.min("_place"), F.count("*")).collect()
    )
    for slice_id, first_row_id, n_rows in sorted(slice_stats):
        offsets[slice_id] = rows_before + 1 - first_row_id
        rows_before += n_rows
    return indexed.select(
        (F.col("_place") + _lookup_by_slice(offsets)).alias(output_col), *df.columns
    )


def _running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Compute `with_running_total` using a regular window."""
    # The hash comes first so that the sort rarely has to compare string keys.
    window = Window.partitionBy("_group_hash", *group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumn("_group_hash", F.xxhash64(*group_by)).select(
        *df.columns,
        (F.sum(F.expr(weight)).over(running_window) - F.expr(weight)).alias(
            "weight_before"
        ),
        F.sum(F.expr(weight)).over(group_window).alias("group_weight"),
    )


def _null_safe_equals(columns: Sequence[str]) -> Column:
    """Build a null-safe join condition between columns and their `_add_other_prefix` versions."""
    return F.expr(" AND ".join(f"{name} <=> _other{name}" for name in columns))


def _add_other_prefix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({name: f"_other{name}" for name in columns})


def _running_totals_in_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Compute `with_running_total` per slice, then add the group's totals from other slices."""
    slice_keys = [*group_by, _SLICE_COLUMN]
    sliced = materialize(_range_partition(df, [*group_by, *order_by]))
    group_window = Window.partitionBy(*group_by)
    prior_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Each slice boundary splits at most one group, so this has at most two rows per slice.
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.expr(f"sum({weight}) AS _part"))
        .select(
            *slice_keys,
            F.sum("_part").over(prior_window).alias("_before"),
            (F.sum("_part").over(group_window) - F.col("_part")).alias("_rest"),
        )
        .filter("_before IS NOT NULL OR _rest != 0")
    )
    # The window's own hash partitioning would put several slices in one task.
    repartitioned = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
    )
    return (
        _running_totals(repartitioned, slice_keys, order_by, weight)
        .join(
            F.broadcast(_add_other_prefix(offsets, slice_keys)),
            _null_safe_equals(slice_keys),
            "left",
        )
        .selectExpr(
            *df.columns,
            "weight_before + coalesce(_before, 0) AS weight_before",
            "group_weight + coalesce(_rest, 0) AS group_weight",
        )
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add `weight_before` (the sum over a group's preceding rows) and `group_weight` (its total).

    `weight` is a column name or SQL expression. Null keys are grouped like any other value. Groups
    are counted first, and those with more than `rows_per_window` rows are processed in slices.
    """
    df, n_rows = materialize_with_count(df)
    if n_rows > rows_per_window:
        sizes = df.groupBy(*group_by).agg(F.expr("count(*) AS _size"))
        hot_keys, n_hot_keys = materialize_with_count(
            sizes.filter(F.col("_size") > rows_per_window)
        )
        if n_hot_keys:
            regular, skewed = (
                df.join(
                    _add_other_prefix(hot_keys, group_by),
                    _null_safe_equals(group_by),
                    how,
                )
                for how in ("left_anti", "left_semi")
            )
            return _running_totals(regular, group_by, order_by, weight).union(
                _running_totals_in_slices(skewed, group_by, order_by, weight)
            )
    return _running_totals(df, group_by, order_by, weight)
