"""Joins with no built-in Spark method: upsert, lookup, bitmap anti-join, salted and as-of."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.sizing import (
    prepare_join_side,
    row_bytes_sql,
    get_shuffle_partitions,
    hint_shuffle_join,
)
from forecourt.session import materialize_with_metrics

BROADCAST_BYTES = 64 << 20

_MAX_BITMAP_WORDS = 1 << 21
_KEYS_PER_WORD = 8


def upsert_rows(
    target_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target_df` with `rows` upserted by key. `rows` must be unique by key."""
    unchanged_df = target_df.join(rows, list(keys), "left_anti")
    return unchanged_df.select(*target_df.columns).union(
        rows.select(*target_df.columns)
    )


def lookup(
    batch_df: DataFrame, n_rows: int, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a batch of at most `n_rows` rows, unique by key, to a much larger table.

    A left join can't broadcast its left side and would sort the whole table. To avoid this, the
    table is first filtered to the batch's keys, which happens during the scan for small batches.
    """
    matched_df = lookup_df.join(
        prepare_join_side(batch_df.selectExpr(*keys), n_rows), list(keys), "left_semi"
    )
    return batch_df.join(hint_shuffle_join(matched_df, n_rows), list(keys), "left")


def bitmap_anti_join_sql(
    rows: str, excluded: str, keys: Sequence[str], n_excluded: int
) -> str:
    """Return SQL that anti-joins `rows` with an `excluded` relation too large to broadcast.

    A bounded-size bitmap of the excluded key hashes is broadcast as a prefilter. Rows whose bit is
    unset skip the shuffle, and only candidate matches are shuffled for the exact join.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_sql = f"pmod({hash_sql} >> 6, {min(n_excluded // _KEYS_PER_WORD + 1, _MAX_BITMAP_WORDS)})"
    bit_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap_sql = f"SELECT {word_sql} AS _word, bit_or({bit_sql}) AS _bits FROM {excluded} GROUP BY ALL"
    unmatched_sql, candidates_sql = (
        f"""SELECT /*+ BROADCAST(sieve) */ * FROM {rows}
            {how} JOIN ({bitmap_sql}) sieve ON {word_sql} = _word AND (_bits & {bit_sql}) != 0"""
        for how in ("LEFT ANTI", "LEFT SEMI")
    )
    join_condition = " AND ".join(f"doubtful.{key} = unwanted.{key}" for key in keys)
    return f"""{unmatched_sql} UNION ALL SELECT /*+ MERGE(unwanted) */ * FROM ({candidates_sql}) doubtful
        LEFT ANTI JOIN {excluded} unwanted ON {join_condition}"""


def _salted_join(
    rows: DataFrame, aggregates_df: DataFrame, keys: list[str], salt_by: str, how: str
) -> DataFrame:
    key_counts_df, metrics = materialize_with_metrics(
        rows.groupBy(*keys).count(), n_rows="sum(count)"
    )
    rows_per_partition = (metrics["n_rows"] or 0) // get_shuffle_partitions(
        rows.sparkSession
    ) + 1
    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    hot_keys_df = F.broadcast(
        key_counts_df.filter(f"count > {rows_per_partition}").selectExpr(
            *keys, f"4 * count div {rows_per_partition} AS _salts"
        )
    )
    salted_df = rows.join(hot_keys_df, keys, "left").selectExpr(
        *rows.columns, f"pmod(xxhash64({salt_by}), coalesce(_salts, 1)) AS _salt"
    )
    replicated_df = aggregates_df.join(hot_keys_df, keys, "left").selectExpr(
        *aggregates_df.columns, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_per_group(
    rows: DataFrame,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: Literal["inner", "left"] = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    n_bytes: int | None = None,
) -> DataFrame:
    """Join rows to their per-group aggregates, handling skewed keys.

    The aggregates are materialized and measured first, unless `n_bytes` gives an upper bound on
    their size. Up to `broadcast_bytes` they are broadcast, which avoids shuffling `rows`. Above that,
    hot keys are salted using the `salt_by` column and their aggregates are replicated for each salt.
    """
    if n_bytes is None:
        aggregates_df, metrics = materialize_with_metrics(
            aggregates_df, n_bytes=f"sum({row_bytes_sql(aggregates_df)})"
        )
        n_bytes = metrics["n_bytes"] or 0
    if n_bytes <= broadcast_bytes:
        return rows.join(F.broadcast(aggregates_df), list(keys), how)
    return _salted_join(rows, aggregates_df, list(keys), salt_by, how)


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    Right rows with equal timestamps are ordered by the `tie_break` columns. Unmatched rows get null
    right columns. Both sides are unioned and sorted once, avoiding a pairwise join. All rows for a
    key go to one task, so the keys must bound the group size, for example by including a period.
    """
    left_columns = ", ".join(name for name in left_df.columns if name not in keys)
    right_columns = ", ".join(name for name in right_df.columns if name not in keys)
    timeline_df = left_df.selectExpr(
        *keys, f"{left_time} AS at", f"struct({left_columns}) AS own"
    ).unionByName(
        right_df.selectExpr(
            *keys, f"{right_time} AS at", f"struct({right_columns}) AS taken"
        ),
        allowMissingColumns=True,
    )
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy("at", F.isnotnull("own"), *(f"taken.{name}" for name in tie_break))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "latest", F.last("taken", ignorenulls=True).over(as_of_window)
        )
        .filter("own IS NOT NULL")
        .select(*keys, "own.*", "latest.*")
    )
