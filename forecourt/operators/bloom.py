"""A distributed Bloom filter stored as a table, so it does not have to fit on a single machine.

All bits for a value map to one 64-bit word, so building the filter is an aggregation by word
and probing it is a join on word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allocate 16 bits per value and set 6, for a false positive rate of about 0.5%.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6


def _with_word_and_mask(df: DataFrame, column: str, n_words: int) -> DataFrame:
    """Add each value's `word` index and its bit `mask` within that word."""
    bit_exprs = (
        f"shiftleft(1L, CAST(_draw >> {6 * index} & 63 AS INT))"
        for index in range(_BITS_PER_VALUE)
    )
    return (
        df.selectExpr("*", f"xxhash64({column}) AS _hash")
        .selectExpr("*", "xxhash64(_hash) AS _draw")
        .selectExpr(
            *df.columns,
            f"pmod(_hash, {n_words}L) AS word",
            f"{' | '.join(bit_exprs)} AS mask",
        )
    )


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over `column`, as rows of (`word`, `bits`, `n_words`)."""
    n_words = df.count() // _VALUES_PER_WORD + 1
    masks_by_word = _with_word_and_mask(df.select(column), column, n_words).groupBy(
        "word"
    )
    return masks_by_word.agg(
        F.expr("bit_or(mask) AS bits"), F.expr(f"{n_words}L AS n_words")
    )


def with_membership(
    df: DataFrame, column: str, bloom_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a membership flag as `flag_column`, with possible false positives but no false negatives."""
    first_row = bloom_df.select("n_words").first()
    hashed_df = _with_word_and_mask(df, column, first_row.n_words if first_row else 1)
    return hashed_df.join(bloom_df, "word", "left").selectExpr(
        *df.columns, f"(coalesce(bits, 0) & mask) = mask AS {flag_column}"
    )
