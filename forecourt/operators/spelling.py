"""Fuzzy-match names to known names within edit distance 1, using an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PATTERN_COLUMNS = ["gap", "rest"]
_NO_GAP = -1


def _build_edit_patterns(names: DataFrame, column: str) -> DataFrame:
    """Expand each name into an exact pattern and a gap pattern per character or insertion point.

    A pattern is the gap's position and the remaining characters. Two names share a gap pattern
    if and only if they differ by at most one insertion, deletion or substitution.
    """
    normalized = names.selectExpr(column, f"lower(trim({column})) AS folded")
    variants = normalized.selectExpr(
        "*", "explode(sequence(-1, 2 * length(folded))) AS variant"
    )
    gap = "shiftright(variant, 1)"
    without_character = f"left(folded, {gap}) || substring(folded, {gap} + 2)"
    return variants.selectExpr(
        column,
        f"{gap} AS gap",
        f"if(variant % 2 = 1, {without_character}, folded) AS rest",
    )


def find_closest_names(
    names: DataFrame, known_names: DataFrame, column: str
) -> DataFrame:
    """Return names within one edit of a known name, with the best `suggestion` and its `distance`.

    Names are trimmed and lowercased for comparison. Ties go to the known name that sorts first.
    The index keeps only that name for each pattern, so similar names cause no join fan-out.
    """
    index = (
        _build_edit_patterns(known_names, column)
        .groupBy(*_PATTERN_COLUMNS)
        .agg(F.min(column).alias("suggestion"))
    )
    best_match = (
        f"min(struct(if(gap = {_NO_GAP}, 0, 1) AS distance, suggestion)) AS best"
    )
    # Spark's size estimate ignores the rows that explode adds, so it would broadcast too readily.
    matches = _build_edit_patterns(names, column).join(
        index.hint("merge"), _PATTERN_COLUMNS
    )
    return (
        matches.groupBy(column)
        .agg(F.expr(best_match))
        .select(column, "best.suggestion", "best.distance")
    )
