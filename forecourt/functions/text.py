"""String expressions derived from multiple columns of a row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key_sql(columns: Sequence[str]) -> str:
    """Return SQL for a composite key of non-null columns, length-prefixed to prevent collisions."""
    parts = ", ".join(
        f"octet_length(CAST({name} AS STRING)), {name}" for name in columns
    )
    return f"concat_ws('/', {parts})"


def matching_column_names(columns: Sequence[str], condition: str) -> Column:
    """Return the comma-separated names of the columns that satisfy `condition`.

    `condition` is a SQL template with `{0}` as the placeholder for the column name.
    """
    name_exprs = ", ".join(
        f"if({condition.format(name)}, '{name}', NULL)" for name in columns
    )
    return F.expr(f"concat_ws(',', {name_exprs})")
