"""Select the top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Each input task keeps only its own first `limit` rows per key before the shuffle, which
    reduces skew from hot keys. Spark does this automatically for small limits; larger ones
    get an explicit first pass.
    """

    def take_top_n(source: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return source.withColumn(rank_col, row_number).filter(
            f"`{rank_col}` <= {limit:d}"
        )

    if limit >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = take_top_n(with_partition_id, [*keys, "_task"]).drop("_task", rank_col)
    return take_top_n(df, keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values."""
    return top_per_key(df, keys, [F.desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )
