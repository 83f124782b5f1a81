"""Uniform random shuffle into exact-size shards using a communication matrix (Gustedt, 2003).

1. Each input partition permutes its rows locally.
2. A matrix specifies how many rows each partition sends to each shard. It is sampled from the
   hypergeometric distribution to match the counts of a uniform shuffle with these shard sizes.
3. The rows are exchanged in a single shuffle, and each shard permutes the rows it receives.

All steps, including sampling, run in Spark SQL.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import materialize_with_join_hint
from forecourt.llm.expressions import let
from forecourt.operators.sizing import get_shuffle_partitions
from forecourt.session import materialize_with_metrics

_OUTPUT_COLUMNS = ("shard", "part", "slot")
_PARTS_PER_TASK = 8
_LEVELS_PER_STAGE = 5
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def hypergeometric(
    population_size: str, n_successes: str, n_draws: str, hash_inputs: str
) -> str:
    """Return SQL that samples the number of successes in `n_draws` draws without replacement.

    Uses weighted reservoir sampling over the possible outcomes. Outcomes more than ten standard
    deviations from the mean have probabilities below double precision and can be skipped.
    `hash_inputs` lists the SQL expressions that are hashed to seed the sample.
    """
    uniform_sql = (
        f"shiftrightunsigned(xxhash64({hash_inputs}, outcome), 11) / {float(1 << 53)}D"
    )
    pmf_ratio_sql = """double(good - outcome) * (taken - outcome)
        / (outcome + 1) / (population - good - taken + outcome + 1)"""
    return let(
        f"""aggregate(
            sequence(greatest(0, taken + good - population, floor(mean - reach)),
                     least(good, taken, ceil(mean + reach))),
            named_struct('weight', 1D, 'passed', 0D, 'pick', 0L),
            (walk, outcome) -> named_struct(
                'weight', walk.weight * {pmf_ratio_sql},
                'passed', walk.passed + walk.weight,
                'pick', if({uniform_sql} * (walk.passed + walk.weight) < walk.weight,
                           outcome, walk.pick)),
            walk -> walk.pick)""",
        population=population_size,
        good=n_successes,
        taken=n_draws,
        mean="double(taken) * good / greatest(population, 1)",
        reach="""10 + 10 * sqrt(mean * (population - good) / greatest(population, 1)
            * (population - taken) / greatest(population - 1, 1))""",
    )


def communication_matrix(
    sizes_df: DataFrame, n_sources: int, n_shards: int, seed: int
) -> DataFrame:
    """Return a `quota` array per `source` partition with the row count it sends to each shard.

    `sizes_df` holds the `count` of each non-empty `source` below `n_sources`. Sources are bisected
    recursively. At each split, the left half's quota is sampled from the parent's quota.
    """
    n_levels = (n_sources - 1).bit_length()
    shard_ids_sql = f"sequence(0, {n_shards - 1})"
    nodes_df = sizes_df.agg(
        F.expr("collect_list(struct(source, count)) AS sources"),
        F.expr("coalesce(sum(count), 0) AS n_rows"),
    ).selectExpr(
        "0 AS source",
        "sources",
        f"transform({shard_ids_sql}, shard -> (n_rows + {n_shards - 1} - shard) div {n_shards}) AS quota",
    )
    for level in reversed(range(n_levels)):
        sample_sql = hypergeometric(
            "urn.held", "quota[shard]", "urn.wanted", f"{seed}L, {level}, source, shard"
        )
        children_sql = let(
            f"""array(
                struct(source, early AS sources, share AS quota),
                struct(source + {1 << level} AS source, late AS sources,
                       zip_with(quota, share, (owed, sent) -> owed - sent) AS quota))""",
            early=f"filter(sources, one -> one.source < source + {1 << level})",
            late=f"filter(sources, one -> one.source >= source + {1 << level})",
            share=f"""aggregate(
                {shard_ids_sql},
                named_struct('held', aggregate(quota, 0L, (n, owed) -> n + owed),
                             'wanted', aggregate(early, 0L, (n, one) -> n + one.count),
                             'share', cast(array() AS array<bigint>)),
                (urn, shard) -> transform(array({sample_sql}), got -> named_struct(
                    'held', urn.held - quota[shard],
                    'wanted', urn.wanted - got,
                    'share', concat(urn.share, array(got))))[0],
                urn -> urn.share)""",
        )
        nodes_df = nodes_df.selectExpr(f"inline({children_sql})").filter(
            "size(sources) > 0"
        )
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                get_shuffle_partitions(sizes_df.sparkSession), "source"
            )
    return nodes_df.select("source", "quota")


def _assign_shards(
    permuted_df: DataFrame, matrix_df: DataFrame, n_shards: int
) -> DataFrame:
    """Assign each row a `shard` by binary search over its partition's cumulative quotas."""
    prefix_sums_sql = "aggregate(quota, array(0L), (sums, n) -> sums || array(element_at(sums, -1) + n))"
    offsets_df = materialize_with_join_hint(
        matrix_df.selectExpr("source", f"{prefix_sums_sql} AS starts"),
        "8 * size(starts)",
    )
    steps_sql = ", ".join(
        str(1 << bit) for bit in reversed(range(n_shards.bit_length()))
    )
    binary_search_sql = f"""aggregate(array({steps_sql}), 0,
        (shard, step) -> if(get(starts, shard + step) <= place, shard + step, shard))"""
    return (
        permuted_df.join(offsets_df, "source")
        .withColumn("shard", F.expr(binary_search_sql))
        .drop("starts")
    )


def shuffled_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Randomly assign each row a `shard` and a `slot` within that shard, both zero-based.

    Shard sizes differ by at most one row, with larger shards first. Each shard is split into
    contiguous slot ranges, numbered by `part`, so that no task has to hold a whole shard. The order
    is deterministic for a given seed and input partitioning.

    Column values are not inspected, so nulls, long texts and duplicate rows get no special
    handling. Empty input returns no rows. Existing `shard`, `part` and `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Materialize so that the partition counts and the shuffle see the same row positions.
    permuted_df, metrics = materialize_with_metrics(
        df.drop(*_OUTPUT_COLUMNS)
        .select(F.struct("*").alias("row"), F.rand(seed).alias("luck"))
        .sortWithinPartitions("luck")
        .selectExpr(
            "row",
            "spark_partition_id() AS source",
            f"monotonically_increasing_id() & {(1 << _ROW_INDEX_BITS) - 1} AS place",
        ),
        last_source="max(source)",
    )
    sizes_df = permuted_df.groupBy("source").count()
    matrix_df = communication_matrix(
        sizes_df, (metrics["last_source"] or 0) + 1, n_shards, seed
    )

    n_parts = _PARTS_PER_TASK * get_shuffle_partitions(df.sparkSession) // n_shards + 1
    assigned_df = (
        _assign_shards(permuted_df, matrix_df, n_shards)
        .withColumn(
            "luck", F.expr(f"shiftrightunsigned(xxhash64({seed}L, source, place), 2)")
        )
        .withColumn("part", F.expr(f"int(luck div {(1 << 62) // n_parts + 1})"))
    )
    preceding_parts_window = (
        Window.partitionBy("shard")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_offsets_df = (
        assigned_df.groupBy("shard", "part")
        .count()
        .select(
            "shard", "part", F.sum("count").over(preceding_parts_window).alias("before")
        )
    )
    part_window = Window.partitionBy("shard", "part").orderBy("luck", "source", "place")
    return (
        assigned_df.withColumn("turn", F.row_number().over(part_window))
        .join(materialize_with_join_hint(part_offsets_df), ["shard", "part"])
        .selectExpr("row.*", "shard", "part", "coalesce(before, 0) + turn - 1 AS slot")
    )


def write_shards(df: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write `shuffled_shards` to a new directory as `shard=<n>/part=<n>`, sorted by slot."""
    shuffled_df = shuffled_shards(df, n_shards, seed).sortWithinPartitions(
        *_OUTPUT_COLUMNS
    )
    shuffled_df.write.partitionBy("shard", "part").parquet(path)
