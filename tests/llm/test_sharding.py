"""Test that shard sizes are exact and the underlying shuffle is uniform."""

import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm.queries import shard_manifest
from forecourt.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffled_shards,
    write_shards,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    sort_rows,
    get_executed_plan,
    table,
    with_conflicting_columns,
)


def assert_round_robin_sharding(rows, n_shards):
    assignments = sorted((row.slot, row.shard) for row in rows)
    assert assignments == [divmod(i, n_shards) for i in range(len(rows))]


def test_samples_follow_hypergeometric_distribution(spark):
    samples = spark.range(20_000).selectExpr(hypergeometric("30L", "12L", "22L", "id"))
    observed = Counter(row[0] for row in samples.collect())
    for outcome in range(13):
        expected = 20_000 * comb(12, outcome) * comb(18, 22 - outcome) / comb(30, 22)
        assert abs(observed[outcome] - expected) <= 4 * expected**0.5


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_expr = hypergeometric("40000000000L", "1000000000L", "400000000L", "id")
    samples = np.array(
        [row[0] for row in spark.range(48).selectExpr(sample_expr).collect()]
    )
    assert abs(samples.mean() - 10**7) < 1800 and 2000 < samples.std() < 4200


def test_communication_matrix_has_exact_marginals(spark):
    source_sizes = {source: source * 37 % 50 + 1 for source in range(70) if source % 9}
    counts_df = spark.createDataFrame(
        list(source_sizes.items()), "source int, count long"
    )
    matrix = dict(communication_matrix(counts_df, 70, 7, seed=1).collect())
    assert {source: sum(quota) for source, quota in matrix.items()} == source_sizes
    target_sizes = np.sum(list(matrix.values()), axis=0)
    assert np.ptp(target_sizes) <= 1 and np.min(list(matrix.values())) >= 0


def test_shuffle_is_uncorrelated_and_deterministic_per_seed(spark):
    df = spark.range(6001, numPartitions=5)
    baseline, same_seed, different_seed = (
        sorted(shuffled_shards(df, 6, seed).collect()) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
    assert_round_robin_sharding(baseline, 6)
    ids, shards, _, slots = np.array(baseline).T
    correlations = np.corrcoef(
        [ids, ids % 1200, shards, slots, np.roll(shards, 1), np.roll(slots, 1)]
    )
    assert np.abs(correlations - np.eye(6))[2:].max() < 0.05


@pytest.mark.parametrize("n_shards", [1, 4, 40])
def test_sharding_preserves_edge_case_rows(spark, n_shards):
    sharded_rows = shuffled_shards(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), n_shards
    ).collect()
    assert_round_robin_sharding(sharded_rows, n_shards)
    assert sort_rows(row[:2] for row in sharded_rows) == sort_rows(EDGE_CASE_ROWS)
    assert {(row.source, row.place, row["odd name"]) for row in sharded_rows} == {
        ("extra",) * 3
    }


def test_empty_input_returns_no_rows(spark):
    assert shuffled_shards(table(spark, []), 3).count() == 0


def test_written_parts_are_sorted_by_slot(spark, tmp_path):
    write_shards(spark.range(300), str(tmp_path / "shards"), 20)
    parts = sorted(
        tmp_path.glob("shards/shard=3/part=*"), key=lambda part: int(part.name[5:])
    )
    assert [
        slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
    ] == [*range(15)]


def test_manifest_has_exact_shard_sizes_and_uses_no_python_udfs(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir)
    assert not re.search("Python|Arrow", get_executed_plan(manifest))
    assert_round_robin_sharding(manifest.collect(), 40)


def test_manifest_computes_sizes_and_checksums_after_shuffle(
    spark, sample_dir, monkeypatch
):
    def shard_and_corrupt(df, n_shards):
        # Simulate data corruption during the shuffle.
        sharded_df = shuffled_shards(df, n_shards)
        return sharded_df.selectExpr("doc_id", "text || '!' AS text", "shard", "slot")

    monkeypatch.setattr("forecourt.llm.queries.shuffled_shards", shard_and_corrupt)
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    corrupted_rows = [(row.doc_id, f"{row.text}!".encode()) for row in documents]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in corrupted_rows
    ]
    manifest = shard_manifest(spark, sample_dir).select("doc_id", "size", "text_crc32")
    assert sort_rows(manifest.collect()) == sort_rows(expected)
