"""Test SimHash fingerprints against a reference and groups against all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from forecourt.llm.queries import near_duplicate_groups
from forecourt.llm.simhash import assign_simhash_groups, remove_near_duplicates
from forecourt.llm.vantage_trees import find_hamming_components
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=4):
    """Return the smallest index in each fingerprint's connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        labels
        != (next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def expected_rows(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labelled_rows = zip(
        rows, fingerprints, reference_connected_components(fingerprints)
    )
    return sort_rows(
        (row[0], f"{fingerprint:016x}", rows[root_index][0])
        for row, fingerprint, root_index in labelled_rows
    )


@pytest.mark.parametrize(
    ("shard_rows", "tree_rows"), [(10**6, 10**6), (300, 10**6), (300, 900)]
)
def test_components_match_reference_across_shard_and_tree_sizes(
    spark, shard_rows, tree_rows
):
    rng, fingerprints = random.Random(3), set()

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(500):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 5)):
            fingerprints.add(value := flip_random_bits(value, rng.choice([1, 4, 4, 5])))
    fingerprints = sorted(
        fingerprints | {flip_random_bits(0, rng.randint(0, 5)) for _ in range(500)}
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    def group_by_component(labelled_values):
        groups = {}
        for value, label in labelled_values:
            groups.setdefault(label, set()).add(value)
        return {frozenset(group) for group in groups.values() if len(group) > 1}

    df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    actual = find_hamming_components(df, 4, shard_rows, tree_rows).collect()
    assert group_by_component(actual) == group_by_component(
        zip(signed_fingerprints, reference_connected_components(fingerprints))
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, f"{LONG_TEXT} more"),
        (9, "NAïVE\t\0 日本語\x0b🙂"),
        (10, "NAÏVE \0 日本語 🙂"),
    ]
    documents = with_conflicting_columns(table(spark, rows))
    assert sort_rows(assign_simhash_groups(documents).collect()) == expected_rows(rows)
    deduplicated_df = remove_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [rows[i] for i in (0, 3, 4, 6, 7, 9, 10, 13)]
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(table(spark, [])).count() == 0


def test_sample_dataset_matches_all_pairs_reference(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(
        near_duplicate_groups(spark, sample_dir).collect()
    ) == expected_rows(rows)
