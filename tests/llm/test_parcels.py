"""Tests for packing, unpacking and aggregating bucketed integer rows."""

import numpy as np
import pytest

from forecourt.llm.parcels import unpack_in_chunks, pack_parcels, summed, unpack_parcels


@pytest.mark.parametrize("n_rows", [0, 1, 50_000])
def test_round_trip_preserves_values_and_buckets(n_rows):
    rows = np.random.default_rng(0).integers(-(2**63), 2**63, (3, n_rows))
    packed = pack_parcels(rows, rows[0] % 2 * 70_000, ordered=1)
    actual = [
        (bucket, *row)
        for i, bucket in enumerate(packed["bucket"].to_pylist())
        for row in unpack_parcels([packed.slice(i, 1)], 4).T.tolist()
    ]
    assert sorted(actual) == sorted(
        (row[0] % 2 * 70_000, *row, 0) for row in rows.T.tolist()
    )


def test_large_bucket_is_unpacked_in_chunks():
    rows = np.arange(1_000_000)[None]
    chunks = list(unpack_in_chunks([pack_parcels(rows, np.zeros_like(rows[0]))], 1))
    assert max(chunk.size for chunk in chunks) < 200_000
    assert np.array_equal(np.hstack(chunks), rows)


def test_sums_are_exact_and_distinguish_swapped_keys():
    rows = np.array([[1, -2, 2**60], [-2, 1, 5], [1, -2, 1], [1, 1, 7]]).T
    assert sorted(summed(rows, 2).T.tolist()) == [
        [-2, 1, 5],
        [1, -2, 2**60 + 1],
        [1, 1, 7],
    ]
    assert summed(rows[:, :0], 2).shape == (3, 0)
