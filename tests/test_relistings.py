"""Tests that relisted vehicles are grouped without repeatedly shuffling the listings."""

from forecourt.reports import relistings
from tests.support import values, write_dataset


def test_clusters_listings_once_and_joins_only_linked_listings_to_groups(
    strained_spark, tmp_path, monkeypatch
):
    original_join = relistings.join_per_group
    joined_ids = []

    def spy_salted_join(df, *args):
        joined_ids.extend(values(df, "listing_id"))
        return original_join(df, *args, broadcast_bytes=0)

    monkeypatch.setattr(relistings, "join_per_group", spy_salted_join)
    mileages = {"A": 6350, "B": 6450, "C": 9000, "D": 20_000}
    rows = [
        {"listing_id": listing_id, "mileage_km": km}
        for listing_id, km in mileages.items()
    ]
    data_dir = write_dataset(tmp_path, vehicle_listings=rows)
    groups_df = relistings.relisted_vehicle_groups(strained_spark, data_dir)
    assert sorted(joined_ids) == [("A",), ("B",)]
    assert not any(
        "vehicle_listings.parquet" in path for path in groups_df.inputFiles()
    )
    actual = sorted(values(groups_df, "listing_id", "group_id", "group_size"))
    assert actual == [("A", "A", 2), ("B", "A", 2), ("C", "C", 1), ("D", "D", 1)]
