"""Tests for version history when the set of updated IDs is too large to broadcast."""

from forecourt.plans.history import build_version_history
from forecourt.sources.datasets import read_table
from tests.support import at, make_dataframe, values, write_dataset


def test_existing_listings_are_scanned_and_shuffled_once(
    strained_spark, tmp_path, capsys
):
    existing_listings = [
        {"listing_id": listing_id} for listing_id in ("A", "B", "twice", "twice")
    ]
    data_dir = write_dataset(tmp_path, vehicle_listings=existing_listings)
    updates = [{"run_ts": at(1)}, {"run_ts": at(2), "price_sek": 1}]
    history_df = build_version_history(
        read_table(strained_spark, data_dir, "vehicle_listings"),
        make_dataframe(strained_spark, "listing_updates", updates),
    )
    history_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert sorted(
        values(history_df, "listing_id", "version_no", "valid_from", "valid_to")
    ) == [
        ("A", 1, at(0), at(2)),
        ("A", 2, at(2), None),
        ("B", 1, at(0), None),
        *[("twice", 1, at(0), None)] * 2,
    ]
