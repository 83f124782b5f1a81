"""Tests that listing slices are valued in batches, without the vehicle name columns."""

from operator import length_hint
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from forecourt.reports import comparables
from forecourt.reports.comparables_sql import COMPARABLES_SQL
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_dataframe,
    run_sql,
    write_dataset,
)


@pytest.mark.parametrize("at_once", [1, 7, 60])
@pytest.mark.parametrize("priced_share", [0.1, 0.9])
def test_slice_valuations_are_computed_incrementally(
    monkeypatch, tmp_path, at_once, priced_share
):
    monkeypatch.setattr(comparables, "_LISTINGS_AT_ONCE", at_once)
    rng = Random(at_once)
    rows = [
        {
            "listing_id": str(listing_id),
            "vehicle_year": rng.choices([1, 2, 3], [60, 1, 40])[0],
            "mileage_km": rng.choice(
                [500, rng.randrange(0, 1000, 100), rng.randrange(1000)]
            ),
            "price_sek": listing_id * (rng.random() < priced_share),
        }
        for listing_id in range(1, 801)
    ]
    listings = make_arrow_table("vehicle_listings", rows)
    columns = {
        "kind": listings["vehicle_year"].cast(pa.int64()),
        "km": listings["mileage_km"].cast(pa.int64()),
        "km_fraction": pa.repeat(0, len(rows)),
        "listing_id": listings["listing_id"],
        "price_sek": listings["price_sek"],
        "price": pc.round(listings["price_sek"].cast(pa.float64())),
        "is_own": pa.repeat(True, len(rows)),
    }
    sort_keys = [(name, "ascending") for name in ("kind", "km", "listing_id")]
    input_batches = iter(pa.table(columns).sort_by(sort_keys).to_batches(at_once))
    output_batches = comparables._compute_slice_valuations(
        comparables.NUM_COMPARABLES, input_batches
    )
    first_batch = next(filter(len, output_batches))
    assert length_hint(input_batches) * at_once > len(rows) / 2
    expected = run_sql(COMPARABLES_SQL, write_dataset(tmp_path, vehicle_listings=rows))
    assert_same_table(pa.Table.from_batches([first_batch, *output_batches]), expected)


def test_distinguishes_long_model_names_with_common_prefix(spark, tmp_path):
    rows = [
        {"listing_id": str(n), "model": "x" * 2000 + str(n % 3), "mileage_km": n}
        for n in range(40)
    ]
    actual_df = comparables.with_comparables(
        make_dataframe(spark, "vehicle_listings", rows)
    )
    expected = run_sql(COMPARABLES_SQL, write_dataset(tmp_path, vehicle_listings=rows))
    assert_same_table(actual_df.toArrow(), expected)
