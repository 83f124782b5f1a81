"""Test staging views, the quality gate, and incremental and full refreshes of the fact table."""

import shutil
from decimal import Decimal

import pytest

from forecourt.plans import models
from forecourt.plans.merges import (
    fact_as_of_run,
    merge_listing_updates,
    merge_weather_updates,
    rejected_listings,
    rejected_readings,
)
from forecourt.plans.refresh import DropFolders, load_feeds, refresh_warehouse
from forecourt.plans.upkeep import apply_listing_updates, refresh_fact_incrementally
from forecourt.quality.gate import quality_gate
from forecourt.sources.datasets import read_table
from forecourt.sources.tables import DELETED, ConstraintError
from forecourt.sources.warehouse import FACT_TABLE_NAME, Warehouse, open_fact_table
from tests.awkward import RUNS
from tests.support import (
    assert_same_table,
    at,
    make_weather_payload,
    drop,
    make_dataframe,
    collect_as_dict,
    write_raw_files,
    make_csv_record,
    values,
    write_dataset,
)


def listings(spark, *rows):
    return make_dataframe(spark, "vehicle_listings", rows)


def assert_fact_is_current(warehouse):
    staged_df = models.stage_listings(warehouse.listings.read())
    rebuilt_df = models.build_fact(
        staged_df, models.stage_weather(warehouse.weather.read())
    )
    assert_same_table(
        warehouse.fact.read().toArrow(), rebuilt_df.drop("price_sum_sek").toArrow()
    )


def test_fact_matches_hand_computed_values(spark, tmp_path):
    offers = [
        ("Alvermo", 1, 1),
        ("Alvermo", 1.5, 1),
        ("Alvermo", 1.99, 2),
        ("Alvermo", 2, -4),
    ]
    data_dir = write_dataset(
        tmp_path,
        vehicle_listings=[
            {
                "listing_id": str(n),
                "location": location,
                "listing_ts": at(hour),
                "price_sek": price,
            }
            for n, (location, hour, price) in enumerate([*offers, ("alvermo", 1, 9)])
        ],
        weather_hourly=[
            {"ts_hour": at(hour), "temperature_2m": -1.5} for hour in (1, 2.5, 3)
        ],
    )
    assert sorted(values(models.refresh_models(spark, data_dir))) == [
        ("Alvermo", at(1), 3, 4 / 3, Decimal("-1.5"), 0, 10, 3),
        ("Alvermo", at(2), 1, -4, None, None, None, None),
        ("alvermo", at(1), 1, 9, None, None, None, None),
    ]


def test_published_versions_are_visible_to_other_sessions_via_catalog(spark, tmp_path):
    models.register_tables_and_views(Warehouse(spark, tmp_path, "shop"))
    reader = spark.newSession()
    writer = Warehouse(spark.newSession(), tmp_path)
    assert reader.table("shop_raw.vehicle_listings").isEmpty()
    writer.weather.upsert(
        make_dataframe(writer.spark, "weather_hourly", [{"ts_hour": at(1.5)}])
    )
    assert values(reader.table("shop.stg_weather_hourly"), "ts_hour") == [(at(1.5),)]
    for hour in range(4):
        writer.listings.upsert(listings(writer.spark, {"listing_ts": at(hour + 0.5)}))
        assert values(reader.table("shop.stg_vehicle_listings"), "ts_hour") == [
            (at(hour),)
        ]
        if not hour:
            writer.listings.compact()

    sandbox = Warehouse.starting_from(spark, str(tmp_path))
    sandbox.listings.upsert(listings(spark, {"listing_id": "only on trial"}))
    for warehouse in (writer, sandbox):
        models.rebuild_models(warehouse)
    assert values(
        reader.table(f"shop.{FACT_TABLE_NAME}"), "ts_hour", "listings_cnt"
    ) == [(at(3), 1)]
    assert reader.table("shop.stg_vehicle_listings").count() == 1
    for root, name in ((tmp_path / "elsewhere", "shop"), (tmp_path, "renamed")):
        with pytest.raises(ValueError, match="shop"):
            models.register_tables_and_views(Warehouse(spark, root, name))


@pytest.mark.parametrize(
    "rows", [[{"listing_id": None}], [{"make": None}], [{}, {"price_sek": 1}]]
)
def test_constraint_violation_leaves_table_unchanged(spark, warehouse, tmp_path, rows):
    table = warehouse.listings
    invalid_df = listings(spark, {"listing_id": "fine"}, *rows)
    table.upsert(listings(spark, {"listing_id": ""}))
    invalid_df.write.parquet(path := str(tmp_path / "rows"))
    for write, source in (
        (table.upsert, invalid_df),
        (table.replace, invalid_df),
        (table.adopt, path),
    ):
        with pytest.raises(ConstraintError):
            write(source)
    assert values(table.read(), "listing_id") == [("",)]


@pytest.mark.parametrize("incremental", [False, True])
def test_failed_quality_checks_preserve_previous_fact(spark, tmp_path, incremental):
    ids = ["a", "a", "a", None, None, ""]
    data_dir = write_dataset(
        tmp_path, vehicle_listings=[{"listing_id": listing_id} for listing_id in ids]
    )
    warehouse = Warehouse.starting_from(spark, data_dir)
    models.rebuild_fact(warehouse)
    write_raw_files(tmp_path / "inbox", {"a.csv": drop(make_csv_record("new"))})
    folders = DropFolders(tmp_path / "inbox", tmp_path / "archive")
    responses = make_dataframe(spark, "weather_payloads", [])
    build = refresh_warehouse(
        warehouse, folders, lambda _: responses, None, incremental
    ).models
    failure_counts = {
        check["check_name"]: check["failures"] for check in build.failed_checks
    }
    assert failure_counts == {"not_null": 2, "unique": 1}
    assert values(warehouse.fact.read(), "listings_cnt") == [(6,)]


def test_quality_gate_rebuilds_only_when_pending_updates_are_valid(spark, tmp_path):
    fact_path = str(tmp_path / "fact")
    valid_dir = write_dataset(
        tmp_path / "clean", listing_updates=[{}], weather_updates=[{}]
    )
    null_timestamp_dir = write_dataset(
        tmp_path / "untimed", weather_updates=[{"ts_hour": None}]
    )
    assert values(quality_gate(spark, valid_dir, fact_path), "passed") == [(True,)] * 4
    assert values(quality_gate(spark, null_timestamp_dir, fact_path), "failures") == [
        (0,),
        (0,),
        (0,),
        (1,),
    ]
    assert values(
        open_fact_table(spark, fact_path).read(), "listings_cnt", "weather_code"
    ) == [(1, 3)]


def test_merge_is_idempotent_and_deduplicates_rejected_rows(spark, awkward_dir):
    warehouse = Warehouse.starting_from(spark, awkward_dir)
    listing_updates = read_table(spark, awkward_dir, "listing_updates")
    weather_updates = read_table(spark, awkward_dir, "weather_updates")
    reject_tables = rejected_listings(warehouse), rejected_readings(warehouse)
    states = []
    for _ in range(2):
        merge_listing_updates(warehouse, listing_updates)
        merge_weather_updates(warehouse, weather_updates)
        states.append(
            [
                t.read().toArrow()
                for t in (*reject_tables, warehouse.listings, warehouse.weather)
            ]
        )
    for first, second in zip(*states):
        assert_same_table(second, first)
    assert_same_table(
        states[0][0], listing_updates.subtract(listing_updates.dropna()).toArrow()
    )
    assert_same_table(
        states[0][1], weather_updates.filter("ts_hour IS NULL").distinct().toArrow()
    )


def test_as_of_query_before_first_load_returns_initial_fact(spark, awkward_dir):
    assert_same_table(
        fact_as_of_run(spark, awkward_dir, at(0)).toArrow(),
        models.fact_listings_weather_hourly(spark, awkward_dir).toArrow(),
    )


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir):
    warehouse = Warehouse.starting_from(spark, awkward_dir)
    refresh_fact_incrementally(warehouse)
    snapshot = warehouse.fact.version().snapshot
    listing_updates = read_table(spark, awkward_dir, "listing_updates")
    weather_updates = read_table(spark, awkward_dir, "weather_updates")
    for runs in (RUNS[:1], RUNS[1:4]):
        for run_ts in runs:
            merge_listing_updates(
                warehouse, listing_updates.filter(listing_updates.run_ts == run_ts)
            )
            merge_weather_updates(
                warehouse, weather_updates.filter(weather_updates.run_ts == run_ts)
            )
        warehouse.listings.compact()
        refresh_fact_incrementally(warehouse)
        assert_fact_is_current(warehouse)
    for table, location in (
        (warehouse.listings, "Brintuna"),
        (warehouse.weather, "Alvermo"),
    ):
        to_delete_df = table.read().filter(f"location = '{location}'")
        table.upsert(to_delete_df.selectExpr("*", f"true AS {DELETED}"))
    for _ in range(2):
        refresh_fact_incrementally(warehouse)
        assert_fact_is_current(warehouse)
    assert warehouse.fact.version().snapshot == snapshot


def test_incremental_refresh_succeeds_after_deleting_unused_folders(spark, warehouse):
    for price in range(1, 6):
        warehouse.listings.upsert(listings(spark, {"price_sek": price}))
        warehouse.listings.compact()
        if price < 4:
            refresh_fact_incrementally(warehouse)
    warehouse.listings.stage(listings(spark, {"price_sek": 0}))
    unused_folders = warehouse.unused_folders(kept_versions=1)
    assert len(unused_folders) == 6
    for folder in unused_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    refresh_fact_incrementally(warehouse)
    assert values(warehouse.fact.read(), "listings_cnt", "avg_price_sek") == [(1, 5)]


def test_replacing_raw_table_forces_rebuild(spark, warehouse):
    for price in (1, 2):
        warehouse.listings.replace(listings(spark, {"price_sek": price}))
        refresh_fact_incrementally(warehouse)
        assert values(warehouse.fact.read(), "avg_price_sek") == [(price,)]


def test_listing_hour_change_deletes_old_fact_row_and_joins_new_weather(
    spark, warehouse
):
    warehouse.listings.upsert(listings(spark, {}))
    warehouse.weather.upsert(
        make_dataframe(spark, "weather_hourly", [{"ts_hour": at(5)}])
    )
    updates = make_dataframe(spark, "listing_updates", [{"listing_ts": at(5)}])
    changes = apply_listing_updates(warehouse, updates)
    assert collect_as_dict(changes, "ts_hour", "change_type") == {
        at(0): "delete",
        at(5): "insert",
    }
    assert values(warehouse.fact.read(), "ts_hour", "weather_code") == [(at(5), 3)]
    assert apply_listing_updates(warehouse, updates).isEmpty()


@pytest.mark.parametrize("incremental", [False, True])
def test_failed_fetch_preserves_new_listings_and_previous_fact(
    spark, warehouse, tmp_path, incremental
):
    def refresh(listing_id, status):
        write_raw_files(
            tmp_path / "inbox", {"a.csv": drop(make_csv_record(listing_id))}
        )
        response_rows = [
            {
                "payload": make_weather_payload([0], weather_code=[status]),
                "http_status": status,
            }
        ]
        folders = DropFolders(tmp_path / "inbox", tmp_path / "archive")
        responses = make_dataframe(spark, "weather_payloads", response_rows)
        report = refresh_warehouse(
            warehouse, folders, lambda _: responses, None, incremental
        )
        return report.succeeded, values(
            warehouse.fact.read(), "listings_cnt", "weather_code"
        )

    assert refresh("A", 200) == (True, [(1, 200)])
    assert refresh("B", 503) == (False, [(1, 200)])
    assert refresh("C", 201) == (True, [(3, 201)])


def test_weather_feed_error_does_not_block_listings_load(warehouse, tmp_path):
    def raise_connection_error(_):
        raise ConnectionError

    write_raw_files(tmp_path / "inbox", {"a.csv": drop(make_csv_record("A"))})
    with pytest.raises(ConnectionError):
        load_feeds(
            warehouse,
            DropFolders(tmp_path / "inbox", tmp_path / "archive"),
            raise_connection_error,
        )
    assert warehouse.listings.read().count() == 1
