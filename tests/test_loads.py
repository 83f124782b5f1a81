"""Test raw loads on real files: ordering, atomicity, archiving and crash recovery."""

from decimal import Decimal

import pytest

from forecourt.plans.archive import compact_drops, read_submitted_records
from forecourt.plans.loads import load_listings, load_weather, stage_listings_load
from forecourt.plans.recovery import invalid_drops, invalid_drops_folder, recover_inbox
from forecourt.plans.refresh import DropFolders
from forecourt.plans.replay import deliver_drops
from forecourt.sources.warehouse import listings_table
from tests.support import (
    at,
    make_weather_payload,
    drop,
    list_file_names,
    make_dataframe,
    collect_as_dict,
    write_raw_files,
    make_csv_record,
    values,
)


class LoadEnvironment:
    """An inbox, an archive and a listings table that is reopened on every access."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.inbox = root / "in box"
        self.archive = root / "archive"

    @property
    def table(self):
        return listings_table(self.spark, self.root / "listings")

    def load(self, hour, files=None):
        write_raw_files(self.inbox, files or {})
        return load_listings(self.table, self.inbox, self.archive, at(hour))

    def stage(self, hour, files):
        write_raw_files(self.inbox, files)
        return stage_listings_load(self.table, self.inbox, self.archive, at(hour))[1]

    def stored(self, column="price_sek"):
        return collect_as_dict(self.table.read(), "listing_id", column)


@pytest.fixture
def site(spark, tmp_path):
    return LoadEnvironment(spark, tmp_path)


def test_missing_inbox_creates_empty_table(site):
    report = load_listings(site.table, site.inbox, site.archive)
    assert (report.succeeded, report.inputs, report.rows_submitted) == (True, 0, 0)
    assert site.table.exists() and site.stored() == {}


def test_deduplication_prefers_latest_load_then_greatest_file_name(site):
    older_record = make_csv_record("A", 2, listing_ts="2020-01-01T00:00:00Z")
    files = {
        "y.csv": drop(make_csv_record("A", 1), make_csv_record("B", 1)),
        "z 1+2%.csv": drop(older_record),
    }
    report = site.load(1, files)
    assert (report.inputs, report.rows_submitted) == (2, 3)
    assert site.stored("source_file") == {"A": "z 1+2%.csv", "B": "y.csv"}
    site.load(2, {"a.csv": drop(make_csv_record("A", 3)), "header only.csv": drop()})
    assert site.stored() == {"A": 3, "B": 1}
    assert site.stored("ingested_at") == {"A": at(2), "B": at(1)}
    assert list_file_names(site.inbox) == [] and len(list_file_names(site.archive)) == 4


def test_invalid_file_aborts_load_without_archiving(spark, site):
    site.load(1, {"a.csv": drop(make_csv_record("A", 1))})
    report = site.load(
        2,
        {
            "b.csv": drop(make_csv_record("A", 2)),
            "c.csv": drop(make_csv_record("B", "")),
        },
    )
    assert (report.succeeded, report.faulty_inputs, report.rows_submitted) == (
        False,
        1,
        0,
    )
    assert site.stored() == {"A": 1}
    assert (list_file_names(site.inbox), list_file_names(site.archive)) == (
        ["b.csv", "c.csv"],
        ["a.csv"],
    )
    receipt = spark.read.parquet(report.receipt)
    assert collect_as_dict(receipt, "file_name", "verdict") == {
        "b.csv": "sound",
        "c.csv": "value",
    }


def test_load_ignores_non_csv_files_and_allows_reused_file_names(site):
    site.load(1, {"a.csv": drop(make_csv_record("A", 1)), "a.csv.tmp": "half a fi"})
    site.load(1, {"a.csv": drop(make_csv_record("A", 2))})
    assert site.stored() == {"A": 2}
    assert (
        list_file_names(site.inbox) == ["a.csv.tmp"]
        and len(list_file_names(site.archive)) == 2
    )


def test_crash_before_publish_neither_exposes_nor_loses_data(site):
    site.stage(1, {"a.csv": drop(make_csv_record("A", 1))})
    assert site.stored() == {} and list_file_names(site.archive) == []
    assert site.load(2).rows_submitted == 1
    assert site.stored() == {"A": 1} and list_file_names(site.archive) == ["a.csv"]


def test_crash_during_archiving_does_not_restore_superseded_row(site):
    files = {
        "a.csv": drop(make_csv_record("A", 1)),
        "b.csv": drop(make_csv_record("A", 2)),
    }
    site.table.publish(site.stage(1, files))
    site.archive.mkdir()
    (site.inbox / "b.csv").rename(site.archive / "b.csv")
    assert site.load(2).inputs == 0
    assert site.stored() == {"A": 2} and list_file_names(site.archive) == [
        "a.csv",
        "b.csv",
    ]


def test_file_replaced_after_read_is_loaded_before_archiving(site):
    site.table.publish(site.stage(1, {"a.csv": drop(make_csv_record("A", 1))}))
    assert site.load(2, {"a.csv": drop(make_csv_record("B", 22))}).rows_submitted == 1
    assert site.stored() == {"A": 1, "B": 22}


def test_recovery_clears_inbox_without_overwriting_newer_load(warehouse, tmp_path):
    inbox = tmp_path / "in [box]"
    archive = tmp_path / "archive"
    deliveries = {
        1: {"a.csv": drop(make_csv_record("A", 1))},
        2: {
            "b.csv": drop(*(make_csv_record(listing_id, 2) for listing_id in "ABC")),
            "torn.csv": drop("D,"),
        },
        3: {"c.csv": drop(make_csv_record("B", 3))},
    }
    for hour, files in deliveries.items():
        write_raw_files(delivery_dir := inbox / f"20260302_0{hour}0000", files)
        load_listings(warehouse.listings, delivery_dir, archive, at(hour))
    changes = recover_inbox(warehouse, DropFolders(inbox, archive))
    assert collect_as_dict(changes, "listing_id", "change_type") == {
        "A": "update",
        "C": "insert",
    }
    assert collect_as_dict(warehouse.listings.read(), "listing_id", "price_sek") == {
        "A": 2,
        "B": 3,
        "C": 2,
    }
    assert values(invalid_drops(warehouse).read()) == [("torn.csv", at(2), "layout")]
    assert list_file_names(inbox) == [] and list_file_names(
        invalid_drops_folder(warehouse)
    ) == ["torn.csv"]
    version = warehouse.listings.version()
    assert recover_inbox(warehouse, DropFolders(inbox, archive)).isEmpty()
    assert warehouse.listings.version() == version


def responses(spark, **payloads):
    rows = [
        {"location": location, "payload": payload}
        for location, payload in payloads.items()
    ]
    return make_dataframe(spark, "weather_payloads", rows)


def test_weather_load_upserts_fetched_hours_including_nulls(spark, warehouse):
    load_weather(
        warehouse.weather,
        responses(spark, A=make_weather_payload([0, 1], precipitation=[1, 2])),
        at(0),
    )
    for _ in range(2):
        second_batch = responses(
            spark, A=make_weather_payload([1, 2], precipitation=[None, 0.5])
        )
        assert load_weather(warehouse.weather, second_batch, at(9)).rows_submitted == 2
        stored_df = warehouse.weather.read()
        assert sorted(values(stored_df, "ts_hour", "precipitation", "ingested_at")) == [
            (at(0), 1, at(0)),
            (at(1), None, at(9)),
            (at(2), Decimal("0.5"), at(9)),
        ]


def test_invalid_or_duplicate_response_aborts_weather_load(spark, warehouse):
    valid_df = responses(spark, A=make_weather_payload([0]))
    for batch in (
        responses(spark, A=make_weather_payload([0]), B="<html>"),
        valid_df.union(valid_df),
    ):
        report = load_weather(warehouse.weather, batch)
        assert (report.succeeded, report.rows_submitted) == (False, 0)
    assert warehouse.weather.exists() and warehouse.weather.read().isEmpty()


def test_archive_compaction_is_incremental(spark, site, tmp_path):
    table_path = str(tmp_path / "records")
    site.load(1, {"a.csv": drop(make_csv_record("A"), make_csv_record("B"))})
    compact_drops(spark, site.archive, table_path)
    site.load(30, {"a.csv": drop(make_csv_record("A"))})
    compact_drops(spark, site.archive, table_path)
    assert sorted(
        values(read_submitted_records(spark, table_path), "run_date", "listing_id")
    ) == [
        (at(1).date(), "A"),
        (at(1).date(), "B"),
        (at(30).date(), "A"),
    ]
    assert (tmp_path / "records" / "run_date=2026-03-03").is_dir()


def test_replay_rejects_path_traversal_in_file_name(spark, site):
    traversal_df = make_dataframe(
        spark, "listing_drops", [{"file_name": "../../a.csv", "content": ""}]
    )
    with pytest.raises(Exception, match="Not a plain folder and file name"):
        deliver_drops(traversal_df, site.inbox)
    assert list_file_names(site.root) == []
