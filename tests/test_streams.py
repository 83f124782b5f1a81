"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import time
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plans import recovery
from forecourt.plans.refresh import DropFolders
from forecourt.plans.replay import deliver_drops
from forecourt.quality.deliveries_sql import (
    FILE_VALIDATION_SQL,
    RESPONSE_VALIDATION_SQL,
)
from forecourt.sources.datasets import read_table, read_table_stream
from forecourt.sources.storage import get_table_path
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import (
    feeds,
    feeds_sql,
    monitors,
    monitors_sql,
    tagging,
    watcher,
)
from forecourt.streaming.running import drain
from forecourt.streaming.tagging_sql import TAGGED_RECORDS_SQL
from forecourt.streaming.watcher_sql import DRAINED_FACT_SQL
from tests.awkward import RUNS
from tests.support import (
    add_parquet_file,
    make_arrow_table,
    assert_same_table,
    at,
    drop,
    list_file_names,
    make_dataframe,
    collect_as_dict,
    write_raw_files,
    make_csv_record,
    run_sql,
    values,
)

FEED_TABLES = ["listing_updates", "weather_updates"]


@contextmanager
def stopped_after(max_publishes):
    """Inject and expect a stream failure right after `max_publishes` versions are published."""
    original_publish = KeyedTable.publish
    call_counter = count(1)

    def publish_and_fail_at_limit(table, version):
        call_number = next(call_counter)
        if call_number <= max_publishes:
            original_publish(table, version)
        if call_number >= max_publishes:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "publish", publish_and_fail_at_limit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


class ShuffledFeeds:
    """Delivers a dataset's feeds in three random batches, restarting the stream for each."""

    def __init__(self, spark, data_dir, root):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root

    @property
    def warehouse(self):
        return Warehouse.starting_from(
            self.spark, self.data_dir, self.root / "warehouse"
        )

    def run(self, job, names, stops=(1, 1)):
        """Run `job` on each batch of the feeds in `names`.

        For each batch after the first, `stops` gives the number of table versions to publish
        before injecting a failure and restarting the job. `None` injects no failure.
        """
        for batch_index, fail_after in enumerate([None, *stops]):
            for name in names:
                table = pq.read_table(get_table_path(self.data_dir, name))
                row_order = np.random.default_rng(0).permutation(table.num_rows)
                add_parquet_file(self.root, name, table.take(row_order[batch_index::3]))
            input_streams = [
                read_table_stream(self.spark, self.root, name) for name in names
            ]
            if fail_after:
                with stopped_after(fail_after):
                    drain(job(*input_streams, self.warehouse))
            queries = job(*input_streams, self.warehouse)
            drain(*(queries if isinstance(queries, list) else [queries]))

    def assert_gives(self, actual_df, expected_sql):
        assert_same_table(actual_df.toArrow(), run_sql(expected_sql, self.data_dir))


@pytest.fixture
def shuffled(spark, awkward_dir, tmp_path):
    return ShuffledFeeds(spark, awkward_dir, tmp_path)


def test_records_are_routed_exactly_once(shuffled):
    shuffled.run(monitors.route_records, ["listing_updates"], stops=(None, None))
    statuses_df = monitors.read_record_statuses(shuffled.warehouse)
    shuffled.assert_gives(statuses_df, monitors_sql.RECORD_STATUSES_SQL)


def test_routing_is_idempotent_when_checkpoint_commit_is_lost(
    spark, warehouse, tmp_path
):
    add_parquet_file(
        tmp_path, "listing_updates", make_arrow_table("listing_updates", [{}, {}])
    )
    stream_df = read_table_stream(spark, tmp_path, "listing_updates")
    drain(*monitors.route_records(stream_df, warehouse))
    for commit_file in list(tmp_path.glob("warehouse/checkpoints/*/commits/*")):
        commit_file.unlink()
    drain(*monitors.route_records(stream_df, warehouse))
    assert monitors.read_record_statuses(warehouse).count() == 1


def test_arrivals_are_counted_exactly_once(shuffled):
    shuffled.run(monitors.count_arrivals, ["listing_updates"])
    arrivals_table = monitors.open_arrivals_table(shuffled.warehouse)
    shuffled.assert_gives(arrivals_table.read(), monitors_sql.HOURLY_ARRIVALS_SQL)


def test_price_windows_include_late_records(shuffled):
    shuffled.run(monitors.follow_prices, ["listing_updates"])
    windows_table = monitors.open_price_windows_table(shuffled.warehouse)
    shuffled.assert_gives(windows_table.read(), monitors_sql.PRICE_WINDOWS_SQL)


def test_price_cut_alerts_match_batch_query(shuffled):
    def start_alerts_query(stream_df, warehouse):
        return monitors.watch_price_cuts(
            stream_df, warehouse.listings.read(), warehouse
        )

    shuffled.run(start_alerts_query, ["listing_updates"])
    alerts_table = monitors.open_alerts_table(shuffled.warehouse)
    shuffled.assert_gives(alerts_table.read(), monitors_sql.PRICE_CUT_ALERTS_SQL)


def test_alert_is_raised_updated_and_cleared(spark, warehouse, tmp_path):
    listings_df = make_dataframe(spark, "vehicle_listings", [{"price_sek": 100}])
    for hour, (price, expected) in enumerate(
        [(95, {"A": 0.05}), (50, {"A": 0.5}), (95.000001, {})]
    ):
        update = {"price_sek": price, "run_ts": at(hour)}
        add_parquet_file(
            tmp_path, "listing_updates", make_arrow_table("listing_updates", [update])
        )
        stream_df = read_table_stream(spark, tmp_path, "listing_updates")
        drain(monitors.watch_price_cuts(stream_df, listings_df, warehouse))
        active_alerts_df = monitors.open_alerts_table(warehouse).read()
        assert collect_as_dict(active_alerts_df, "listing_id", "cut_share") == expected


def test_stale_weather_fetch_does_not_overwrite_newer_data(shuffled):
    shuffled.run(feeds.keep_weather_current, ["weather_payloads"], stops=(1, 2))
    shuffled.assert_gives(
        shuffled.warehouse.weather.read(), feeds_sql.CURRENT_WEATHER_SQL
    )
    shuffled.assert_gives(
        feeds.open_quarantine_table(shuffled.warehouse)
        .read()
        .select("location", "run_ts", "verdict"),
        f"SELECT location, run_ts, verdict FROM ({RESPONSE_VALIDATION_SQL}) WHERE verdict != 'sound'",
    )


def test_batch_of_newer_runs_is_merged_without_table_lookup(
    spark, warehouse, monkeypatch
):
    def merge_batch(*hours):
        rows = [
            {"listing_id": str(i), "run_ts": at(hour)} for i, hour in enumerate(hours)
        ]
        feeds.merge_listing_batch(
            warehouse, make_dataframe(spark, "listing_updates", rows)
        )

    with monkeypatch.context() as patch:
        patch.delattr(feeds, "lookup")
        merge_batch(1, 2)
        merge_batch(5, 3)
    merge_batch(4, 4, 4)
    ingested_at_by_id = collect_as_dict(
        warehouse.listings.read(), "listing_id", "ingested_at"
    )
    assert ingested_at_by_id == {"0": at(5), "1": at(4), "2": at(4)}


def test_stale_record_is_ignored_in_warehouse_branch(spark, warehouse):
    warehouse.create_raw_tables()
    feeds.merge_listing_batch(
        warehouse, make_dataframe(spark, "listing_updates", [{"run_ts": at(2)}])
    )
    branch = Warehouse.starting_from(spark, warehouse.root)
    feeds.merge_listing_batch(
        branch, make_dataframe(spark, "listing_updates", [{"run_ts": at(1)}])
    )
    assert collect_as_dict(branch.listings.read(), "listing_id", "ingested_at") == {
        "A": at(2)
    }


def test_fact_table_recovers_from_failures_between_table_writes(shuffled):
    shuffled.run(feeds.keep_fact_current, FEED_TABLES, stops=(1, 3))
    shuffled.assert_gives(shuffled.warehouse.fact.read(), feeds_sql.CURRENT_FACT_SQL)
    assert shuffled.warehouse.fact.version().change_sets


def test_late_weather_fetch_retags_stored_records(shuffled):
    shuffled.run(tagging.tag_with_known_weather, FEED_TABLES, stops=(1, 2))
    shuffled.assert_gives(
        tagging.open_tagged_table(shuffled.warehouse).read(), TAGGED_RECORDS_SQL
    )


def test_watcher_ingests_out_of_order_files_and_routes_by_verdict(
    spark, shuffled, tmp_path
):
    data_dir = shuffled.data_dir
    warehouse = shuffled.warehouse
    drops_df = read_table(spark, data_dir, "listing_drops")
    load_responses = watcher.make_saved_response_loader(
        read_table(spark, data_dir, "weather_payloads")
    )
    folders = DropFolders(tmp_path / "inbox", tmp_path / "archive")

    deliver_drops(drops_df.filter(drops_df.run_ts >= RUNS[3]), folders.inbox)
    with stopped_after(3):
        watcher.drain_inbox(warehouse, folders, load_responses)
    assert list_file_names(folders.archive) == []
    watcher.drain_inbox(shuffled.warehouse, folders, load_responses)
    deliver_drops(drops_df.filter(drops_df.run_ts < RUNS[3]), folders.inbox)
    watcher.drain_inbox(shuffled.warehouse, folders, load_responses)

    shuffled.assert_gives(warehouse.fact.read(), DRAINED_FACT_SQL)
    validation_results = run_sql(FILE_VALIDATION_SQL, data_dir).to_pylist()
    for folder, verdicts in (
        (folders.inbox, ["ignored"]),
        (folders.archive, ["sound"]),
        (recovery.invalid_drops_folder(warehouse), ["layout", "value", "repeat"]),
    ):
        expected = [
            row["file_name"] for row in validation_results if row["verdict"] in verdicts
        ]
        assert list_file_names(folder) == sorted(expected)
    shuffled.assert_gives(
        recovery.invalid_drops(warehouse).read(),
        f"SELECT file_name, run_ts, verdict FROM ({FILE_VALIDATION_SQL})"
        " WHERE verdict NOT IN ('sound', 'ignored')",
    )


def test_redelivered_file_overwrites_data_despite_older_mtime(
    spark, warehouse, tmp_path
):
    folders = DropFolders(tmp_path / "inbox", tmp_path / "archive")
    folders.inbox.mkdir()
    load_responses = watcher.make_saved_response_loader(
        make_dataframe(spark, "weather_payloads", [])
    )
    query = watcher.watch_inbox(warehouse, folders, load_responses, poll_seconds=0.2)
    try:
        for price in (1, 2):
            write_raw_files(tmp_path, {"a.csv": drop(make_csv_record("A", price))})
            os.utime(tmp_path / "a.csv", (at(-price).timestamp(),) * 2)
            (tmp_path / "a.csv").rename(folders.inbox / "a.csv")
            deadline = time.monotonic() + 120
            while (
                list_file_names(folders.inbox)
                and query.isActive
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            assert collect_as_dict(
                warehouse.fact.read(), "listings_cnt", "avg_price_sek"
            ) == {1: price}
    finally:
        query.stop()


def test_retried_batch_reuses_files_and_timestamp_and_breaks_ties_by_max_file_name(
    spark, warehouse, tmp_path
):
    def raise_connection_error(_):
        raise ConnectionError

    folders = DropFolders(tmp_path / "inbox", tmp_path / "archive")
    write_raw_files(
        folders.inbox,
        {
            "z.csv": drop(make_csv_record("A"), make_csv_record("B")),
            "y.csv": drop(make_csv_record("A")),
        },
    )
    os.utime(folders.inbox / "z.csv", (0, 0))
    with pytest.raises(StreamingQueryException):
        watcher.drain_inbox(warehouse, folders, raise_connection_error)
    (batch_ts,) = {
        run_ts
        for (run_ts,) in values(
            watcher.open_inbox_batches_table(warehouse).read(), "run_ts"
        )
    }
    write_raw_files(folders.inbox, {"a.csv": drop(make_csv_record("B"))})
    load_responses = watcher.make_saved_response_loader(
        make_dataframe(spark, "weather_payloads", [])
    )
    watcher.drain_inbox(Warehouse(spark, warehouse.root), folders, load_responses)
    listing_a, listing_b = sorted(
        values(warehouse.listings.read(), "listing_id", "source_file", "ingested_at")
    )
    assert (
        listing_a == ("A", "z.csv", batch_ts)
        and listing_b[1] == "a.csv"
        and listing_b[2] > batch_ts
    )


def test_starting_stream_does_not_modify_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    monitors.stream_hourly_arrivals(spark, empty_dir)
    assert spark.conf.getAll == original_conf
