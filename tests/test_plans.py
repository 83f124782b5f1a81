"""Test physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest

from forecourt.learning import price_levels
from forecourt.learning.fair_prices import price_estimates
from forecourt.operators.checks import repeated_values
from forecourt.operators.sizing import prepare_join_side, never_broadcast
from forecourt.plans.merges import fact_as_of_run, upsert_listings
from forecourt.plans.models import fact_listings_weather_hourly
from forecourt.plans.upkeep import Backlog, refresh_fact_incrementally
from forecourt.quality.deliveries import flatten_weather_payloads
from forecourt.reports.dashboard import dashboard_latest_rows
from forecourt.reports.estimates import (
    approx_frequent_offers,
    listing_sample_by_location,
)
from forecourt.reports.market import cheapest_listings
from forecourt.session import new_scratch_path, materialize
from forecourt.sources.datasets import read_table
from forecourt.sources.drops import typed_records
from forecourt.sources.inbox import read_csv_files
from forecourt.sources.responses import parse_responses
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.tagging import find_stale_tagged_records
from tests.support import drop, make_dataframe, write_raw_files, make_csv_record


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_exchanges(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def test_fact_shuffles_each_side_once_and_prunes_listing_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(fact_listings_weather_hourly(spark, sample_dir))
    assert count_exchanges(plan) == 2
    assert "partial_sum" in plan and "Broadcast" not in plan
    assert (
        "struct<listing_ts:timestamp,location:string,price_sek:decimal(24,6)>" in plan
    )


def test_side_too_large_to_hash_uses_sort_merge_join(spark, plan_of):
    large_df = spark.range(10**12)
    assert "SortMergeJoin" in plan_of(
        spark.range(5).join(never_broadcast(large_df), "id", "left")
    )


def test_dashboard_pushes_down_location_filter_and_avoids_global_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(dashboard_latest_rows(spark, sample_dir))
    assert len(re.findall(r"PushedFilters: .*In\(location", plan)) == 2
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job", [fact_as_of_run, cheapest_listings, listing_sample_by_location]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, sample_dir)))


@pytest.mark.parametrize(
    ("parse", "table"),
    [(typed_records, "listing_drops"), (parse_responses, "weather_payloads")],
)
def test_parsing_uses_no_python_udfs(spark, sample_dir, plan_of, parse, table):
    plan = plan_of(parse(read_table(spark, sample_dir, table)))
    assert not re.search("Python|Arrow|Pandas", plan)


def test_regular_csv_files_are_read_without_python_udfs_or_shuffles(
    spark, tmp_path, plan_of
):
    write_raw_files(tmp_path, {"a.csv": drop(make_csv_record("A"))})
    plan = plan_of(typed_records(read_csv_files(spark, tmp_path)))
    assert "binaryFile" in plan and not re.search("Python|Arrow|Pandas", plan)
    assert count_exchanges(plan) == 0


def find_scans_without_time_filter(plan, column):
    scans = [
        scan for scan in plan.split("\n\n") if re.search(f"ReadSchema.*{column}", scan)
    ]
    assert scans
    return [scan for scan in scans if "GreaterThanOrEqual(ts_hour" not in scan]


def test_incremental_refresh_scans_weather_and_fact_for_affected_days_only(
    spark, warehouse, plan_of
):
    for code in (1, 2):
        refresh_fact_incrementally(warehouse)
        warehouse.listings.upsert(
            make_dataframe(spark, "vehicle_listings", [{"price_sek": code}])
        )
        warehouse.weather.upsert(
            make_dataframe(spark, "weather_hourly", [{"weather_code": code}])
        )
    plan = plan_of(Backlog.of(warehouse).fact_changes())
    change_set_path = warehouse.weather.version().change_sets[-1].path
    assert all(
        change_set_path in scan
        for scan in find_scans_without_time_filter(plan, "weather_code")
    )


def test_small_listing_change_set_uses_bucket_pruning(spark, warehouse, plan_of):
    warehouse.listings.upsert(make_dataframe(spark, "vehicle_listings", [{}]))
    warehouse.listings.compact()
    refresh_fact_incrementally(warehouse)
    warehouse.listings.upsert(
        make_dataframe(spark, "vehicle_listings", [{"price_sek": 1}])
    )
    assert "SelectedBucketsCount: 1 out of" in plan_of(
        Backlog.of(warehouse).total_shifts()
    )


def test_stale_record_lookup_pushes_down_event_and_load_time_filters(spark, plan_of):
    readings = make_dataframe(spark, "weather_updates", [{}])
    plan = plan_of(find_stale_tagged_records(materialize(readings), readings))
    assert (
        not find_scans_without_time_filter(plan, "run_ts")
        and "GreaterThanOrEqual(run_ts" in plan
    )


def test_price_estimation_does_not_shuffle_listings(
    strained_spark, awkward_dir, plan_of
):
    assert count_exchanges(plan_of(price_estimates(strained_spark, awkward_dir))) == 0


def test_sketches_are_merged_in_two_stages(spark, sample_dir, plan_of):
    plan = plan_of(approx_frequent_offers(spark, sample_dir))
    shuffles = re.findall(r"Arguments: (hashpartitioning|SinglePartition)", plan)
    assert shuffles[0] == "hashpartitioning" and "partial_approx_top_k_combine" in plan


def test_price_level_iteration_uses_bucketed_scans(
    strained_spark, monkeypatch, plan_of
):
    original_with_response = price_levels.with_response
    plans = []

    def record_plan(*tables):
        plans.append(plan_of(original_with_response(*tables)))
        return original_with_response(*tables)

    monkeypatch.setattr(price_levels, "with_response", record_plan)
    price_levels.estimate_price_levels(
        make_dataframe(strained_spark, "vehicle_listings", [{}])
    )
    assert plans[0].count("Bucketed: true") == 2


def test_second_json_parse_is_conditional(spark, sample_dir, plan_of):
    plan = plan_of(flatten_weather_payloads(spark, sample_dir))
    assert re.findall(r"(THEN )?from_json\(", plan) == ["", "THEN "]


def test_upsert_does_not_rewrite_existing_files(spark, sample_dir):
    files = upsert_listings(spark, sample_dir).inputFiles()
    assert any("vehicle_listings.parquet" in path for path in files)


def test_compacted_snapshot_is_not_shuffled_on_bucket_key(
    strained_spark, awkward_dir, plan_of
):
    listings = Warehouse.starting_from(strained_spark, awkward_dir).listings
    listings.compact()
    assert count_exchanges(plan_of(repeated_values(listings.read(), "listing_id"))) == 0
    listings.upsert(make_dataframe(strained_spark, "vehicle_listings", [{}]))
    plan = plan_of(listings.read())
    assert count_exchanges(plan) == 1 and "Bucketed: true" in plan


def test_high_row_count_prevents_broadcast_regardless_of_byte_size(spark, plan_of):
    def get_join_plan(n_rows):
        return plan_of(
            spark.range(5).join(prepare_join_side(spark.range(5), n_rows), "id", "left")
        )

    assert "BroadcastHashJoin" in get_join_plan(5)
    assert "Broadcast" not in get_join_plan(
        1_000_001
    ) and "SortMergeJoin" in get_join_plan(10**12)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
