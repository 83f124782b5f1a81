"""Tests for keyed table upserts, deletes, version publishing and compaction."""

from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from forecourt.schemas import BIGINT, build_schema
from forecourt.sources import tables
from forecourt.sources.tables import DELETED, KeyedTable
from tests.support import collect_as_dict, settings


@pytest.fixture
def reopen(spark, tmp_path):
    schema = build_schema(key=BIGINT, value=BIGINT)
    return lambda: KeyedTable(spark, tmp_path / "a table", schema, ["key"])


def make_key_value_df(spark, data, deleted=()):
    values_sql = ", ".join(
        f"({key}, {value}, {key in deleted})" for key, value in data.items()
    )
    return spark.sql(f"FROM VALUES {values_sql} AS t(key, value, {DELETED})")


def collect_key_values(df):
    return collect_as_dict(df, "key", "value")


def test_create_if_absent_preserves_existing_rows(spark, reopen):
    table = reopen()
    assert not table.exists()
    table.create_if_absent()
    assert table.exists() and collect_key_values(table.read()) == {}
    table.upsert(make_key_value_df(spark, {1: 1}))
    reopen().create_if_absent()
    assert collect_key_values(reopen().read()) == {1: 1}


def test_reads_have_snapshot_isolation(spark, reopen):
    table = reopen()
    table.replace(make_key_value_df(spark, {1: 1, 2: 2}))
    before_upsert_df = table.read()
    table.upsert(make_key_value_df(spark, {1: 0, 2: 20, 3: 30}, deleted=[1]))
    assert (
        collect_key_values(before_upsert_df)
        == collect_key_values(table.read(1))
        == {1: 1, 2: 2}
    )
    assert collect_key_values(table.read()) == {2: 20, 3: 30}


def test_staged_write_is_invisible_until_published(spark, reopen):
    table = reopen()
    table.replace(make_key_value_df(spark, {1: 1}))
    staged_version = table.stage(make_key_value_df(spark, {1: 2}))
    assert collect_key_values(reopen().read()) == {1: 1}
    table.publish(staged_version)
    assert collect_key_values(reopen().read()) == {1: 2}


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_leaves_table_unchanged(spark, reopen, write):
    reopen().replace(make_key_value_df(spark, {1: 1}))
    value_expr = "if(id = 49, raise_error('lost'), 0) AS value"
    failing_df = spark.range(50).selectExpr("id AS key", value_expr)
    with pytest.raises(PySparkException, match="lost"):
        write(reopen(), failing_df)
    assert collect_key_values(reopen().read()) == {1: 1}


def test_rows_are_looked_up_by_key_in_any_version(spark, reopen):
    table = reopen()
    table.replace(make_key_value_df(spark, {1: 1, 2: 2, 3: 3, 4: 4}))
    table.upsert(make_key_value_df(spark, {1: 0, 2: 20, 5: 50}, deleted=[1]))
    table.upsert(make_key_value_df(spark, {2: 200, 6: 600}))
    keys_df = make_key_value_df(spark, dict.fromkeys([1, 2, 3, 5, 7], 0)).select("key")
    assert [
        collect_key_values(table.rows_with(keys_df, version))
        for version in (1, 2, None)
    ] == [
        {1: 1, 2: 2, 3: 3},
        {2: 20, 3: 3, 5: 50},
        {2: 200, 3: 3, 5: 50},
    ]


def test_branch_and_source_table_writes_are_isolated(spark, reopen, tmp_path):
    source = reopen()
    for value in range(4):
        source.upsert(make_key_value_df(spark, {1: value, 2: value}))
    branch = KeyedTable(spark, tmp_path / "branch", source.schema, source.keys)
    branch.branch_from(source)
    branch.upsert(make_key_value_df(spark, {1: 10}))
    source.upsert(make_key_value_df(spark, {2: 20}))
    assert (collect_key_values(branch.read()), collect_key_values(source.read())) == (
        {1: 10, 2: 3},
        {1: 3, 2: 20},
    )


def test_referenced_folders_are_not_reported_unused_via_symlink(
    spark, reopen, tmp_path
):
    table = reopen()
    table.replace(make_key_value_df(spark, {1: 1}))
    (tmp_path / "link").symlink_to(tmp_path / "a table")
    assert (
        KeyedTable(spark, tmp_path / "link", table.schema, table.keys).unused_folders(1)
        == []
    )


def test_compacted_table_is_readable_after_catalog_entry_is_dropped(spark, reopen):
    reopen().replace(make_key_value_df(spark, {key: key for key in range(40)}))
    reopen().compact()
    for entry in spark.catalog.listTables(pattern="forecourt_snapshot_*"):
        spark.sql(f"DROP TABLE {entry.name}")
    reopen().upsert(make_key_value_df(spark, {7: 70}))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_key_values(reopen().read()) == {
            key: key for key in range(40)
        } | {7: 70}


def test_conflicting_concurrent_write_is_rejected(spark, reopen):
    slow_writer, fast_writer = reopen(), reopen()
    staged_version = slow_writer.stage(make_key_value_df(spark, {1: 1}))
    fast_writer.upsert(make_key_value_df(spark, {1: 2}))
    with pytest.raises(FileExistsError):
        slow_writer.publish(staged_version)
    assert collect_key_values(slow_writer.read()) == {1: 2}


@pytest.mark.parametrize("snapshot_rows", [5, 50_000])
def test_repeated_upserts_and_compactions_match_reference_dict(
    spark, reopen, monkeypatch, snapshot_rows
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    rng, expected = Random(0), {key: key for key in range(snapshot_rows)}
    reopen().replace(spark.range(snapshot_rows).selectExpr("id AS key", "id AS value"))
    initial_version = reopen().version()
    for step in range(7):
        batch = dict.fromkeys(rng.sample(range(-4, 4), 4), step)
        deleted = rng.sample(list(batch), 1)
        reopen().upsert(make_key_value_df(spark, batch, deleted).coalesce(1))
        assert reopen().version().write == "upsert"
        reopen().fold_changes()
        expected = {
            key: value
            for key, value in (expected | batch).items()
            if key not in deleted
        }
        assert collect_key_values(reopen().read()) == expected
    table = reopen()
    assert len(table.version().change_sets) < 3
    assert (table.version().snapshot == initial_version.snapshot) == (snapshot_rows > 5)
    assert (
        len(table.upserts_between(initial_version.number, table.version().number)) == 7
    )
    table.compact()
    assert (
        not table.version().change_sets and collect_key_values(table.read()) == expected
    )


def test_row_counts_for_successive_upserts_read_snapshot_once(
    spark, reopen, monkeypatch
):
    table = reopen()
    table.replace(make_key_value_df(spark, {1: 1, 2: 2}))
    for batch in ({2: 0, 3: 0}, {1: 0, 3: 1}, {3: 2, 4: 0, 5: 0}):
        table.upsert(make_key_value_df(spark, batch))
    monkeypatch.setattr(table, "_snapshot", Mock(wraps=table._snapshot))
    assert table.sizes([1, 2, 2, 3, 4]) == [2, 3, 3, 3, 5]
    assert table._snapshot.call_count == 1


def test_row_counts_are_correct_across_deletes_and_compaction(spark, reopen):
    table = reopen()
    table.create_if_absent()
    table.upsert(make_key_value_df(spark, {1: 1, 2: 2}))
    table.upsert(make_key_value_df(spark, {3: 3}))
    table.upsert(make_key_value_df(spark, {1: 0, 9: 0}, deleted=[1, 9]))
    table.compact()
    table.upsert(make_key_value_df(spark, {1: 1, 2: 0}))
    assert table.sizes(range(1, 7)) == [0, 2, 3, 2, 2, 3]
