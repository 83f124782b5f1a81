"""Tests for the bitmap anti join used to read tables with too many changed keys to broadcast."""

from collections import Counter

import pytest

from forecourt.operators import joins
from forecourt.schemas import BIGINT, build_schema
from forecourt.sources.catalogue import Namespace
from forecourt.sources.tables import DELETED, KeyedTable
from tests.support import collect_as_dict, values


@pytest.mark.parametrize("n_unwanted", [0, 300, 10**12])
def test_bitmap_anti_join_matches_left_anti_join_at_any_size(
    strained_spark, n_unwanted
):
    key_exprs = ["nullif(id % 50, 7) AS one", "string(nullif(id % 23, 3)) AS other"]
    left_df = strained_spark.range(3000).selectExpr("id % 2 AS value", *key_exprs)
    right_df = strained_spark.range(0, 1500, 5).selectExpr(*key_exprs)
    query = joins.bitmap_anti_join_sql(
        "{rows}", "{unwanted}", ["one", "other"], n_unwanted
    )
    actual_df = strained_spark.sql(query, rows=left_df, unwanted=right_df)
    expected_df = left_df.join(right_df, ["one", "other"], "left_anti")
    assert Counter(values(actual_df)) == Counter(values(expected_df, *left_df.columns))


def test_table_and_view_use_bitmap_anti_join_after_large_upserts(
    strained_spark, tmp_path, capsys
):
    spark = strained_spark
    namespace = Namespace(strained_spark, tmp_path)
    namespace.create_if_absent()
    schema = build_schema(key=BIGINT, value=BIGINT)
    table = KeyedTable(
        spark, tmp_path / "t", schema, ["key"], namespace=namespace, view="{}.t"
    )
    table.replace(spark.range(1000).selectExpr("id AS key", "0 AS value"))
    expected = dict.fromkeys(range(1000), 0)
    for value, keys in enumerate([range(500, 250_000), range(0, 900, 3)], 1):
        changes_df = spark.range(keys.start, keys.stop, keys.step)
        deleted_expr = f"id % 10 = {value} AS {DELETED}"
        table.upsert(
            changes_df.selectExpr("id AS key", f"{value} AS value", deleted_expr)
        )
        expected |= {key: None if key % 10 == value else value for key in keys}
        for df in (table.read(), spark.newSession().table(table.view)):
            df.explain()
            plan = capsys.readouterr().out
            assert "bit_or" in plan and ("Window" in plan) == (value > 1)
            actual = collect_as_dict(df, "key", "value")
            assert actual == {k: v for k, v in expected.items() if v is not None}
