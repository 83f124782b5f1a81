"""Test text statistics against reference SQL and learned quality rules on held-out data."""

import re

import duckdb
import numpy as np

from forecourt.llm.decision_lists import Condition, DecisionList, learn_decision_list
from forecourt.llm.quality_rules import (
    filter_by_quality,
    evaluate_quality,
    learn_quality_rules,
)
from forecourt.llm.quality_rules_sql import TEXT_STATISTICS_SQL
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    sort_rows,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

NO_RULES = DecisionList(())


def test_statistics_match_hand_computed_values(spark):
    texts = ["a b c d a b c", "x x x x", "x x x", "é#\n\né#\n \n \né#\r\n<|>", None]
    actual = collect_by_id(evaluate_quality(table(spark, texts), NO_RULES))
    expected = [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (4, 9, 6, 1, 0),
        (0, 0, 0, 0, 0),
    ]
    assert [actual[doc_id][1:6] for doc_id in range(5)] == expected


def test_base_rule_threshold_boundaries(spark):
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    texts = [
        generate_text(49, 0),
        generate_text(50, 0),
        half_repeated,
        half_repeated.replace(generate_text(30, 2), generate_text(29, 2)),
    ]
    actual = collect_by_id(evaluate_quality(table(spark, texts), NO_RULES))
    assert [actual[doc_id].kept for doc_id in range(4)] == [False, True, True, False]


def test_statistics_match_reference_sql(spark, sample_dir):
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    documents = sample.union(
        table(spark, [(-1 - i, row[1]) for i, row in enumerate(EDGE_CASE_ROWS)])
    )
    expected = (
        duckdb.connect()
        .register("documents", documents.toArrow())
        .sql(TEXT_STATISTICS_SQL)
    )
    actual = evaluate_quality(documents, NO_RULES).drop("kept", "rule")
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())


def test_sequential_covering_recovers_noisy_disjunction_and_ignores_pure_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_labels = (features[:, 0] > 0.8) | (features[:, 1] > 0.6) & (
        features[:, 2] <= 0.3
    )
    noise = rng.random(6000) < 0.05
    model = learn_decision_list("abc", features[:3000], (true_labels ^ noise)[:3000])
    held_out = np.rec.fromarrays(features[3000:].T, names=list("abc"))
    rule_matches = [
        np.all([condition.holds(held_out) for condition in rule], axis=0)
        for rule in model.rules
    ]
    assert (
        np.mean(np.any(rule_matches, axis=0) == true_labels[3000:]) > 0.98
        and len(model.rules) <= 4
    )
    assert learn_decision_list("abc", features, noise) == NO_RULES


def test_reports_first_matching_rule(spark):
    is_long = Condition("word_count", True, 55.0)
    is_uppercase = Condition("capital_share", True, 0.5)
    texts = [
        generate_text(60, 1).upper(),
        generate_text(52, 1).upper(),
        generate_text(60, 1),
    ]
    actual = collect_by_id(
        evaluate_quality(
            table(spark, texts),
            DecisionList(((is_long, is_uppercase), (is_uppercase,))),
        )
    )
    assert [actual[doc_id].rule for doc_id in range(3)] == [
        f"{is_long} AND {is_uppercase}",
        str(is_uppercase),
        None,
    ]


def test_learned_rules_predict_held_out_labels(spark, larger_dir):
    documents, labels = (
        spark.read.parquet(f"{larger_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        documents, labels.filter("doc_id % 4 > 0"), training_rows=1500
    )
    held_out = labels.filter("doc_id % 4 = 0")
    predictions = evaluate_quality(documents.join(held_out, "doc_id"), rules).filter(
        "NOT base_failed"
    )
    accuracy = predictions.join(held_out, "doc_id").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy.first()[0] > 0.97
    plan = get_executed_plan(filter_by_quality(documents, rules))
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_handles_edge_case_rows_and_labels_and_empty_inputs(spark):
    documents = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    empty_df = table(spark, [])
    label_rows = [(1, 0), (4, None), (5, 0), (5, 1), (None, 0), (99, 0)]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    assert (
        learn_quality_rules(documents, labels)
        == learn_quality_rules(empty_df, labels)
        == NO_RULES
    )
    assert learn_quality_rules(documents, labels.limit(0)) == NO_RULES
    assert evaluate_quality(documents, NO_RULES).count() == len(EDGE_CASE_ROWS)
    filtered_df = filter_by_quality(documents, NO_RULES)
    assert filtered_df.columns == documents.columns
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        EDGE_CASE_ROWS[3:8]
    )
    assert filter_by_quality(empty_df, NO_RULES).count() == 0
