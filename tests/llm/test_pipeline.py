"""End-to-end tests for the corpus pipeline, with each stage's output feeding the next."""

from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from forecourt.llm import corpus
from forecourt.llm.queries import get_piece_model_path
from forecourt.session import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    sort_rows,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_each_stage_filters_or_transforms_expected_documents(spark, tmp_path):
    # The card number is synthetic.
    card = "4111111111111111"
    benchmark_text = generate_text(30, "leak")
    clean_text = generate_text(3000, "clean")
    texts = [
        clean_text,
        "too short",
        clean_text,
        f"{clean_text} more",
        f"{generate_text(90, 1)} {benchmark_text}",
    ]
    texts += [
        f"{generate_text(90, 2)} {card}",
        generate_text(90, 3).replace(" ", "$$$ "),
    ]
    labelled = [
        generate_text(90, -n).replace(" ", " " if n % 2 else "### ")
        for n in range(100, 160)
    ]
    table(spark, [*texts, *enumerate(labelled, 100)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = spark.range(100, 160).selectExpr("id AS doc_id", "id % 2 AS quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, [benchmark_text]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    processor = SentencePieceProcessor(model_file=get_piece_model_path())
    actual = {
        row.doc_id: processor.decode(row.token_ids)
        for row in run(spark, str(tmp_path)).collect()
    }
    assert sorted(actual) == [0, 5, *range(101, 160, 2)]
    assert actual[0] == clean_text
    assert (
        actual[5][:-16] == texts[5][:-16]
        and actual[5][-16:].isdigit()
        and card not in actual[5]
    )


def test_handles_edge_case_rows_and_conflicting_columns_without_broadcast(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    documents = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    ids_by_stage = [
        [4, 5, 5, 5, None],
        [1, 4, 5, 5, 6, 7, None],
        *[[doc_id for doc_id, _ in EDGE_CASE_ROWS]] * 3,
    ]
    for (name, stage), expected in zip(STAGES, ids_by_stage):
        result = stage(spark, documents, sample_dir)
        assert "Broadcast" not in get_executed_plan(result)
        assert result.columns == documents.columns or name == STAGES[-1][0]
        assert sort_rows(materialize(result).select("doc_id").collect()) == sort_rows(
            zip(expected)
        )


def test_empty_input_yields_empty_output(spark, sample_dir):
    documents = table(spark, [])
    for _, stage in STAGES:
        documents = materialize(stage(spark, documents, sample_dir))
    assert documents.count() == 0
