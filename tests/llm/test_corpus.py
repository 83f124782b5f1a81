"""Tests for joining results back to documents when they are too large to broadcast."""

import re

import pytest

from forecourt.llm import corpus
from forecourt.llm.licence_texts import STANDARD_TEMPLATES
from forecourt.llm.licences import scan_licences
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.tiling import detect_contamination
from tests.llm.texts import sort_rows, generate_text, table

PASSAGE = generate_text(60, "passage")
(_, LICENCE), *_ = STANDARD_TEMPLATES
ROWS = [
    (1, PASSAGE),
    (1, LICENCE),
    (2, None),
    (3, generate_text(60, 3)),
    *[(None, PASSAGE)] * 2,
]


def leaks(documents):
    benchmark = table(documents.sparkSession, [PASSAGE]).toDF("item_id", "text")
    return detect_contamination(documents, benchmark)


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.parametrize(
    ("operator", "needs_texts"),
    [(leaks, False), (scan_licences, False), (remove_repeats, True)],
)
def test_merge_join_matches_broadcast_join_and_shuffles_text_only_when_needed(
    spark, monkeypatch, capsys, operator, needs_texts
):
    documents = table(spark, ROWS)
    broadcast_rows = sort_rows(operator(documents).collect())
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    merge_join_df = operator(documents)
    shuffled_columns = get_shuffled_columns(merge_join_df, capsys)
    assert (
        "text_hash" in shuffled_columns and ("text" in shuffled_columns) == needs_texts
    )
    assert sort_rows(merge_join_df.collect()) == broadcast_rows
