"""Tests that trie-based tokenisation produces the same token IDs as SentencePiece."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forecourt.llm.piece_model import PieceModel, is_bpe_model
from forecourt.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from forecourt.llm.queries import document_tokens, get_piece_model_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(get_piece_model_path()).read_bytes()


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(model_file, is_bpe_model(model_file))


def override_model_type(model_proto, model_type):
    """Change only the model type by appending a protobuf field that overrides the earlier one."""
    return model_proto + bytes([0x12, 2, 0x18, model_type])


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\r;=-aeinrst", max_size=60), min_size=1, max_size=5
    )
)
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_highest_scoring_segmentation(model_file):
    unigram_proto = override_model_type(model_file, 1)
    model = PieceModel(unigram_proto, is_bpe_model(unigram_proto))

    def compute_best_score(word):
        prefixes = (
            word[:end] for end in range(1, len(word) + 1) if word[:end] in model.scores
        )
        return max(
            (
                model.scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = sorted(set(generate_text(300, 1).split()))
    ids, offsets = model.segment(words)
    for word, start, end in zip(words, offsets, offsets[1:]):
        pieces = model.file.id_to_piece(ids[start:end])
        assert "".join(pieces) == word and sum(
            map(model.scores.get, pieces)
        ) == compute_best_score(word)


def test_each_trie_node_is_scored_once(model_file):
    model, calls = PieceModel(model_file, True), []
    original_step = model.step
    model.step = lambda *args: calls.append(args) or original_step(*args)
    model.segment(["▁car", "▁card", "▁cards", "▁care", "▁dog"])
    assert len(calls) == len("▁cards" + "e" + "dog")


def test_rejects_unsupported_model_type(model_file):
    with pytest.raises(ValueError, match="unigram and BPE"):
        is_bpe_model(override_model_type(model_file, 3))


def test_edge_case_rows_round_trip(spark, library):
    encoded_df = encode_pieces(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), get_piece_model_path()
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (*row, len(row[1]), True) for row in expected
    )
    decoded_df = decode_pieces(
        encoded_df.selectExpr("*", "1 AS text"), get_piece_model_path()
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert encode_pieces(table(spark, []), get_piece_model_path()).count() == 0


def test_decodes_edge_case_token_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, []),
        (2, [1, *word_ids, 2]),
        (3, [*word_ids, None, 10**6]),
        (4, [lead_byte_id]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    texts = [
        row.text
        for row in sorted(decode_pieces(encoded_df, get_piece_model_path()).collect())
    ]
    assert texts == ["", "", "word", "word ⁇  ⁇ ", "�"]


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, library):
    actual = collect_by_id(document_tokens(spark, sample_dir))
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        assert actual[row.doc_id].token_ids == library.encode(row.text)
        assert actual[row.doc_id].round_trip
