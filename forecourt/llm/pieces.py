"""SentencePiece encoding and decoding of a corpus.

Each task splits a batch of texts into boundary-marked words, segments each distinct word once with
the shared-prefix search in `piece_model`, and reassembles the token ids in the original word order.
Only the model file is broadcast, and no shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    chunk_ranges,
    slice_text_batches,
)
from forecourt.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel, is_bpe_model

_SLICE_BYTES = 3 << 20
_WORD_CACHE_SIZE = 400_000


class PieceCodec:
    """Converts between Arrow arrays of texts and lists of token ids."""

    def __init__(self, model_file: bytes, is_bpe: bool):
        self.model = model = PieceModel(model_file, is_bpe)
        self.spellings = pa.array(model.spellings, pa.large_binary())
        self.marks_start = model.file.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        # A character that appears in no piece, such as a newline, also acts as a word boundary.
        self.stands_alone = np.zeros(256, bool)
        if model.byte_ids:
            self.stands_alone[
                list(set(range(128)) - set("".join(model.ids).encode()))
            ] = True
        self._forget()

    def _forget(self) -> None:
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalised = self.model.file.normalize(texts.fill_null("").to_pylist())
        data, text_offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        delimiter_offsets = np.flatnonzero(self.stands_alone[data])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = True
        is_boundary[delimiter_offsets] = is_boundary[delimiter_offsets + 1] = (
            is_boundary[text_offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, word_offsets).view(
            pa.large_string()
        ), np.searchsorted(word_offsets, text_offsets)

    def _places_of(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, segmenting and caching any missing words."""
        if (
            len(self.known_words) > _WORD_CACHE_SIZE
            or self.known_ids.nbytes > 8 * _SLICE_BYTES
        ):
            self._forget()
        cache_indices = (
            pc.index_in(unique_words, self.known_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(unique_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self.known_words) + np.arange(len(misses))
        ids, offsets = self.model.segment(unique_words.take(misses).to_pylist())
        new_id_lists = to_list_array(pa.array(ids, pa.int32()), np.array(offsets))
        self.known_words = pa.concat_arrays(
            [self.known_words, unique_words.take(misses)]
        )
        self.known_ids = pa.concat_arrays([self.known_ids, new_id_lists])
        return cache_indices

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null texts produce empty lists."""
        words, text_offsets = self._marked_words(texts)
        encoded_words = words.dictionary_encode()
        cache_indices = self._places_of(encoded_words.dictionary)
        ids_per_word = self.known_ids.take(
            cache_indices[encoded_words.indices.to_numpy()]
        )
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null lists produce empty strings."""
        id_lists = id_lists.fill_null(pa.scalar([], id_lists.type))
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.spellings))
        data, byte_offsets = flatten_bytes(
            self.spellings.take(np.where(is_valid, ids, self.model.file.unk_id()))
        )
        list_offsets = id_lists.offsets.to_numpy()
        texts = unflatten_bytes(
            data, byte_offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        dummy_prefix = b" " * self.marks_start
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in texts
            ],
            "string",
        )


def _broadcast_model(spark: SparkSession, model_path: str):
    with open(model_path, "rb") as source:
        model_file = source.read()
    return spark.sparkContext.broadcast((model_file, is_bpe_model(model_file)))


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Tokenise each full text, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    `model_path` is a `.model` file on the submitting machine. `round_trip` indicates whether
    decoding reproduces the text. It is false if the model's normaliser changed the text or the text
    contains the marker `▁` itself. Null text is treated as empty and has no tokens. Each input
    row produces one output row, even with a null or duplicate id. Other columns are ignored.
    """
    model_broadcast = _broadcast_model(documents.sparkSession, model_path)

    def encode(batches):
        codec = None
        for chunk in slice_text_batches(batches, _SLICE_BYTES):
            codec = codec or PieceCodec(*model_broadcast.value)
            ids = codec.encode(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast("int64"),
                    "round_trip": pc.equal(
                        codec.decode(ids), chunk["text"].fill_null("")
                    ),
                }
            )

    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    Null or empty lists produce empty text, and control ids are skipped. Unknown, null and
    out-of-range ids decode to ` ⁇ `, and invalid UTF-8 bytes become U+FFFD.
    """
    model_broadcast = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode(batches):
        codec = None
        for batch in batches:
            codec = codec or PieceCodec(*model_broadcast.value)
            token_counts = (
                pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            )
            for start, end in chunk_ranges(token_counts, _SLICE_BYTES):
                chunk = batch.slice(start, end - start)
                yield chunk.set_column(1, "text", codec.decode(chunk["token_ids"]))

    token_ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "token_ids")
    return token_ids_df.mapInArrow(decode, "doc_id long, text string")
