"""SentencePiece vocabulary loading and Viterbi segmentation of sorted words.

The best path to a position in a word depends only on the preceding characters. Sorted words are
the leaves of a trie in depth-first order, so they can share one stack of forward states: each word
pops the stack back to its common prefix with the previous word, then extends it with its suffix.

A unigram model scores a path by summing its pieces' log probabilities. BPE scores are merge ranks,
which cannot be meaningfully summed. For BPE, a transition is valid only if merging would leave the
two adjacent pieces intact, and exactly one path of valid transitions exists: the one BPE merging
produces (Berglund and van der Merwe, 2023). Both model types therefore yield the same token ids as
SentencePiece.
"""

from collections.abc import Iterator, Sequence
from math import inf

import sentencepiece

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER = 1, 2
_PIECE_TYPE = _MODEL_TYPE = 3
_USER_DEFINED = 4
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 400_000


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _iter_field_values(message: bytes, field_number: int) -> Iterator[int | bytes]:
    """Yield each value of a field in a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        value, offset = (
            _read_varint(message, offset)
            if tag & 7 in (0, 2)
            else ({1: 8, 5: 4}[tag & 7], offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        if tag >> 3 == field_number:
            yield value


def is_bpe_model(model_file: bytes) -> bool:
    """Return True for BPE and False for unigram. Raise ValueError for unsupported models."""
    trainer_spec = b"".join(_iter_field_values(model_file, _TRAINER))
    model_type = [_UNIGRAM, *_iter_field_values(trainer_spec, _MODEL_TYPE)][-1]
    piece_types = (
        _iter_field_values(piece, _PIECE_TYPE)
        for piece in _iter_field_values(model_file, _PIECES)
    )
    if model_type not in (_UNIGRAM, _BPE) or any(
        _USER_DEFINED in values for values in piece_types
    ):
        raise ValueError(
            "Only unigram and BPE models without user-defined pieces are supported."
        )
    return model_type == _BPE


class PieceModel:
    """Lookup tables for one model. SentencePiece is only used to load it and normalise text."""

    def __init__(self, model_file: bytes, is_bpe: bool):
        self.file = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_file
        )
        piece_ids = list(range(processor.get_piece_size()))
        self.ids, self.scores, self.byte_ids = {}, {}, {}
        self.spellings = [b""] * len(piece_ids)
        self.spellings[processor.unk_id()] = " ⁇ ".encode()
        for piece_id, piece in zip(piece_ids, processor.id_to_piece(piece_ids)):
            if processor.IsByte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                self.spellings[piece_id] = bytes.fromhex(piece[3:-1])
            elif not (
                processor.IsControl(piece_id)
                or processor.IsUnknown(piece_id)
                or processor.IsUnused(piece_id)
            ):
                self.ids[piece], self.scores[piece] = piece_id, processor.GetScore(
                    piece_id
                )
                self.spellings[piece_id] = piece.replace(
                    WORD_BOUNDARY_MARKER, " "
                ).encode()
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        ):
            raise ValueError("The model has pieces that reach across words.")

        # Map each piece suffix to itself if it is a complete piece, otherwise to an empty string.
        self.endings = {
            piece[start:]: "" for piece in self.ids for start in range(len(piece))
        }
        self.endings.update(zip(self.ids, self.ids))
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.step = self._merged_step if is_bpe else self._likeliest_step
        self._histories, self._pairs = {}, {}

    def _pieces_ending(self, word: str, end: int) -> list[str]:
        """Return the pieces ending at `end`, shortest first.

        The final character is always included, even if it is out of vocabulary.
        """
        pieces, suffixes = [word[end - 1]], self.endings
        for start in range(end - 2, -1, -1):
            if (piece := suffixes.get(word[start:end])) is None:
                break
            if piece:
                pieces.append(piece)
        return pieces

    def _likeliest_step(self, pieces: list[str], path: list) -> tuple[str, float]:
        best = None, -inf
        for piece in reversed(pieces):
            score = path[-len(piece)][1] + self.scores.get(piece, self.unknown_score)
            if score > best[1]:
                best = piece, score
        return best

    def _merged_step(self, pieces: list[str], path: list) -> tuple[str, float]:
        for piece in pieces[:0:-1]:
            pair = path[-len(piece)][0], piece
            if (is_valid := self._pairs.get(pair)) is None:
                is_valid = self._pairs[pair] = self._stay_apart(*pair)
            if is_valid:
                return piece, 0.0
        return pieces[0], 0.0

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per BPE step on `piece` alone."""
        if (history := self._histories.get(piece)) is None:
            history = self._histories.setdefault(piece, [])
            symbols = list(piece)
            while not history or history[-1][2] > -inf:
                scores = [
                    self.scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
                ] + [-inf]
                merge_index = scores.index(max(scores))
                history.append((symbols[0], symbols[-1], scores[merge_index]))
                symbols[merge_index : merge_index + 2] = [
                    "".join(symbols[merge_index : merge_index + 2])
                ]
        return history

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether running BPE on `left + right` yields exactly these two pieces."""
        right_history = self._history(right)
        if not left or right_history[-1][0] != right:
            return right_history[-1][0] == right
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self.scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def segment(self, words: Sequence[str]) -> tuple[list[int], list[int]]:
        """Tokenise sorted, boundary-marked `words` into a flat id list and per-word offsets."""
        ids, offsets = [], [0]
        # For each prefix of the current word, the last piece of its best path and the path's score.
        path, previous_word = [("", 0.0)], ""
        for word in words:
            if len(self._pairs) > _PAIR_CACHE_SIZE:
                self._pairs.clear()
            prefix_length = 0
            for char, previous_char in zip(word, previous_word):
                if char != previous_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                path.append(self.step(self._pieces_ending(word, end), path))
            ids += self._traced(path)
            offsets.append(len(ids))
            previous_word = word
        return ids, offsets

    def _traced(self, path: list) -> list[int]:
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][0]
            end -= len(piece)
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids += (self.byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self.file.unk_id()]:
                ids.append(self.file.unk_id())
        return ids[::-1]
