"""What tasks need to work on a batch of texts as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches of the given sizes begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive stretches: which stretch it is in, and its place there."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges whose sizes add up to at most `limit` plus that of their last element."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*cuts.tolist(), len(sizes)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows into about `n_bytes` of `text`, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(sizes, n_bytes):
            yield batch.slice(start, end - start)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut wherever the integer column `key` changes, each piece with its key."""
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            yield keys[start], batch.slice(start, end - start)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The values as one list for each stretch between `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The reverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The 64-bit little-endian number that starts at each byte, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def index_in_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in a sorted array, or the array's length if it isn't there."""
    places = np.searchsorted(ordered, values)
    if len(ordered):
        places[ordered.take(places, mode="clip") != values] = len(ordered)
    return places


def _hash_byte_runs(
    texts: pa.Array, word_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(texts)
    inside = word_bytes.take(data)
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    before[bounds] = after[bounds] = False
    starts = np.flatnonzero(inside > before[:-1])
    ends = np.flatnonzero(inside > after[1:]) + 1

    n_chunks = (ends - starts + 7) >> 3
    word, chunk = expand_sizes(n_chunks)
    at = starts[word] + 8 * chunk
    left = (ends[word] - at).view(np.uint64)
    chunks = mix64(
        (sliding_uint64(data)[at] << (64 - 8 * np.minimum(left, 8)))
        + left * GOLDEN_RATIO_64
    )
    return np.add.reduceat(chunks, sizes_to_offsets(n_chunks)[:-1]), np.searchsorted(
        starts, bounds
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased run between white space, and each text's bounds."""
    return _hash_byte_runs(pc.utf8_lower(texts), _NOT_SPACE)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `hashed_tokens` for runs of letters and digits, so that punctuation doesn't count."""
    plain = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _hash_byte_runs(plain, _ALPHANUMERIC)
