"""Split texts into short segments so that segments with an identical byte window share an anchor.

A window's *anchor* is its minimizer, the smallest hash of its byte n-grams, so it depends only on
the window's content (Schleimer, Wilkerson and Aiken, 2003). A *segment* is a run of consecutive
windows with the same anchor. Every window of every text belongs to exactly one segment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    unflatten_bytes,
    sliding_uint64,
    expand_sizes,
    flatten_bytes,
)

_WINDOW_BATCH_SIZE = 1 << 15


def _gram_bytes(window_bytes: int) -> int:
    """Choose an n-gram size that makes chance matches rare but lets many windows share each one."""
    return max(size for size in (8, 16, 32) if size == 8 or 2 * size <= window_bytes)


def _compute_anchors(data: np.ndarray, window_bytes: int) -> np.ndarray:
    gram_bytes = _gram_bytes(window_bytes)
    hashes = sliding_uint64(data)[:-7] * GOLDEN_RATIO_64
    size = 8
    while size < gram_bytes:
        hashes ^= hashes >> 29
        hashes = (hashes[:-size] * GOLDEN_RATIO_64 + hashes[size:]) * GOLDEN_RATIO_64
        size = 2 * size
    n_covered = 1
    n_grams = window_bytes - gram_bytes + 1
    while n_covered < n_grams:
        step = min(n_covered, n_grams - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def may_repeat_inside(
    data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Flag segments that may contain the same window twice, with no false negatives.

    All windows of a segment share its middle bytes, so a repeated window implies that those bytes
    recur at a small offset.
    """
    middle_starts = starts + n_windows - 1
    words = sliding_uint64(data)
    gram_bytes = _gram_bytes(window_bytes)
    may_repeat = np.zeros(len(starts), bool)
    longest_first = np.argsort(-n_windows)
    n_longer = np.searchsorted(-n_windows[longest_first], -np.arange(window_bytes))
    positions = middle_starts[longest_first]
    prefixes = words[positions]
    for shift in range(1, n_windows.max(initial=0)):
        matches = np.flatnonzero(
            words[positions[: n_longer[shift]] + shift] == prefixes[: n_longer[shift]]
        )
        for step in range(8, gram_bytes, 8):
            matches = matches[
                words[positions[matches] + step + shift]
                == words[positions[matches] + step]
            ]
        may_repeat[longest_first[matches]] = True
    return may_repeat


@dataclass(frozen=True)
class Segments:
    """A batch's segments, each with its `row`, `number` in that text and offset `at` in `data`."""

    data: np.ndarray
    text_bounds: np.ndarray
    window_bytes: int
    row: np.ndarray
    number: np.ndarray
    at: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def chosen(self, numbers: pa.ListArray) -> "Segments":
        """Select the segments whose number appears in their row's list in `numbers`."""
        rows = numbers.value_parent_indices().to_numpy().astype(np.int64)
        mask = np.isin(
            self.row << 32 | self.number, rows << 32 | numbers.flatten().to_numpy()
        )
        columns = self.row, self.number, self.at, self.n_windows, self.anchor
        return Segments(
            self.data,
            self.text_bounds,
            self.window_bytes,
            *(column[mask] for column in columns)
        )

    def starts(self) -> np.ndarray:
        """Return each segment's start offset within its text."""
        return self.at - self.text_bounds[self.row]

    def contents(self) -> pa.Array:
        """Return the bytes of each segment."""
        sizes = self.n_windows + self.window_bytes - 1
        view = memoryview(self.data)
        spans = map(slice, self.at.tolist(), (self.at + sizes).tolist())
        joined = np.frombuffer(b"".join(map(view.__getitem__, spans)), np.uint8)
        return unflatten_bytes(joined, sizes_to_offsets(sizes)).cast(pa.binary())


def split_into_segments(texts: pa.Array, window_bytes: int) -> Segments:
    """Split each text into ordered segments, each shorter than twice `window_bytes`."""
    data, bounds = flatten_bytes(texts)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[bounds] = True
    prev_anchor = np.zeros(1, np.uint64)
    for offset in range(0, len(data) - window_bytes + 1, _WINDOW_BATCH_SIZE):
        batch_anchors = _compute_anchors(
            data[offset : offset + _WINDOW_BATCH_SIZE + window_bytes - 1], window_bytes
        )
        anchor_changed = batch_anchors != np.concatenate(
            [prev_anchor, batch_anchors[:-1]]
        )
        run_starts = np.flatnonzero(
            anchor_changed | is_text_start[offset : offset + len(batch_anchors)]
        )
        starts.append(offset + run_starts)
        anchors.append(batch_anchors[run_starts])
        prev_anchor = batch_anchors[-1:]

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)
    rows = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:], bounds[rows + 1] - window_bytes + 1
    )
    # The anchor stays constant throughout periodic text, so split long runs.
    max_windows = window_bytes - _gram_bytes(window_bytes) + 1
    run_idx, chunk_idx = expand_sizes(-(np.minimum(starts - ends, 0) // max_windows))
    segment_starts = starts[run_idx] + chunk_idx * max_windows
    segment_rows = rows[run_idx]
    numbers = expand_sizes(np.bincount(segment_rows))[1]
    n_windows = np.minimum(ends[run_idx] - segment_starts, max_windows)
    return Segments(
        data,
        bounds,
        window_bytes,
        segment_rows,
        numbers,
        segment_starts,
        n_windows,
        anchors[run_idx],
    )
