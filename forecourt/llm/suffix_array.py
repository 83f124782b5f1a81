"""Find maximal repeats in a set of byte strings using an enhanced suffix array.

Suffixes with a common prefix form a longest common prefix (LCP) interval, and these intervals nest
like suffix tree nodes. A single stack-based scan enumerates them (Abouelhoda, Kurtz and Ohlebusch,
2004). Each interval's prefix is right-maximal: it cannot be extended to the right in all
occurrences. If the preceding bytes are not all equal, it is also left-maximal, and therefore a
maximal repeat.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.arrays import sizes_to_offsets, expand_sizes, chunk_ranges

_OCCURRENCES_PER_BATCH = 500_000
_COMPARISON_BATCH_ROWS = 16_384


@dataclass(frozen=True)
class RepeatOccurrences:
    """All occurrences of a batch of repeats. Repeat i spans `bounds[i]:bounds[i + 1]`."""

    suffixes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def build_enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the given suffixes and each one's LCP length with its predecessor."""
    width = int(sizes.max())
    sort_keys = sliding_window_view(np.pad(data, (0, width + 4)), width + 4)[starts]
    sort_keys *= np.arange(width + 4, dtype=np.int32) < sizes.astype(np.int32)[:, None]
    # Append the size as a tiebreaker so a suffix sorts before a longer one with trailing zeros.
    sort_keys[:, width:] = sizes.astype(">u4").view(np.uint8).reshape(-1, 4)
    suffix_array = np.argsort(sort_keys.view(f"S{width + 4}").ravel(), kind="stable")

    lcp = np.zeros(len(suffix_array), np.int64)
    for offset in range(1, len(suffix_array), _COMPARISON_BATCH_ROWS):
        indices = suffix_array[offset - 1 : offset + _COMPARISON_BATCH_ROWS]
        mismatches = np.diff(sort_keys[indices], axis=0) != 0
        mismatches[:, width] = True
        min_sizes = np.minimum(sizes[indices[:-1]], sizes[indices[1:]])
        lcp[offset : offset + len(min_sizes)] = np.minimum(
            mismatches.argmax(axis=1), min_sizes
        )
    return suffix_array, lcp


def find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return a (prefix length, first index, last index) row for each LCP interval."""
    lcp = np.append(lcp, 0)
    change_indices = np.flatnonzero(np.diff(lcp, prepend=0))
    stack, intervals = [(0, 0)], []
    for index, length in zip(change_indices.tolist(), lcp[change_indices].tolist()):
        left_bound = index - 1
        while stack[-1][0] > length:
            interval_lcp, left_bound = stack.pop()
            intervals += interval_lcp, left_bound, index - 1
        if stack[-1][0] < length:
            stack.append((length, left_bound))
    return np.array(intervals, np.int64).reshape(-1, 3)


def maximal_repeats(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    is_string_start: np.ndarray,
    min_bytes: int,
) -> Iterator[RepeatOccurrences]:
    """Yield maximal repeats of at least `min_bytes` among the suffixes, in bounded-size batches.

    Suffix i is the `sizes[i]` bytes of `data` at offset `starts[i]`. A suffix flagged in
    `is_string_start` has no preceding byte, so its left context is treated as unique.
    """
    suffix_array, lcp = build_enhanced_suffix_array(data, starts, sizes)
    lcp[lcp < min_bytes] = 0
    preceding_bytes = np.where(
        is_string_start, -1 - np.arange(len(starts)), data[starts - 1]
    )[suffix_array]
    context_changes = (np.diff(preceding_bytes, prepend=0) != 0) & (lcp > 0)
    # Prune top-level intervals whose suffixes all have the same preceding byte. This is the common
    # case, and they contain no maximal repeats at any depth.
    top_level_ids = np.cumsum(lcp == 0)
    lcp[np.bincount(top_level_ids, context_changes)[top_level_ids] == 0] = 0

    intervals = find_lcp_intervals(lcp)
    cumulative_changes = np.cumsum(context_changes)
    is_left_diverse = (
        cumulative_changes[intervals[:, 2]] > cumulative_changes[intervals[:, 1]]
    )
    lengths, left_bounds, right_bounds = intervals[is_left_diverse].T
    counts = right_bounds - left_bounds + 1
    for start, end in chunk_ranges(counts, _OCCURRENCES_PER_BATCH):
        repeat_indices, offsets = expand_sizes(counts[start:end])
        suffixes = suffix_array[left_bounds[start + repeat_indices] + offsets]
        yield RepeatOccurrences(
            suffixes,
            lengths[start + repeat_indices],
            sizes_to_offsets(counts[start:end]),
        )
