"""Benchmark decontamination by greedy string tiling (Wise, 1993).

A *tile* is a contiguous word sequence shared by a document and a test item; tiles never overlap.
They can appear in any order, so an item is detected even if its sentences were reordered or
interleaved with other text. Words are lowercased alphanumeric sequences.

To avoid shuffling the corpus, the benchmark's seeds (word n-gram hashes) are broadcast in
bounded-size blocks.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    expand_sizes,
    hash_words,
    slice_text_batches,
)
from forecourt.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_text,
    materialize_with_join_hint,
    join_findings,
    anti_join_documents,
)
from forecourt.operators.sizing import chunk_batches
from forecourt.session import materialize

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

_INITIAL_SEARCH_WORDS = 16
_SLICE_BYTES = 1 << 20
# Seeds that occur more often than this across items are boilerplate, such as a shared instruction.
_COMMON_SEED_THRESHOLD = 8
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_word", "doc_word", "n_words")]
)
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*DOCUMENT_KEY, "item_id")]
    + [("coverage", pa.float64()), ("tiles", pa.list_(_TILE_TYPE))]
)


def compute_rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each `length`-word window, in time independent of `length`."""
    n_windows = max(len(words) - length + 1, 0)
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(n_windows, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    return (prefix_sums[length:] - prefix_sums[:n_windows]) * inverse_powers


def _hash_unmarked_windows(words: np.ndarray, marked: np.ndarray, length: int) -> tuple:
    cumulative_marks = sizes_to_offsets(marked)
    starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
    return starts, compute_rolling_hashes(words, length)[starts]


def _find_maximal_matches(
    item: np.ndarray,
    text: np.ndarray,
    item_marked: np.ndarray,
    text_marked: np.ndarray,
    min_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-size, item start, text start) for unmarked matches of at least `min_length` words."""
    item_starts, item_hashes = _hash_unmarked_windows(item, item_marked, min_length)
    text_starts, text_hashes = _hash_unmarked_windows(text, text_marked, min_length)
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash].append(start)
    is_shared = np.isin(text_hashes, item_hashes)
    for j, window_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        for i in starts_by_hash[window_hash]:
            if (
                i
                and j
                and item[i - 1] == text[j - 1]
                and not (item_marked[i - 1] or text_marked[j - 1])
            ):
                continue
            max_length = min(len(item) - i, len(text) - j)
            item_span = slice(i, i + max_length)
            text_span = slice(j, j + max_length)
            stop_mask = (
                (item[item_span] != text[text_span])
                | item_marked[item_span]
                | text_marked[text_span]
            )
            if (size := int(np.append(stop_mask, True).argmax())) >= min_length:
                yield -size, i, j


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_words: int
) -> list[tuple[int, int, int]]:
    """Return (item start, text start, size) for each tile, longest first, then by position."""
    item_marked = np.zeros(len(item), bool)
    text_marked = np.zeros(len(text), bool)
    tiles = []
    search_length = max(_INITIAL_SEARCH_WORDS, min_words)
    while True:
        heap = sorted(
            _find_maximal_matches(item, text, item_marked, text_marked, search_length)
        )
        while heap:
            neg_size, i, j = heapq.heappop(heap)
            item_span = slice(i, i - neg_size)
            text_span = slice(j, j - neg_size)
            overlap_mask = item_marked[item_span] | text_marked[text_span]
            if not overlap_mask.any():
                item_marked[item_span] = text_marked[text_span] = True
                tiles.append((i, j, -neg_size))
                continue
            boundaries = np.flatnonzero(
                np.diff(overlap_mask, prepend=True, append=True)
            ).tolist()
            for start, end in zip(boundaries[::2], boundaries[1::2]):
                if end - start >= search_length:
                    heapq.heappush(heap, (start - end, i + start, j + start))
        if search_length == min_words or item_marked.all():
            return tiles
        search_length = max(search_length // 2, min_words)


class _SeedIndex:
    """Index of the n-grams of `min_words` words in a block of test items, sorted by hash."""

    def __init__(self, items: list[Row], min_words: int, min_coverage: float):
        self.ids = [item.item_id for item in items]
        self.words, self.bounds = hash_words(
            pa.array([item.text for item in items], pa.string())
        )
        self.min_words = min_words
        self.min_coverage = min_coverage
        self.sizes = np.diff(self.bounds)

        item_indices, offsets = expand_sizes(np.maximum(self.sizes - min_words + 1, 0))
        starts = self.bounds[item_indices] + offsets
        seeds = compute_rolling_hashes(self.words, min_words)[starts]
        # Boilerplate seeds would pair every item with every document containing them. Exclude them
        # and assume they match in every candidate, unless they alone meet an item's `min_coverage`.
        _, inverse_indices, counts = np.unique(
            seeds, return_inverse=True, return_counts=True
        )
        is_boilerplate = counts[inverse_indices] > _COMMON_SEED_THRESHOLD
        boilerplate_items, n_covered = self._covered(starts[is_boilerplate])
        self.granted = np.zeros(len(items), np.int64)
        self.granted[boilerplate_items] = np.where(
            n_covered / self.sizes[boilerplate_items] < min_coverage, n_covered, 0
        )
        retained_indices = np.flatnonzero(
            ~is_boilerplate | (self.granted[item_indices] == 0)
        )
        retained_indices = retained_indices[np.argsort(seeds[retained_indices])]
        self.seeds = seeds[retained_indices]
        self.starts = starts[retained_indices]
        self.shift = 64 - max(len(retained_indices).bit_length() + 2, 18)
        self.occupied = np.zeros(1 << (64 - self.shift), bool)
        self.occupied[self.seeds >> self.shift] = True

    def _covered(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return item indices and covered word counts for the seeds at the ascending `starts`."""
        item_indices, first_indices = np.unique(
            np.searchsorted(self.bounds, starts, "right") - 1, True
        )
        new_word_counts = np.minimum(
            np.diff(starts, prepend=-self.min_words), self.min_words
        )
        return item_indices, np.add.reduceat(new_word_counts, first_indices)

    def _candidates(self, seeds: np.ndarray) -> list[int]:
        """Return indices of items that could reach `min_coverage` given these distinct seeds."""
        first_indices = np.searchsorted(self.seeds, seeds)
        seed_indices, offsets = expand_sizes(
            np.searchsorted(self.seeds, seeds, "right") - first_indices
        )
        item_indices, n_covered = self._covered(
            np.sort(self.starts[first_indices[seed_indices] + offsets])
        )
        max_coverage = (n_covered + self.granted[item_indices]) / self.sizes[
            item_indices
        ]
        return item_indices[max_coverage >= self.min_coverage].tolist()

    def matches(self, documents: pa.RecordBatch) -> Iterator[dict]:
        """Find candidate pairs by shared seeds, tile them, and yield those meeting `min_coverage`."""
        if not len(self.seeds):
            return
        words, bounds = hash_words(documents["text"])
        seeds = compute_rolling_hashes(words, self.min_words)
        hits = np.flatnonzero(self.occupied[(seeds >> self.shift).view(np.int64)])
        nearest_seeds = self.seeds.take(
            np.searchsorted(self.seeds, seeds[hits]), mode="clip"
        )
        hits = hits[nearest_seeds == seeds[hits]]
        doc_indices = (np.searchsorted(bounds, hits, "right") - 1).tolist()
        for doc_index, hit_indices in groupby(
            range(len(hits)), doc_indices.__getitem__
        ):
            text = words[bounds[doc_index] : bounds[doc_index + 1]]
            for item_index in self._candidates(
                np.unique(seeds[hits[list(hit_indices)]])
            ):
                item = self.words[self.bounds[item_index] : self.bounds[item_index + 1]]
                tiles = find_greedy_tiles(item, text, self.min_words)
                if (
                    coverage := sum(size for *_, size in tiles) / len(item)
                ) >= self.min_coverage:
                    key = {
                        name: documents[name][doc_index].as_py()
                        for name in DOCUMENT_KEY
                    }
                    yield {
                        **key,
                        "item_id": self.ids[item_index],
                        "coverage": coverage,
                        "tiles": tiles,
                    }


def _find_block_matches(documents_df: DataFrame, index: _SeedIndex) -> DataFrame:
    # Unlike the default broadcast pickler, cloudpickle ships the class definition to the executors.
    broadcast_index = documents_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(index)
    )

    def match_partition(batches):
        seed_index = cloudpickle.loads(broadcast_index.value)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(seed_index.matches(batch)), _MATCH_SCHEMA
            )

    matches_df = materialize(
        select_keyed_text(documents_df).mapInArrow(
            match_partition, from_arrow_schema(_MATCH_SCHEMA)
        )
    )
    broadcast_index.unpersist()
    return matches_df


def find_tiled_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return document-item pairs whose tiles cover at least `min_coverage` of the item's words.

    Output columns are the document key, `item_id`, `coverage` and `tiles` (in word offsets).
    The corpus is scanned once per `block_bytes` of benchmark `text`.

    Texts that are null or shorter than `min_words` words never match. IDs may be null. Duplicate
    rows in either table count once, and other columns are ignored.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile needs a word, and the coverage must be above 0 and at most 1."
        )
    items_df = benchmark_df.selectExpr("bigint(item_id) AS item_id", "text").where(
        "text != ''"
    )
    item_rows = items_df.toLocalIterator()
    match_dfs = [
        _find_block_matches(documents_df, _SeedIndex(block, min_words, min_coverage))
        for block in chunk_batches(
            item_rows, lambda item: len(item.text.encode()), block_bytes
        )
    ]
    if not match_dfs:
        return documents_df.sparkSession.createDataFrame(
            [], from_arrow_schema(_MATCH_SCHEMA)
        )
    return reduce(DataFrame.union, match_dfs).distinct()


def detect_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items`, and best `item_id` and `coverage`.

    Ties are broken by smallest `item_id`. Clean documents have a null `item_id` and coverage 0.
    See `find_tiled_matches`.
    """
    matches_by_document = find_tiled_matches(
        documents_df, benchmark_df, **options
    ).groupBy(*DOCUMENT_KEY)
    best_matches_df = matches_by_document.agg(
        F.expr("count(*) AS n_items"),
        F.expr("min_by(item_id, struct(-coverage, item_id)) AS item_id"),
        F.expr("max(coverage) AS coverage"),
    )
    return join_findings(
        select_keyed_text(documents_df), materialize_with_join_hint(best_matches_df)
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0) AS coverage",
    )


def decontaminate(
    documents_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop rows that match any test item, preserving all columns. See `find_tiled_matches`."""
    contaminated_keys_df = (
        find_tiled_matches(documents_df, benchmark_df, **options)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return anti_join_documents(
        documents_df, materialize_with_join_hint(contaminated_keys_df)
    )
