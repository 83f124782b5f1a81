"""Find and remove repeated substrings across the corpus with a sharded suffix array.

Texts are split into `segments` so that identical windows of `min_bytes` bytes share an anchor.

1. Shuffle only the anchors. A segment with a unique anchor contains no repeat.
2. Deduplicate the other segments and shuffle them by anchor. Hot anchors are salted across several
   shards by a hash of each window, so suffixes that share a window stay in the same shard.
3. Sort each shard's suffixes and scan them for maximal repeats with `suffix_array`.

Hashes only select candidates for comparison. Every repeat is verified against the actual bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    expand_sizes,
    flatten_bytes,
    mix64,
    chunk_ranges,
    slice_text_batches,
)
from forecourt.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_text,
    materialize_with_join_hint,
    join_findings,
)
from forecourt.llm.repeat_extension import find_maximal_repeats
from forecourt.llm.segments import Segments, split_into_segments, may_repeat_inside
from forecourt.llm.suffix_array import RepeatOccurrences, maximal_repeats
from forecourt.operators.joins import join_per_group
from forecourt.operators.sizing import chunk_batches
from forecourt.session import materialize

MIN_BYTES = 100
SHARD_SEGMENTS = 4096

_SLICE_BYTES = 2 << 20
_ANCHOR_BATCH_SIZE = 1_000_000
_SEGMENT_BATCH_SIZE = 100_000
_SEGMENT_SORT_BATCH_SIZE = 2048
_MAX_ID = np.iinfo(np.int64).max
_OCCURRENCE_SCHEMA = (
    "anchor long, content binary, doc_id long, text_hash long, start long"
)


def _anchor_rows(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's anchor, with its map-side count as `times`.

    Only one row per anchor carries the count. The others are already known to repeat, so they get
    a salted anchor and a zero count to keep a frequent passage from skewing the shuffle.
    """

    def extract_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        segments = split_into_segments(batch["text"], min_bytes)
        is_periodic = may_repeat_inside(
            segments.data, segments.at, segments.n_windows, min_bytes
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(segments.row),
                "number": segments.number.astype(np.int32),
                "anchor": segments.anchor,
                "times": 1 + is_periodic.astype(np.int32),
            }
        )

    anchor_batches = map(extract_anchors, slice_text_batches(batches, _SLICE_BYTES))
    for rows in map(
        pa.concat_batches, chunk_batches(anchor_batches, len, _ANCHOR_BATCH_SIZE)
    ):
        anchors = rows["anchor"].to_numpy()
        _, first_idx, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        keys = mix64(anchors.view(np.uint64) + np.arange(len(rows), dtype=np.uint64))
        keys = (keys >> 44).view(np.int64)
        counts = np.zeros(len(rows), np.int32)
        keys[first_idx], counts[first_idx] = anchors[first_idx], np.bincount(
            inverse, rows["times"].to_numpy()
        )
        yield pa.record_batch([*rows.columns[:2], keys, counts], rows.column_names)


@dataclass(frozen=True)
class _Candidates:
    """Keyed `documents` with the indices (`numbers`) of segments that may contain a repeat."""

    documents: DataFrame
    crowded: DataFrame
    min_bytes: int


def _candidates(
    documents: DataFrame, min_bytes: int, shard_segments: int
) -> _Candidates:
    if min_bytes < 8:
        raise ValueError("A repeat must have at least 8 bytes.")
    texts = select_keyed_text(documents)
    repeated = materialize(
        texts.select("doc_id", "text")
        .mapInArrow(
            lambda batches: _anchor_rows(batches, min_bytes),
            "doc_id long, number int, anchor long, times int",
        )
        .withColumn("total", F.sum("times").over(Window.partitionBy("anchor")))
        .filter("times = 0 OR total > 1")
        .selectExpr(
            "doc_id AS owner",
            "number",
            f"""if(times > 0 AND total > {shard_segments},
                struct(anchor, int(total div {shard_segments} + 1) AS n_shards), NULL) AS crowd""",
        )
    )
    segment_numbers = repeated.groupBy("owner").agg(
        F.collect_set("number").alias("numbers")
    )
    return _Candidates(
        texts.join(
            materialize_with_join_hint(segment_numbers, "4 * size(numbers)"),
            F.expr("doc_id <=> owner"),
            "left",
        ),
        repeated.filter("crowd IS NOT NULL").select("crowd.*").distinct(),
        min_bytes,
    )


def _select_candidate_segments(batch: pa.RecordBatch, min_bytes: int) -> Segments:
    return split_into_segments(batch["text"], min_bytes).chosen(batch["numbers"])


def _iter_occurrences(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        segments = _select_candidate_segments(batch, min_bytes)
        key_columns = {name: batch[name].take(segments.row) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {
                "anchor": segments.anchor,
                "content": segments.contents(),
                **key_columns,
                "start": segments.starts(),
            }
        )


def _argsort_by_position(
    rows: pa.RecordBatch, row_idx: np.ndarray, offsets: np.ndarray | int
) -> np.ndarray:
    """Return indices that sort segment positions by id (nulls last), text hash and start."""
    ids = rows["doc_id"].fill_null(_MAX_ID).to_numpy()
    hashes = rows["text_hash"].to_numpy()
    return np.lexsort(
        (rows["start"].to_numpy()[row_idx] + offsets, hashes[row_idx], ids[row_idx])
    )


def _keep_first_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in map(
        pa.concat_batches, chunk_batches(batches, len, _SEGMENT_BATCH_SIZE)
    ):
        order = _argsort_by_position(rows, np.arange(len(rows)), 0)
        content_ids = rows["content"].dictionary_encode().indices.to_numpy()
        _, first_idx, counts = np.unique(
            content_ids[order], return_index=True, return_counts=True
        )
        yield rows.take(order[first_idx]).append_column("copies", pa.array(counts))


def _build_shards(candidates: _Candidates) -> DataFrame:
    """Return each distinct segment's first occurrence and number of `copies`, sorted by `shard`.

    A segment with a hot anchor is replicated across shards, each with the `offsets` it must sort.
    """
    min_bytes = candidates.min_bytes
    segments = candidates.documents.filter("numbers IS NOT NULL").mapInArrow(
        lambda batches: _keep_first_occurrences(_iter_occurrences(batches, min_bytes)),
        f"{_OCCURRENCE_SCHEMA}, copies long",
    )
    offsets_sql = f"sequence(0, length(content) - {min_bytes})"
    salts_sql = f"""if(n_shards IS NULL, NULL, transform({offsets_sql},
        offset -> pmod(xxhash64(substr(content, offset + 1, {min_bytes})), n_shards)))"""
    dedup_window = Window.partitionBy("shard", "content", "salt").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    full_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        join_per_group(segments, candidates.crowded, ["anchor"], "content", "left")
        .selectExpr("*", f"explode_outer(array_distinct({salts_sql})) AS salt")
        .withColumn("shard", F.xxhash64("anchor", "salt"))
        .drop("anchor")
        .repartition("shard")
        .withColumns(
            {
                "nth": F.row_number().over(dedup_window),
                "copies": F.sum("copies").over(full_window),
            }
        )
        .filter("nth = 1")
        .selectExpr(
            "shard",
            "content",
            *DOCUMENT_KEY,
            "start",
            "copies",
            f"array_compact(transform({salts_sql}, (own, at) -> if(own = salt, at, NULL))) AS offsets",
        )
        .sortWithinPartitions("shard")
    )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into small batches without splitting a shard."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        shards = rows["shard"].to_numpy()
        shard_starts = np.flatnonzero(
            np.concatenate([[True], shards[1:] != shards[:-1]])
        )
        for start, end in chunk_ranges(np.diff(shard_starts), _SEGMENT_SORT_BATCH_SIZE):
            yield rows.slice(
                shard_starts[start], shard_starts[end] - shard_starts[start]
            )
        pending = [rows.slice(shard_starts[-1])]
    yield from pending


class _Suffixes:
    """Suffixes to sort for a batch of complete shards, identified by `segment` and `offset`.

    A non-periodic segment that is alone in its shard can only repeat in full, so its first suffix
    represents all its windows. Later copies of a segment are represented by one extra first suffix.
    """

    def __init__(self, rows: pa.RecordBatch, min_bytes: int):
        self.rows, self.min_bytes = rows, min_bytes
        self.data, bounds = flatten_bytes(rows["content"])
        n_windows = np.diff(bounds) - min_bytes + 1
        _, shard_idx, shard_sizes = np.unique(
            rows["shard"], return_inverse=True, return_counts=True
        )
        is_salted = rows["offsets"].is_valid().to_numpy(zero_copy_only=False)
        is_singleton = (shard_sizes[shard_idx] == 1) & ~is_salted
        is_singleton &= ~may_repeat_inside(self.data, bounds[:-1], n_windows, min_bytes)

        segment, offset = expand_sizes(
            np.where(is_singleton, 1, n_windows) * ~is_salted
        )
        segment = np.append(segment, rows["offsets"].value_parent_indices())
        offset = np.append(offset, rows["offsets"].flatten())
        self.n_own = len(segment)
        duplicated = segment[(offset == 0) & (rows["copies"].to_numpy()[segment] > 1)]
        self.segment = np.append(segment, duplicated)
        self.offset = np.pad(offset, (0, len(duplicated)))
        self.n_windows = np.where(is_singleton, n_windows, 1)[self.segment]
        self.at, self.ends = (
            bounds[self.segment] + self.offset,
            bounds[self.segment + 1],
        )
        # With a salted anchor, the suffix starting one byte earlier may be in another shard, so it
        # can't be relied on to cover this suffix's repeats.
        self.opens = (self.offset == 0) | is_salted[self.segment]

    def repeats(self) -> Iterator[RepeatOccurrences]:
        """Find the maximal repeats among these suffixes."""
        return maximal_repeats(
            self.data, self.at, self.ends - self.at, self.opens, self.min_bytes
        )

    def fresh_windows(self) -> pa.RecordBatch:
        """Return ranges of windows to retain: those not inside a later occurrence of any repeat."""
        order = _argsort_by_position(self.rows, self.segment, self.offset)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        duplicate_ends = np.zeros(len(self.data), np.int64)
        for matches in self.repeats():
            min_rank = np.minimum.reduceat(rank[matches.suffixes], matches.bounds[:-1])
            is_duplicate = rank[matches.suffixes] > np.repeat(
                min_rank, np.diff(matches.bounds)
            )
            is_duplicate &= matches.suffixes < self.n_own
            positions = self.at[matches.suffixes[is_duplicate]]
            np.maximum.at(
                duplicate_ends,
                positions,
                positions + matches.lengths[is_duplicate] - self.min_bytes + 1,
            )
        suffix_starts = self.at[: self.n_own]
        retained = np.flatnonzero(
            np.maximum.accumulate(duplicate_ends)[suffix_starts] <= suffix_starts
        )

        run_starts = np.flatnonzero(np.diff(suffix_starts[retained], prepend=-2) != 1)
        run_rows = self.rows.take(self.segment[retained[run_starts]])
        starts = run_rows["start"].to_numpy() + self.offset[retained[run_starts]]
        ends = starts + np.add.reduceat(self.n_windows[retained], run_starts)
        key_columns = {name: run_rows[name] for name in DOCUMENT_KEY}
        return pa.record_batch({**key_columns, "first": starts, "end": ends})

    def occurrences(self) -> Iterator[pa.RecordBatch]:
        """Yield the occurrences of each repeat, keyed by the repeat's content hash."""
        view = memoryview(self.data)
        for matches in self.repeats():
            first_idx = matches.bounds[:-1]
            spans = zip(
                self.at[matches.suffixes[first_idx]].tolist(),
                matches.lengths[first_idx].tolist(),
            )
            hashes = [
                xxhash.xxh3_128_digest(view[start : start + length])
                for start, length in spans
            ]
            is_original = matches.suffixes < self.n_own
            repeat_idx = expand_sizes(np.diff(matches.bounds))[0][is_original]
            suffixes = matches.suffixes[is_original]
            yield pa.record_batch(
                {
                    "repeat": pa.array(hashes, pa.binary()).take(repeat_idx),
                    "digest": self.rows["digest"].take(self.segment[suffixes]),
                    "offset": self.offset[suffixes],
                    "n_bytes": matches.lengths[is_original],
                }
            )


def _find_spans_to_remove(
    batch: pa.RecordBatch, min_bytes: int
) -> list[list[list[int]]]:
    """Return each row's maximal byte ranges covered by candidate windows that aren't retained."""
    segments = _select_candidate_segments(batch, min_bytes)
    rows = batch["fresh_edges"].value_parent_indices().to_numpy()
    retained_bounds = (
        segments.text_bounds[rows] + batch["fresh_edges"].flatten().to_numpy()
    )
    # Retained ranges lie inside the segments, so a boundary that appears twice cancels out.
    bounds, counts = np.unique(
        [*segments.at, *(segments.at + segments.n_windows), *retained_bounds],
        return_counts=True,
    )
    duplicate_ranges = bounds[counts % 2 == 1].astype(np.int64).reshape(-1, 2)
    rows = np.searchsorted(segments.text_bounds, duplicate_ranges[:, 0], "right") - 1
    spans = [[] for _ in range(len(batch))]
    for row, (start, end) in zip(
        rows.tolist(), (duplicate_ranges - segments.text_bounds[rows, None]).tolist()
    ):
        if spans[row] and start <= spans[row][-1][1]:
            spans[row][-1][1] = end + min_bytes - 1
        else:
            spans[row].append([start, end + min_bytes - 1])
    return spans


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        removed_spans = [
            list(map(tuple, spans)) for spans in _find_spans_to_remove(batch, min_bytes)
        ]
        deduplicated = []
        for text, spans in zip(texts, removed_spans):
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            deduplicated.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, spans_type),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_segments: int = SHARD_SEGMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` spans (start, end) and `kept` bytes.

    For every maximal repeat of at least `min_bytes` UTF-8 bytes, keep the first occurrence and
    remove those with a greater id or later in the same text, even if they overlap. Repeats never
    cross documents. A span boundary may split a character, so `kept` is binary.
    `shard_segments` limits how much a task sorts at once and doesn't affect the result.

    Null texts are treated as empty. Null ids sort last, and texts that share an id are ordered by
    hash. Duplicate rows are treated as one document and get the same result. Other columns are
    ignored.
    """

    def find_retained_windows(batches):
        return (
            _Suffixes(rows, min_bytes).fresh_windows()
            for rows in _rebatch_by_shard(batches)
        )

    candidates = _candidates(documents, min_bytes, shard_segments)
    retained_bounds = (
        _build_shards(candidates)
        .mapInArrow(
            find_retained_windows, "doc_id long, text_hash long, first long, end long"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends")
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "array_except(firsts, ends) || array_except(ends, firsts) AS fresh_edges",
        )
    )
    return (
        join_findings(
            candidates.documents,
            materialize_with_join_hint(retained_bounds, "8 * size(fresh_edges)"),
        )
        .select("doc_id", "text", "numbers", "fresh_edges")
        .mapInArrow(
            lambda batches: _remove_repeated_spans(batches, min_bytes),
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def _periodic_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return every window, hashed as `head`, for anchors with a run split across segments."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY, "anchor").orderBy("start")
    steps = segments.withColumn(
        "step", F.col("start") - F.lag("start").over(window_spec)
    )
    anchors = steps.filter(f"step < {min_bytes}").select("anchor").distinct()
    hash_sql = f"xxhash64(substr(content, offset + 1, {min_bytes})) AS head"
    return (
        join_per_group(segments, anchors, ["anchor"], "doc_id, start")
        .selectExpr(
            "*", f"explode(sequence(0, length(content) - {min_bytes})) AS offset"
        )
        .selectExpr(*DOCUMENT_KEY, "start + offset AS start", hash_sql)
    )


def find_repeat_groups(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_segments: int = SHARD_SEGMENTS,
) -> DataFrame:
    """Return `group_id`, `n_bytes`, `n_occurrences`, `doc_id` and `start` per repeat occurrence.

    Every group is a maximal repeat in the full texts: its occurrences don't all share the same
    preceding or following byte. Any two identical windows lie at the same offset in two occurrences
    of some group. A repeat fully covered by more frequent, overlapping repeats is reported through
    those. Each group includes all its occurrences, even in periodic text. Nulls and duplicates are
    handled as in `remove_repeats`.
    """

    def find_repeats(batches):
        for rows in _rebatch_by_shard(batches):
            yield from _Suffixes(rows, min_bytes).occurrences()

    candidates = _candidates(documents, min_bytes, shard_segments)
    digest = F.expr("unhex(md5(content))")
    segment_repeats = (
        _build_shards(candidates)
        .withColumn("digest", digest)
        .mapInArrow(
            find_repeats, "repeat binary, digest binary, offset long, n_bytes long"
        )
    )
    segments = materialize(
        candidates.documents.mapInArrow(
            lambda batches: _iter_occurrences(batches, min_bytes), _OCCURRENCE_SCHEMA
        )
    )
    segment_positions = segments.select(digest.alias("digest"), *DOCUMENT_KEY, "start")
    occurrences = join_per_group(
        segment_positions, segment_repeats, ["digest"], "doc_id, start"
    )
    repeat_positions = occurrences.selectExpr(
        "repeat", "n_bytes", *DOCUMENT_KEY, "start + offset AS start"
    )
    return find_maximal_repeats(
        repeat_positions.distinct(), documents, _periodic_windows(segments, min_bytes)
    )
