"""Test repeat removal and the suffix array scan against brute-force references."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from forecourt.llm.queries import repeat_removal
from forecourt.llm.repeats import remove_repeats, find_repeat_groups
from forecourt.llm.suffix_array import maximal_repeats
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_remove_repeats(rows, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return sort_rows(results[row] for row in rows)


def run_repeat_removal(documents, *options):
    rows = remove_repeats(documents, *options).collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


def generate_overlapping_texts(seed, include_periodic=True):
    """Generate (doc_id, text) rows from overlapping passages, periodic patterns and NUL bytes."""
    rng = random.Random(seed)
    source = generate_text(150, seed)

    def generate_fragment():
        start = rng.randrange(len(source))
        pattern = rng.choice(
            ["a", "ab", "\0", "a\0", generate_text(3, seed), generate_text(5, start)]
        )
        passage = source[start : start + rng.randint(5, 300)]
        periodic_text = pattern * rng.randint(1, 130) * include_periodic
        return rng.choice([passage, passage, periodic_text, generate_text(9, start)])

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(60)
    ]
    return list(zip(rng.sample(range(-50, 1000), 70), texts + texts[:10]))


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_scan_finds_all_maximal_repeats_and_occurrences(seed):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"\0a\xff"[: 1 + seed % 3], k=rng.randint(1, 25)))
        for _ in range(4)
    ]
    occurrences_by_substring = defaultdict(list)
    suffixes = []
    offset = 0
    for string in strings:
        for start in range(len(string)):
            suffixes.append((offset + start, len(string) - start, start == 0))
            for end in range(start + 3, len(string) + 1):
                context = string[:start][-1:] or offset, string[end:][:1] or offset
                occurrences_by_substring[string[start:end]].append(
                    (offset + start, *context)
                )
        offset += len(string)
    expected = [
        (len(repeat), [pos for pos, _, _ in occurrences])
        for repeat, occurrences in occurrences_by_substring.items()
        if len({left for _, left, _ in occurrences}) > 1
        and len({right for *_, right in occurrences}) > 1
    ]
    data = np.frombuffer(b"".join(strings), np.uint8)
    actual = [
        (batch.lengths[start], sorted(batch.suffixes[start:end].tolist()))
        for batch in maximal_repeats(data, *map(np.array, zip(*suffixes)), 3)
        for start, end in zip(batch.bounds, batch.bounds[1:])
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("min_bytes", "shard_segments"), [(100, 4096), (100, 3), (40, 20), (8, 50)]
)
def test_removal_matches_sliding_window_reference(spark, min_bytes, shard_segments):
    rows = generate_overlapping_texts(min_bytes + shard_segments)
    assert run_repeat_removal(
        table(spark, rows), min_bytes, shard_segments
    ) == reference_remove_repeats(rows, min_bytes)


def test_handles_edge_case_rows_and_minimum_length_repeats(spark):
    boundary_rows = [
        (20, "<" + "q" * 100),
        (21, "r" * 101),
        (22, "x" * 99),
        (None, LONG_TEXT[-150:]),
    ]
    rows = EDGE_CASE_ROWS + boundary_rows
    assert run_repeat_removal(
        with_conflicting_columns(table(spark, rows))
    ) == reference_remove_repeats(rows, 100)
    assert run_repeat_removal(table(spark, [])) == []
    assert find_repeat_groups(table(spark, [])).count() == 0


def test_long_repeat_forms_single_group_with_all_occurrences(spark):
    passage = generate_text(300, "passage")
    texts = [
        f"1{passage}2",
        f"33{passage}4{passage}5",
        passage,
        generate_text(300, "other"),
        None,
    ]
    size = len(passage.encode())
    groups = find_repeat_groups(
        with_conflicting_columns(table(spark, [*texts, (2, passage)]))
    ).collect()
    assert len({row.group_id for row in groups}) == 1
    occurrences = [(0, 1), (1, 2), (1, size + 3), (2, 0)]
    assert sorted(row[1:] for row in groups) == [
        (size, 4, *occurrence) for occurrence in occurrences
    ]


def test_repeat_is_not_split_by_more_frequent_nested_repeat(spark):
    head = f"{generate_text(30, 'head')}<"
    inner = generate_text(200, "inner")
    tail = f">{generate_text(30, 'tail')}"
    outer = head + inner + tail
    groups = defaultdict(list)
    for row in find_repeat_groups(
        table(spark, [f"1{outer}2", outer, f"3{inner}4"])
    ).collect():
        groups[row.group_id, row.n_bytes, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    inner_offset = len(head.encode())
    assert sorted(
        (*key[1:], sorted(occurrences)) for key, occurrences in groups.items()
    ) == [
        (len(inner.encode()), 3, [(0, inner_offset + 1), (1, inner_offset), (2, 1)]),
        (len(outer.encode()), 2, [(0, 1), (1, 0)]),
    ]


@pytest.mark.parametrize("is_periodic", [False, True])
def test_groups_are_maximal_and_later_occurrences_match_removed_spans(
    spark, is_periodic
):
    rows = generate_overlapping_texts(5, is_periodic)[20:]
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(list)
    duplicate_positions = set()
    for row in find_repeat_groups(table(spark, rows), 100, 10).collect():
        groups[row.group_id, row.n_bytes, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    for (_, size, count), occurrences in groups.items():
        (repeat,) = {
            texts[doc_id][start : start + size] for doc_id, start in occurrences
        }
        matching_texts = [text for text in texts.values() if repeat in text]
        expected_count = sum(
            text.startswith(repeat, pos)
            for text in matching_texts
            for pos in range(len(text))
        )
        assert len(repeat) == size and len(set(occurrences)) == count
        assert count == expected_count
        assert (
            len(
                {
                    texts[doc_id][:start][-1:] or (doc_id, start)
                    for doc_id, start in occurrences
                }
            )
            > 1
        )
        assert (
            len(
                {
                    texts[doc_id][start + size :][:1] or (doc_id, start)
                    for doc_id, start in occurrences
                }
            )
            > 1
        )
        duplicate_positions |= {
            (doc_id, pos)
            for doc_id, start in sorted(occurrences)[1:]
            for pos in range(start, start + size)
        }
    removed_spans = [
        (doc_id, span)
        for doc_id, _, spans, _ in reference_remove_repeats(rows, 100)
        for span in spans
    ]
    assert duplicate_positions == {
        (doc_id, pos) for doc_id, span in removed_spans for pos in range(*span)
    }


def test_sample_dataset_matches_sliding_window_reference(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(
            list(map(tuple, rows)), 100
        )
    ]
    assert sort_rows(repeat_removal(spark, sample_dir).collect()) == sort_rows(expected)
