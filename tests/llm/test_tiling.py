"""Test greedy string tiling against a brute-force reference, and contamination detection."""

import random

import numpy as np
import pytest

from forecourt.llm.tiling import (
    detect_contamination,
    decontaminate,
    find_greedy_tiles,
    find_tiled_matches,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_tiles(item, text, min_words):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, min_words - 1)
        for i in range(len(item)):
            for j in range(len(text)):
                size = 0
                while item[i + size :][:1] == text[j + size :][:1] != []:
                    size += 1
                longest_match = max(
                    longest_match, (i, j, size), key=lambda tile: tile[2]
                )
        i, j, size = longest_match
        if size < min_words:
            return tiles
        item[i : i + size], text[j : j + size] = ["item"] * size, ["text"] * size
        tiles.append(longest_match)


def make_benchmark(spark, texts):
    return table(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("seed", range(40))
def test_tiles_match_brute_force_reference(seed):
    rng = random.Random(seed)
    item = rng.choices(range(rng.choice([1, 2, 6])), k=rng.randint(0, 45))
    text = []
    for _ in range(4):
        start = rng.randint(0, 30)
        text += item[start : start + rng.randint(0, 25)] + rng.choices(range(7), k=2)
    min_words = rng.randint(1, 5)
    actual = find_greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_words
    )
    assert actual == reference_tiles(item, text, min_words)


def test_detects_reordered_and_reformatted_passages(spark):
    passages = [generate_text(6, seed) for seed in range(5)]
    padding = generate_text(50, "around")
    texts = [
        f"{padding} {' '.join(passages)} {padding}",
        " filler ".join(reversed(passages)),
        "“" + "”—".join(passages).upper().replace(" ", ", "),
        " ".join(passages[:3]),
        " ".join(passages[:2] * 3),
        padding,
    ]
    actual = collect_by_id(
        detect_contamination(
            table(spark, texts), make_benchmark(spark, [". ".join(passages)] * 2)
        )
    )
    assert [actual[doc_id].coverage for doc_id in range(6)] == [1, 1, 1, 0.6, 0, 0]
    assert tuple(actual[0]) == (0, True, 2, 0, 1) and tuple(actual[5]) == (
        5,
        False,
        0,
        None,
        0,
    )


def test_finds_all_matches_with_common_phrases_across_block_sizes(spark):
    common_phrase = generate_text(10, "stock")
    items = [f"{common_phrase} {generate_text(4 + 2 * n, n)}" for n in range(12)]
    texts = [
        common_phrase,
        *(" ".join(item.split()[:16]) for item in items[::3]),
        generate_text(26, 11),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            covered_words = sum(
                size for *_, size in reference_tiles(item.split(), text.split(), 4)
            )
            if (coverage := covered_words / len(item.split())) >= 0.5:
                expected.append((doc_id, item_id, coverage))
    for block_bytes in (1000, 10**6):
        matches_df = find_tiled_matches(
            table(spark, texts), make_benchmark(spark, items), block_bytes=block_bytes
        )
        assert (
            sorted(
                map(tuple, matches_df.select("doc_id", "item_id", "coverage").collect())
            )
            == expected
        )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "日本語"),
        (None, LONG_TEXT[-300:]),
        *[(4, generate_text(80, "twice"))] * 2,
    ]
    documents = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    benchmark = make_benchmark(spark, items)
    results = detect_contamination(documents, benchmark).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    contaminated_rows = [
        (row.doc_id, row.n_items, row.item_id) for row in results if row.contaminated
    ]
    assert sort_rows(contaminated_rows) == [(4, 1, None), (5, 1, 4), (5, 1, 4)]
    clean_df = decontaminate(documents, benchmark)
    assert clean_df.columns == documents.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[6:]
    )
    assert decontaminate(documents, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert decontaminate(documents, make_benchmark(spark, ["?"])).count() == len(
        EDGE_CASE_ROWS
    )
    assert detect_contamination(table(spark, []), benchmark).count() == 0
