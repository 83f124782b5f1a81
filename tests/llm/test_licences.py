"""Tests for licence detection against brute-force Dice coefficients."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise, product

import pytest

from forecourt.llm.licence_texts import ALL_RIGHTS_RESERVED, STANDARD_TEMPLATES
from forecourt.llm.licences import (
    find_licence_matches,
    scan_licences,
    build_template_table,
)
from forecourt.llm.queries import document_licences
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    sort_rows,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

FULL_TEXTS = dict(sorted(STANDARD_TEMPLATES, key=lambda template: len(template[1])))


def dice(text, template):
    text_bigrams = Counter(pairwise(text.split()))
    template_bigrams = Counter(pairwise(template.split()))
    return (
        2
        * (text_bigrams & template_bigrams).total()
        / (text_bigrams.total() + template_bigrams.total())
    )


def enumerate_match_sequences(words, start, templates, min_dice):
    """Yield every sequence of disjoint, template-sized matches as (-size, -dice, name) tuples."""
    yield []
    for (name, template), offset in product(templates, range(start, len(words))):
        size = len(template.split())
        window = words[offset : offset + size]
        template_bigrams = Counter(pairwise(template.split()))
        if size <= len(words) and tuple(window[:2]) in template_bigrams:
            overlap = Counter(pairwise(window)) & template_bigrams
            if (score := overlap.total() / (size - 1)) >= min_dice:
                while Counter(pairwise(window[:-1])) >= overlap:
                    window.pop()
                for rest in enumerate_match_sequences(
                    words, offset + len(window), templates, min_dice
                ):
                    yield [(1 - size, -score, name), *rest]


def test_pruning_preserves_best_match(spark):
    rng = random.Random(1)
    templates = [
        (f"T{n}", " ".join(rng.choices("abcdef", k=4 + 5 * n))) for n in range(9)
    ]
    texts = [
        " ".join(
            word
            for word in (template * rng.choice([1, 1, 2])).split()
            if rng.random() < 0.9
        )
        for _, template in templates * 12
    ]
    actual = collect_by_id(
        scan_licences(table(spark, texts), build_template_table(spark, templates), 0.7)
    )
    for doc_id, text in enumerate(texts):
        neg_dice, name = min(
            (-dice(text, template), name) for name, template in templates
        )
        if -neg_dice < 0.7:
            sequences = enumerate_match_sequences(text.split(), 0, templates, 0.7)
            best = min(
                sequences,
                key=lambda seq: sum(size * score**2 for size, score, _ in seq),
            )
            _, neg_dice, name = min(best, default=(0, neg_dice, name))
        expected = (
            (name, pytest.approx(-neg_dice)) if -neg_dice >= 0.7 else (None, None)
        )
        assert (actual[doc_id].licence, actual[doc_id].dice) == expected


def test_detects_licence_files_headers_and_notices(spark):
    def format_header(name):
        return "".join(f" * {line}\n" for line in textwrap.wrap(FULL_TEXTS[name], 60))

    filler = generate_text(400, 1)
    cases = [
        (f"MIT License\n\nCopyright (c) 2020 Nobody\n\n{FULL_TEXTS['MIT']}", ["MIT"]),
        (f"/*\n{format_header('Apache-2.0')}*/\n{filler}", ["Apache-2.0"]),
        (
            FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder nor", "Acme nor"),
            ["BSD-3-Clause"],
        ),
        (
            f"{filler}\n{FULL_TEXTS['BSD-2-Clause'].replace('1. ', '* ')}",
            ["BSD-2-Clause"],
        ),
        (
            f"{format_header('GPL-2.0')}{filler}. RELEASED under the MIT licence. {filler}",
            ["GPL-2.0", "MIT"],
        ),
        (f"{filler}\nLicensed under CC BY-NC 4.0.\nOf the.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under the terms that we agreed on.", []),
    ]
    actual = collect_by_id(scan_licences(table(spark, [text for text, _ in cases])))
    assert [actual[i].licences for i in range(len(cases))] == [
        names for _, names in cases
    ]
    assert actual[4].licence == "GPL-2.0"


def test_detects_all_concatenated_licences(spark):
    names = [name for name, text in FULL_TEXTS.items() if len(text) > 150]
    sequences = [*product(names, repeat=2), names * 3]
    # The copyright holder is fictitious.
    separator = "\n\n-----\nCopyright (c) 2020 Nobody. All rights reserved.\n\n"
    texts = [separator.join(FULL_TEXTS[name] for name in seq) for seq in sequences]
    actual = collect_by_id(scan_licences(table(spark, texts)))
    for doc_id, seq in enumerate(sequences):
        assert (actual[doc_id].licences, actual[doc_id].dice) == (sorted(set(seq)), 1.0)


def test_detects_notices_within_sentences(spark):
    filler = generate_text(30, 2)
    cases = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        (f"{filler} licensed under the\nMIT License {filler}", ["MIT"]),
        (
            "It is licensed under the MIT License or released under the ISC License.",
            ["ISC", "MIT"],
        ),
        (
            f"{FULL_TEXTS['ISC']}\nThe rest is licensed under the MIT License.",
            ["ISC", "MIT"],
        ),
        (f"{filler} licensed under CC BY-NC-SA 4.0 {filler}", ["CC-BY-NC-SA-4.0"]),
        (
            "All rights reserved. Released under the MIT License.",
            [ALL_RIGHTS_RESERVED, "MIT"],
        ),
        (f"{filler} this work is licensed under the {filler}", []),
    ]
    actual = collect_by_id(scan_licences(table(spark, [text for text, _ in cases])))
    assert [actual[i].licences for i in range(len(cases))] == [
        names for _, names in cases
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    licensed_rows = [
        *[(8, f"{LONG_TEXT}\nReleased under the MIT License.")] * 2,
        (None, FULL_TEXTS["MIT"]),
    ]
    documents = with_conflicting_columns(table(spark, EDGE_CASE_ROWS + licensed_rows))
    expected = [(doc_id, None, None, []) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [(doc_id, "MIT", 1.0, ["MIT"]) for doc_id, _ in licensed_rows]
    assert sort_rows(scan_licences(documents).collect()) == sort_rows(expected)
    invalid_templates = build_template_table(
        spark, [("A", None), (None, FULL_TEXTS["MIT"]), ("B", "word")]
    )
    assert find_licence_matches(documents, invalid_templates).count() == 0
    assert scan_licences(table(spark, [])).count() == 0


def test_flags_exactly_the_sample_documents_with_a_notice(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        get_executed_plan(find_licence_matches(documents)),
    )
    actual = collect_by_id(document_licences(spark, sample_dir))
    for row in documents.collect():
        has_notice = re.search(
            r"(?i)licensed under|released under|rights reserved", row.text
        )
        assert bool(actual[row.doc_id].licence) == bool(has_notice)
