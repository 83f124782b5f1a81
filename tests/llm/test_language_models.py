"""Tests for cross-entropy difference scoring against reference bigram models."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from math import log2
from statistics import mean

import numpy as np
import pytest

from forecourt.llm.language_models import (
    DISCOUNT,
    cross_entropy_difference,
    fit_matched_models,
)
from forecourt.llm.queries import cross_entropy_scores
from forecourt.session import get_checkpoint_dir
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def extract_bigrams(text, vocabulary):
    tokens = [
        word if word in vocabulary else "?" for word in (text or "").lower().split()
    ]
    return list(zip(["^", *tokens], tokens))


def build_reference_model(texts, vocabulary):
    counts = Counter(
        bigram for text in texts for bigram in extract_bigrams(text, vocabulary)
    )
    context_counts = Counter(context for context, _ in counts.elements())
    successor_counts = Counter(context for context, _ in counts)
    continuation_counts = Counter(token for _, token in counts)

    def neg_log_prob(context, token):
        prob = (continuation_counts[token] + 1) / (len(counts) + len(vocabulary) + 1)
        if context_counts[context]:
            discounted = max(counts[context, token] - DISCOUNT, 0)
            prob = (
                discounted + DISCOUNT * successor_counts[context] * prob
            ) / context_counts[context]
        return -log2(prob)

    assert sum(
        2 ** -neg_log_prob("^", word) for word in [*vocabulary, "?"]
    ) == pytest.approx(1)
    return neg_log_prob


@pytest.mark.parametrize(("n_tokens", "n_common"), [(0, 1), (500, 300), (10**9, 10**9)])
def test_scores_match_reference_for_any_broadcast_size(spark, n_tokens, n_common):
    target = [generate_text(400, seed) for seed in range(6)] + [
        generate_text(400, 0).upper(),
        None,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(target[:3], 10)]
    background = [text for _, text in rows]
    counts = Counter(
        word for text in target + background for word in (text or "").lower().split()
    )
    vocabulary = {word for word, n in counts.items() if n > 1}
    ref_models = [
        build_reference_model(corpus, vocabulary) for corpus in (target, background)
    ]
    expected = []
    for doc_id, text in rows:
        bigrams = extract_bigrams(text, vocabulary)
        losses = [
            mean(model(*bigram) for bigram in bigrams) if bigrams else None
            for model in ref_models
        ]
        expected.append(
            (doc_id, len(bigrams), *losses, losses[0] - losses[1] if bigrams else None)
        )

    documents = with_conflicting_columns(table(spark, rows))
    models = fit_matched_models(table(spark, target), documents, n_common=n_tokens)
    actual = cross_entropy_difference(documents, models, n_common).collect()
    assert sort_rows(actual) == [
        pytest.approx(row, abs=1e-5) for row in sort_rows(expected)
    ]


def test_vocabulary_includes_repeated_tokens_from_both_corpora(spark):
    target = table(spark, ["a " * 9 + "b c c d d d"])
    background = table(spark, ["B b b e e e f"])
    models = fit_matched_models(target, background, n_common=2)
    assert (len(models.ids.common), models.vocabulary_size) == (2, 5)
    scores = cross_entropy_difference(table(spark, ["d", "e", "f", "unseen"]), models)
    target_only, background_only, singleton, unseen = (
        row.score for row in sorted(scores.collect())
    )
    assert target_only < singleton == unseen < background_only


def test_rare_tokens_keep_their_bigrams_in_large_corpus(spark):
    target = table(spark, ["red car"] * 2)
    background = table(spark, ["a " * 100_000] * 25)
    models = fit_matched_models(target, background)
    scores = cross_entropy_difference(table(spark, ["red car", "car red"]), models)
    original_bits, swapped_bits = (row.target_bits for row in sorted(scores.collect()))
    ref_model = build_reference_model(["red car"] * 2, {"a", "red", "car"})
    assert original_bits == pytest.approx(
        mean([ref_model("^", "red"), ref_model("red", "car")]), abs=1e-5
    )
    assert original_bits < swapped_bits


def test_held_out_scores_match_reference(spark):
    corpora = [[generate_text(3000, "target")], [generate_text(3000, "background")]]
    counts = Counter(word for (text,) in corpora for word in text.split())
    vocabulary = {word for word, n in counts.items() if n > 1}
    ref_models = [build_reference_model(corpus, vocabulary) for corpus in corpora]
    texts = [
        generate_text(2000, "new"),
        "never seen " * 20_000,
        f"{min(vocabulary)} " * 20_000,
    ]
    models = fit_matched_models(
        *(table(spark, corpus) for corpus in corpora), n_common=100
    )
    actual = sorted(cross_entropy_difference(table(spark, texts), models).collect())
    for row, text in zip(actual, texts, strict=True):
        losses = [
            mean(model(*bigram) for bigram in extract_bigrams(text, vocabulary))
            for model in ref_models
        ]
        assert [row.target_bits, row.background_bits] == pytest.approx(losses, abs=1e-5)


def get_file_sizes(root_dirs):
    sizes = {}
    for dirpath, _, filenames in (
        entry for root in root_dirs for entry in os.walk(root)
    ):
        for name in filenames:
            with suppress(FileNotFoundError):
                sizes[dirpath, name] = os.path.getsize(os.path.join(dirpath, name))
    return sizes


def test_fit_and_score_disk_usage_per_token_is_bounded(spark):
    # Synthetic numeric tokens with a Zipf-like frequency skew, similar to natural language.
    tokens = (50_000 ** np.random.default_rng(0).random((2000, 500))).astype(int)
    documents = table(spark, [" ".join(map(str, doc_tokens)) for doc_tokens in tokens])
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    scratch_dirs = [get_checkpoint_dir(spark), *disk_manager.localDirsString()]
    baseline = get_file_sizes(scratch_dirs)
    peak_bytes = 0

    def fit_and_score():
        models = fit_matched_models(documents.filter("doc_id % 3 = 0"), documents)
        return cross_entropy_difference(documents, models, n_common=30_000).collect()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit_and_score)
        while wait([future], timeout=0.1).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    n
                    for path, n in get_file_sizes(scratch_dirs).items()
                    if path not in baseline
                ),
            )
    assert sum(row.n_tokens for row in future.result()) == tokens.size
    assert 0 < peak_bytes / tokens.size < 15


def test_empty_input_yields_uniform_models_and_no_rows(spark):
    empty_df = table(spark, [])
    models = fit_matched_models(empty_df, empty_df)
    assert cross_entropy_difference(empty_df, models).count() == 0
    assert cross_entropy_difference(table(spark, ["a b"]), models).first().score == 0


def test_unlabelled_junk_scores_worse_than_prose(spark, sample_dir):
    documents, labels = (
        spark.read.parquet(f"{sample_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    unlabelled_df = cross_entropy_scores(spark, sample_dir).join(
        labels, "doc_id", "left_anti"
    )
    flagged_df = unlabelled_df.join(documents, "doc_id").selectExpr(
        "contains(text, ' | ') AS junk", "score"
    )
    mean_scores = dict(flagged_df.groupBy("junk").avg("score").collect())
    assert mean_scores[True] > mean_scores[False]
