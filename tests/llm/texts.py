"""Synthetic test texts and edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi nu pe ra si tu vo we xä yé zo bri dal".split()
# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """row value words kept shard slot source place luck fingerprint text_hash numbers
    n_tokens item_id coverage licence clause bigram rule n_pseudonyms token_ids count""".split()


def generate_text(n_words, seed):
    """Generate text from random pseudowords that repeat only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(60_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, generate_text(80, "twice")),
    (5, generate_text(80, "twice")),
    (5, generate_text(80, "same id")),
    (None, generate_text(80, "no id")),
    (None, None),
    (6, "x" * 20_000),
    (7, "naïve \0 日本語 🙂"),
]


def table(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) tuples, or from texts keyed by index."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd name"]}
    )


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
