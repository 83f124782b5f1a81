"""Score documents by cross-entropy difference between a target and a background corpus.

Two bigram models with a shared vocabulary and the same smoothing are fitted, one on target texts
and one on background texts. A document's score is its per-token target loss minus its per-token
background loss, so the lowest scores are the most target-like (Moore and Lewis, 2010).

Text is lowercased and tokenised on whitespace. The vocabulary and bigram counts are unbounded:
both are stored in distributed tables that grow with the corpus. A bounded set of *common* entries,
including all hot keys, is broadcast, and the rest are joined. There are nearly as many bigrams as
tokens, so they are packed into `parcels` for shuffling and storage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import GOLDEN_RATIO_64, hash_tokens, mix64, slice_text_batches
from forecourt.llm.parcels import (
    PARCEL_SCHEMA,
    Batches,
    parcels_to_rows,
    to_parcel_table,
    unpack_in_chunks,
    join_parcels,
    pack_parcels,
    summed,
    sum_buckets,
    sum_by_key,
    unpack_parcels,
)
from forecourt.operators.sizing import chunk_batches
from forecourt.session import shuffles_released, materialize, materialize_with_metrics

DISCOUNT = 0.75
COMMON_TOKENS = 250_000
COMMON_BIGRAMS = 4_000_000

_SIDES = ("target", "background")
_STAT_COLUMNS = [
    f"{side}_{stat}" for stat in ("times", "followers", "leaders") for side in _SIDES
]
# The statistics looked up by a bigram's context and by its token, respectively.
_STAT_SLICES = (slice(0, 4), slice(4, 6))
# Bigram columns for counting and for scoring. `row` identifies the document being scored.
_COUNT_COLUMNS = ("context", "token", *_SIDES)
_SCORING_COLUMNS = ("context", "token", "row", *_STAT_COLUMNS)
_ROW_INDEX = _SCORING_COLUMNS.index("row")
# Parcel kinds. The first three contain bigrams and indicate the next lookup key.
_CONTEXT, _TOKEN, _PAIR, _LOSSES, _DOCUMENTS = range(5)

_SLICE_BYTES = 1 << 20
_TOKEN_COUNT_BATCH_SIZE = 1_500_000
_TOKENS_PER_BUCKET = 2_000_000
# Score buckets in multiple passes so that only one pass's shuffle files are on disk at a time.
_TURNS = 2
# Sum losses as fixed-point integers so that the result is independent of summation order.
_UNITS_PER_BIT = 1 << 20


@dataclass(frozen=True)
class TokenIds:
    """Maps tokens to ids within a task, using only the `common` token hashes (most frequent first).

    A common token's id is its index in `common`. Other tokens are *hashed*: their negative hash
    serves as a temporary id until a vocabulary join resolves it to `unknown` or an id above `radix`.
    """

    common: np.ndarray

    @property
    def unknown(self) -> int:
        """The out-of-vocabulary token id. The next id is the start-of-text marker."""
        return len(self.common)

    @property
    def radix(self) -> int:
        """The base used to encode two ids that need no join as a single integer key."""
        return len(self.common) + 2

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.common)

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 2 x N array of context ids and token ids, and the token count of each text."""
        hashes, offsets = _signed_token_hashes(texts)
        indices = self._places.get_indexer(hashes)
        tokens = np.where(indices >= 0, indices, hashes)
        contexts = np.concatenate([[0], tokens])
        contexts[offsets] = self.unknown + 1
        return np.stack([contexts[:-1], tokens]), np.diff(offsets)

    def numbers(self, bigrams: np.ndarray) -> np.ndarray:
        """Encode each bigram as an integer key, or -1 if either id is hashed or at least `radix`."""
        id_pairs = bigrams[:2]
        is_encodable = ((id_pairs >= 0) & (id_pairs < self.radix)).all(axis=0)
        return np.where(is_encodable, id_pairs[0] * self.radix + id_pairs[1], -1)


@dataclass(frozen=True)
class Buckets:
    """Bucket counts for hash-partitioning the uncommon tokens and all bigrams."""

    of_tokens: int
    of_bigrams: int

    def homes(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the bucket that stores each bigram's counts."""
        contexts, tokens = bigrams[:2].view(np.uint64)
        return (mix64(contexts * GOLDEN_RATIO_64 + tokens) % self.of_bigrams).view(
            np.int64
        )

    def routed(self, bigrams: np.ndarray, ordered: int = 0) -> Batches:
        """Pack bigrams into parcels, bucketed by the first hashed id, or by `homes` if there is none."""
        kinds = np.select(list(bigrams[:2] < 0), [_CONTEXT, _TOKEN], _PAIR)
        for kind in (_CONTEXT, _TOKEN, _PAIR):
            subset = bigrams.compress(kinds == kind, axis=1)
            buckets = (
                self.homes(subset) if kind == _PAIR else subset[kind] % self.of_tokens
            )
            yield pack_parcels(subset, buckets, kind, ordered)


@dataclass(frozen=True)
class MatchedModels:
    """Target and background bigram models with interpolated Kneser-Ney smoothing.

    `counts` contains parcels of (context, token) pairs with their count in each corpus. `figures`
    contains statistics per token `id` and corpus: occurrences as a context (`times`), distinct
    successors (`followers`) and distinct predecessors (`leaders`), plus `hash` for uncommon tokens.
    """

    ids: TokenIds
    buckets: Buckets
    vocabulary_size: int
    counts: DataFrame
    figures: DataFrame
    n_tokens: int
    n_bigrams: dict[str, int]


def _signed_token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_tokens(texts)
    return (hashes | (1 << 63)).view(np.int64), offsets


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    hashes = (
        _signed_token_hashes(batch["text"])[0]
        for batch in slice_text_batches(batches, _SLICE_BYTES)
    )
    for chunk in chunk_batches(hashes, len, _TOKEN_COUNT_BATCH_SIZE):
        unique_hashes, counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield pa.record_batch({"hash": unique_hashes, "n": counts})


def _build_vocabulary(
    texts: DataFrame, min_count: int, n_common: int
) -> tuple[TokenIds, Buckets, DataFrame, int]:
    """Build the vocabulary, treating at most `n_common` tokens as common.

    Return the token ids, bucket counts, uncommon tokens (`hash`, `id`) and vocabulary size.
    """
    partial_counts = texts.mapInArrow(_count_tokens, "hash long, n long")
    counts = materialize(partial_counts.groupBy("hash").agg(F.sum("n").alias("n")))
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct frequencies.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    frequencies, n_types = (column.to_numpy() for column in histogram.columns)
    in_vocabulary = frequencies >= min_count
    is_hashed = ~in_vocabulary | (n_types.cumsum() > n_common)
    is_common = F.col("n") > int(frequencies[is_hashed].max(initial=0))
    common = (
        counts.where(is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("hash", "ascending")])
    )
    ids = TokenIds(common["hash"].to_numpy())

    min_buckets = 4 * texts.sparkSession.sparkContext.defaultParallelism
    occurrences = frequencies * n_types
    token_totals = (int(occurrences[is_hashed].sum()), int(occurrences.sum()))
    buckets = Buckets(
        *(max(total // _TOKENS_PER_BUCKET, min_buckets) for total in token_totals)
    )
    bucket_expr = f"pmod(hash, {buckets.of_tokens})"
    row_number_expr = f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY hash)"
    uncommon = counts.where(~is_common & (F.col("n") >= min_count)).selectExpr(
        "hash",
        f"{ids.radix} + {row_number_expr} * {buckets.of_tokens}L + {bucket_expr} AS id",
    )
    return ids, buckets, materialize(uncommon), int(n_types[in_vocabulary].sum())


def _iter_array_chunks(
    batches: Batches, to_arrays: Callable[[pa.RecordBatch], tuple]
) -> Iterator[zip]:
    """Apply `to_arrays` to each text slice and yield chunks of arrays grouped by tuple position."""

    def total_length(arrays):
        return sum(array.shape[-1] for array in arrays)

    array_tuples = map(to_arrays, slice_text_batches(batches, _SLICE_BYTES))
    return (
        zip(*chunk)
        for chunk in chunk_batches(array_tuples, total_length, _TOKEN_COUNT_BATCH_SIZE)
    )


def _count_bigrams(
    texts: DataFrame, side: str, ids: TokenIds, buckets: Buckets
) -> DataFrame:
    """Compute partial bigram counts.

    Bigrams with a hashed token rarely repeat within a task, so they skip map-side aggregation.
    """
    side_one_hot = np.array([[name == side] for name in _SIDES], np.int64)

    def encode_batch(batch):
        id_pairs, _ = ids.bigrams(batch["text"])
        keys = ids.numbers(id_pairs)
        return keys[keys >= 0], id_pairs.compress(keys < 0, axis=1)

    def count_and_pack(keys):
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = np.vstack([*np.divmod(unique_keys, ids.radix), side_one_hot * counts])
        return pack_parcels(rows, buckets.homes(rows), _PAIR)

    def count_bigrams(batches):
        for keys, id_pairs in _iter_array_chunks(batches, encode_batch):
            yield count_and_pack(keys)
            hashed = np.hstack(id_pairs)
            yield from buckets.routed(
                np.vstack([hashed, side_one_hot.repeat(hashed.shape[1], axis=1)])
            )

    return texts.mapInArrow(count_bigrams, PARCEL_SCHEMA)


def _resolve_hashed_tokens(
    bigrams: DataFrame,
    n_columns: int,
    vocabulary: DataFrame,
    ids: TokenIds,
    buckets: Buckets,
    repack: Callable[[np.ndarray], Batches],
) -> DataFrame:
    """Look up each hashed token's id and any statistics in `vocabulary`, defaulting to unknown.

    Bigrams without a hashed token are dropped. `repack` packs the rest into parcels and must
    reduce the skew from hot keys created by bigrams with unknown tokens.
    """
    lookup_table = to_parcel_table(vocabulary, buckets.of_tokens)
    n_stats = len(vocabulary.columns) - 2
    unknown_entry = [0, ids.unknown, *[0] * n_stats]

    def resolve_ids(position, bigram_parcels, vocabulary_parcels):
        entries = np.column_stack(
            [unpack_parcels(vocabulary_parcels, len(unknown_entry)), unknown_entry]
        )
        hashes = pd.Index(entries[0])
        for rows in unpack_in_chunks(bigram_parcels, n_columns):
            matched = entries.take(hashes.get_indexer(rows[position]), axis=1)
            rows[position] = matched[1]
            rows[n_columns - n_stats :][_STAT_SLICES[position]] = matched[2:][
                _STAT_SLICES[position]
            ]
            yield from repack(rows)

    context_lookups, token_lookups = (
        bigrams.where(F.col("kind") == kind) for kind in (_CONTEXT, _TOKEN)
    )
    context_resolved = join_parcels(
        context_lookups, _CONTEXT, lookup_table, partial(resolve_ids, _CONTEXT)
    )
    return join_parcels(
        context_resolved.union(token_lookups),
        _TOKEN,
        lookup_table,
        partial(resolve_ids, _TOKEN),
    )


def _merge_partial_counts(
    partial_counts: DataFrame, uncommon: DataFrame, ids: TokenIds, buckets: Buckets
) -> DataFrame:
    """Merge partial bigram counts into a materialized table of totals."""

    def sum_and_repack(bigrams):
        return buckets.routed(summed(bigrams, 2))

    partial_counts.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache first, or the three scans below would each recompute uncached partitions.
        partial_counts.count()
        resolved = _resolve_hashed_tokens(
            partial_counts, len(_COUNT_COLUMNS), uncommon, ids, buckets, sum_and_repack
        )
        pairs = partial_counts.where(F.col("kind") == _PAIR).union(resolved)
        return materialize(sum_buckets(pairs, len(_COUNT_COLUMNS), 2))
    finally:
        partial_counts.unpersist()


def _figures(counts: DataFrame, buckets: Buckets) -> DataFrame:
    def compute_partial_stats(batches):
        for rows in unpack_in_chunks(batches, len(_COUNT_COLUMNS)):
            bigram_stats = np.vstack([rows[2:], rows[2:] > 0, rows[2:] > 0])
            contributions = np.zeros(
                (1 + len(_STAT_COLUMNS), *rows[:2].shape), np.int64
            )
            contributions[0] = rows[:2]
            for position, stat_slice in enumerate(_STAT_SLICES):
                contributions[1:][stat_slice, position] = bigram_stats[stat_slice]
            token_stats = summed(contributions.reshape(len(contributions), -1))
            yield pack_parcels(token_stats, token_stats[0] % buckets.of_bigrams)

    return sum_by_key(
        counts.mapInArrow(compute_partial_stats, PARCEL_SCHEMA), ["id", *_STAT_COLUMNS]
    )


def fit_matched_models(
    target: DataFrame,
    background: DataFrame,
    min_count: int = 2,
    n_common: int = COMMON_TOKENS,
) -> MatchedModels:
    """Fit both models on the full `text` of every row, without deduplicating rows.

    The shared vocabulary contains every token seen at least `min_count` times across both corpora,
    so it also covers background-only tokens. All other tokens map to a single unknown token. At
    most `n_common` tokens are broadcast; this affects the query plan but not the models. A corpus
    with no tokens, such as an empty table, produces a uniform model.
    """
    target = target.select("text")
    background = background.select("text")
    with shuffles_released(target.sparkSession):
        ids, buckets, uncommon, vocabulary_size = _build_vocabulary(
            target.union(background), min_count, n_common
        )
        target_counts = _count_bigrams(target, "target", ids, buckets)
        background_counts = _count_bigrams(background, "background", ids, buckets)
        counts = _merge_partial_counts(
            target_counts.union(background_counts), uncommon, ids, buckets
        )
        token_stats, totals = materialize_with_metrics(
            _figures(counts, buckets).join(uncommon.hint("merge"), "id", "left"),
            n_tokens="coalesce(sum(target_times + background_times), 0)",
            **{side: f"coalesce(sum({side}_leaders), 0)" for side in _SIDES},
        )
    n_bigrams = {side: totals[side] for side in _SIDES}
    return MatchedModels(
        ids,
        buckets,
        vocabulary_size,
        counts,
        token_stats,
        totals["n_tokens"],
        n_bigrams,
    )


def _collect_to_numpy(df: DataFrame) -> np.ndarray:
    return np.stack([column.to_numpy() for column in df.toArrow().columns])


def _pack_losses(losses: np.ndarray) -> pa.RecordBatch:
    """Pack per-row losses, bucketed by the partition id in the high bits of the row id."""
    return pack_parcels(losses, losses[0] >> 33, _LOSSES)


class _Scorer:
    """Model state broadcast to every task: common token statistics and common bigram losses."""

    def __init__(self, models: MatchedModels, n_common: int):
        ids = models.ids
        self.ids, self.buckets = ids, models.buckets
        n_bigrams = np.array([[models.n_bigrams[side]] for side in _SIDES])
        self._n_continuations = n_bigrams + models.vocabulary_size + 1
        common_stats = _collect_to_numpy(
            models.figures.where(f"id < {ids.radix}").select("id", *_STAT_COLUMNS)
        )
        self._figures = np.zeros((len(_STAT_COLUMNS), ids.radix + 1), np.int64)
        self._figures[:, common_stats[0]] = common_stats[1:]

        # Fewer than `n_common` bigrams can exceed this count, which bounds the broadcast size.
        count_threshold = models.n_tokens // n_common

        def filter_common(rows):
            return rows.compress(
                (rows[2:].sum(axis=0) > count_threshold) & (ids.numbers(rows) >= 0),
                axis=1,
            )

        counts = _collect_to_numpy(
            parcels_to_rows(models.counts, _COUNT_COLUMNS, filter_common)
        )
        self._numbers = pd.Index(ids.numbers(counts))
        self._losses = self.losses(
            counts[:2], counts[2:], np.zeros((len(_STAT_COLUMNS), 1), np.int64)
        )

    def losses(
        self, id_pairs: np.ndarray, counts: np.ndarray, uncommon_stats: np.ndarray
    ) -> np.ndarray:
        """Compute each bigram's loss under both models from its counts and uncommon token statistics."""
        context_stats, n_predecessors = (
            uncommon_stats[stat_slice]
            + self._figures[stat_slice].take(ids, axis=1, mode="clip")
            for ids, stat_slice in zip(id_pairs, _STAT_SLICES)
        )
        context_counts, n_successors = np.split(context_stats, 2)
        probabilities = (n_predecessors + 1) / self._n_continuations
        smoothed_counts = (
            np.maximum(counts - DISCOUNT, 0) + DISCOUNT * n_successors * probabilities
        )
        np.divide(
            smoothed_counts, context_counts, out=probabilities, where=context_counts > 0
        )
        return np.rint(-np.log(probabilities) / np.log(2) * _UNITS_PER_BIT).astype(
            np.int64
        )

    def settled(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the common bigram losses summed per row, and the remaining unscored bigrams."""
        indices = self._numbers.get_indexer(self.ids.numbers(bigrams))
        is_common = indices >= 0
        losses = np.vstack(
            [
                bigrams[_ROW_INDEX][is_common],
                self._losses.take(indices[is_common], axis=1),
            ]
        )
        return summed(losses), bigrams.compress(~is_common, axis=1)

    def sent_on(self, losses: np.ndarray, bigrams: np.ndarray) -> Batches:
        """Pack the losses and unscored bigrams returned by `settled` into parcels."""
        yield _pack_losses(losses)
        yield from self.buckets.routed(bigrams, _ROW_INDEX)


def _decompose_documents(documents: DataFrame, scorer: Broadcast) -> DataFrame:
    """Assign row ids and emit parcels of document metadata, common bigram losses and unscored bigrams."""

    def process_batch(batch):
        id_pairs, n_tokens = scorer.value.ids.bigrams(batch["text"])
        row_ids = batch["row"].to_numpy()
        doc_ids = batch["doc_id"]
        metadata = np.stack(
            [row_ids, doc_ids.is_valid(), doc_ids.fill_null(0), n_tokens]
        )
        return metadata, *scorer.value.settled(
            np.vstack([id_pairs, row_ids.repeat(n_tokens)])
        )

    def decompose_partition(batches):
        for chunk in _iter_array_chunks(batches, process_batch):
            metadata, losses, bigrams = map(np.hstack, chunk)
            yield pack_parcels(metadata, np.zeros_like(metadata[0]), _DOCUMENTS)
            yield from scorer.value.sent_on(losses, bigrams)

    return documents.selectExpr(
        "monotonically_increasing_id() AS row", "bigint(doc_id) AS doc_id", "text"
    ).mapInArrow(decompose_partition, PARCEL_SCHEMA)


def _sum_losses(
    parcels: DataFrame, models: MatchedModels, scorer: Broadcast
) -> DataFrame:
    """Join uncommon bigrams with the model tables and sum each row's loss under both models."""

    def score_and_repack(bigrams):
        return scorer.value.sent_on(*scorer.value.settled(bigrams))

    def score_bucket(bigram_parcels, count_parcels):
        entries = unpack_parcels(count_parcels, len(_COUNT_COLUMNS))
        token_index = pd.Index(entries[:2].ravel()).unique()

        def encode_keys(bigrams):
            return (
                token_index.get_indexer(bigrams[0]) << 32
            ) + token_index.get_indexer(bigrams[1])

        bigram_index = pd.Index(encode_keys(entries))
        counts = np.column_stack([entries[2:], [0, 0]])
        for rows in unpack_in_chunks(bigram_parcels, len(_SCORING_COLUMNS)):
            matched_counts = counts.take(
                bigram_index.get_indexer(encode_keys(rows)), axis=1
            )
            losses = scorer.value.losses(
                rows[:2], matched_counts, rows[_ROW_INDEX + 1 :]
            )
            yield _pack_losses(summed(np.vstack([rows[_ROW_INDEX], losses])))

    vocabulary = models.figures.where("hash IS NOT NULL").select(
        "hash", "id", *_STAT_COLUMNS
    )
    resolved = _resolve_hashed_tokens(
        parcels,
        len(_SCORING_COLUMNS),
        vocabulary,
        models.ids,
        models.buckets,
        score_and_repack,
    )
    scoring_input = parcels.where(F.col("kind").isin(_PAIR, _LOSSES)).union(
        materialize(resolved)
    )
    partial_sums = []
    for pass_index in range(_TURNS):
        in_pass = F.col("bucket") % _TURNS == pass_index
        scored = join_parcels(
            scoring_input.where(in_pass),
            _PAIR,
            models.counts.where(in_pass),
            score_bucket,
        )
        partial_sums.append(materialize(sum_by_key(scored, ["row", *_SIDES])))
    by_row = reduce(DataFrame.union, partial_sums).groupBy("row")
    return by_row.agg(*(F.sum(side).alias(side) for side in _SIDES))


def cross_entropy_difference(
    documents: DataFrame, models: MatchedModels, n_common: int = COMMON_BIGRAMS
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, per-token `target_bits` and `background_bits`, and `score`.

    Losses are broadcast for fewer than `n_common` bigrams, including all hot keys. The rest are
    joined with the counts table, so this limit affects the query plan but not the result.

    Null or blank text has zero tokens and null losses and score. Each row is scored independently,
    even if its id is null or duplicated. Other columns are ignored.
    """
    spark = documents.sparkSession
    with shuffles_released(spark):
        scorer = spark.sparkContext.broadcast(_Scorer(models, n_common))
        parcels = materialize(_decompose_documents(documents, scorer))
        losses = _sum_losses(parcels, models, scorer)
    per_token_exprs = (
        f"try_divide({side}, {_UNITS_PER_BIT} * n_tokens) AS {side}_bits"
        for side in _SIDES
    )
    return (
        parcels_to_rows(
            parcels.where(F.col("kind") == _DOCUMENTS),
            ["row", "has_id", "doc_id", "n_tokens"],
        )
        .join(losses.hint("merge"), "row", "left")
        .selectExpr(
            "if(has_id = 1, doc_id, NULL) AS doc_id", "n_tokens", *per_token_exprs
        )
        .withColumn("score", F.expr("target_bits - background_bits"))
    )
