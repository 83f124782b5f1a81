"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words` words is
joined with spaces and hashed with XXH64 (seed 42); shorter texts form a single shingle. A
fingerprint bit is set if it is set in more than half of the shingle hashes. Documents whose
fingerprints are within Hamming distance `max_distance` are linked, and each connected component
forms a group.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import slice_text_batches
from forecourt.llm.corpus import (
    DOCUMENT_KEY,
    semi_join_documents,
    select_keyed_text,
    materialize_with_join_hint,
    anti_join_documents,
)
from forecourt.llm.vantage_trees import find_hamming_components
from forecourt.operators.joins import join_per_group
from forecourt.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SLICE_BYTES = 4 << 20


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer, or 0 if it has no words."""
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _compute_fingerprints(documents_df: DataFrame, shingle_words: int) -> DataFrame:
    def add_fingerprints(batches):
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [compute_simhash(text or b"", shingle_words) for text in texts], "int64"
            )
            yield batch.select(DOCUMENT_KEY).append_column("fingerprint", fingerprints)

    schema = "doc_id long, text_hash long, fingerprint long"
    return select_keyed_text(documents_df).mapInArrow(add_fingerprints, schema)


def _with_group_representatives(
    documents_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, `fingerprint` and representative (`leader`, null for singletons)."""
    fingerprints_df = materialize(_compute_fingerprints(documents_df, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.expr(
                "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"
            ),
            F.expr("count(*) AS n_rows"),
        )
    )
    components_df = find_hamming_components(
        distinct_df.select("fingerprint"), max_distance
    )
    grouped_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives_df = grouped_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    labeled_df = join_per_group(
        grouped_df, representatives_df, ["component"], "fingerprint"
    )
    return join_per_group(
        fingerprints_df,
        labeled_df.select("fingerprint", "leader"),
        ["fingerprint"],
        "doc_id",
        "left",
    )


def assign_simhash_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row.

    `component_id` is the smallest ID in the group. Fingerprints are deduplicated before the search.
    Null or blank text has fingerprint 0 and is matched normally. Duplicate rows get the same result.
    Rows with a null ID still link other rows, and a group with only null IDs has a null
    `component_id`. Other columns are ignored.
    """
    return _with_group_representatives(
        documents_df, shingle_words, max_distance
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
    )


def remove_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `assign_simhash_groups`, preserving all columns.

    The row with the smallest ID is kept (nulls last). Duplicates of that row are also removed.
    """
    is_representative_sql = "doc_id <=> leader.doc_id AND text_hash = leader.text_hash"
    duplicates_df = materialize(
        _with_group_representatives(documents_df, shingle_words, max_distance)
        .filter("leader IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, F.expr(is_representative_sql).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    unique_df = anti_join_documents(
        documents_df, materialize_with_join_hint(duplicates_df.select(*DOCUMENT_KEY))
    )
    duplicated_representatives_df = duplicates_df.filter("leads").select(*DOCUMENT_KEY)
    if duplicated_representatives_df.isEmpty():
        return unique_df
    return unique_df.union(
        semi_join_documents(
            documents_df, materialize_with_join_hint(duplicated_representatives_df)
        ).dropDuplicates(["doc_id", "text"])
    )
