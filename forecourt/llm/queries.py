"""Queries that run each operator on a dataset's full tables with production parameters."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.corpus import materialize_with_join_hint, read_corpus_table
from forecourt.llm.decision_lists import DecisionList
from forecourt.llm.language_models import cross_entropy_difference, fit_matched_models
from forecourt.llm.licences import scan_licences
from forecourt.llm.main_text import extract_main_text
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.pseudonyms import pseudonymise_documents
from forecourt.llm.quality_rules import evaluate_quality, learn_quality_rules
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.sharding import shuffled_shards
from forecourt.llm.simhash import assign_simhash_groups
from forecourt.llm.tiling import detect_contamination

N_SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
PSEUDONYM_KEY_SETTING = "spark.forecourt.pseudonym.secret"
# This key is public and offers no protection. Use it only to try jobs before a real key is set.
TRIAL_KEY = "forecourt trial key"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's `spark.forecourt.pseudonym.secret`, falling back to the trial key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        warnings.warn(
            f"Set {PSEUDONYM_KEY_SETTING}, or anyone can undo the pseudonyms."
        )
    return key


def get_piece_model_path(model_dir: str | None = None) -> str:
    """Return the SentencePiece model path in `model_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def learn_dataset_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Learn a decision list from the dataset's labelled documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return learn_quality_rules(_read_documents(spark, data_dir), labels)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, using those labelled good and not toxic as the target corpus."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    target_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    target = documents.join(
        materialize_with_join_hint(target_ids), "doc_id", "left_semi"
    )
    return cross_entropy_difference(documents, fit_matched_models(target, documents))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data replaced by pseudonyms."""
    return pseudonymise_documents(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for leaked benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return detect_contamination(_read_documents(spark, data_dir), benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for readers to verify.

    Size and checksum are computed from the text after sharding. The record size is the text's byte
    length plus a 16-byte header. Shards are balanced by row count, so adding one requires a full
    reshard and `grown_shard` is null.
    """
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return shuffled_shards(documents, N_SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(_read_documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    return encode_pieces(_read_documents(spark, data_dir), get_piece_model_path())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return assign_simhash_groups(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    return evaluate_quality(
        _read_documents(spark, data_dir), learn_dataset_quality_rules(spark, data_dir)
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and a digest of the kept bytes."""
    return remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
