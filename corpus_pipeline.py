"""Prepare training tokens from documents: filter, deduplicate, decontaminate, pseudonymise, encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory containing the
labels and the benchmark. All stages except the last preserve their input columns. Empty input
produces empty output, and ids may be null or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.corpus import read_corpus_table
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.pseudonyms import pseudonymise_text
from forecourt.llm.quality_rules import filter_by_quality
from forecourt.llm.queries import (
    learn_dataset_quality_rules,
    get_piece_model_path,
    get_pseudonym_key,
)
from forecourt.llm.simhash import remove_near_duplicates
from forecourt.llm.tiling import decontaminate
from forecourt.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, or have null or empty text."""
    return filter_by_quality(docs, learn_dataset_quality_rules(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Keep null and empty texts."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving every row and the length of its text."""
    return docs.withColumn("text", pseudonymise_text(get_pseudonym_key(spark))["text"])


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check the round trip. Null text yields no ids."""
    return encode_pieces(docs, get_piece_model_path())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", replace_personal_data),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the dataset's documents, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
