"""Read corpus tables and join per-document results back to them.

A document's key is its `doc_id` plus a hash of its text. Duplicate rows therefore count as one
document, while rows with different text stay distinct even if their ids are equal or null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import BROADCAST_BYTES
from forecourt.operators.sizing import row_bytes_sql
from forecourt.session import materialize_with_metrics
from forecourt.sources.storage import get_table_path

DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset's `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select only the document key columns and `text`."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def materialize_with_join_hint(
    results: DataFrame, nested_bytes_sql: str = "0"
) -> DataFrame:
    """Materialize `results` and hint the corpus join: broadcast if small, otherwise sort-merge.

    `nested_bytes_sql` is a SQL expression for the size in bytes of a row's arrays.
    """
    size_sql = f"sum({row_bytes_sql(results)} + {nested_bytes_sql})"
    results, metrics = materialize_with_metrics(results, n_bytes=size_sql)
    return results.hint(
        "broadcast" if (metrics["n_bytes"] or 0) <= BROADCAST_BYTES else "merge"
    )


def _key_join_condition(documents: DataFrame, keys: DataFrame) -> Column:
    same_text = F.xxhash64(documents["text"]) == keys["text_hash"]
    return documents["doc_id"].eqNullSafe(keys["doc_id"]) & same_text


def join_findings(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which has at most one row per key, to `select_keyed_text` output.

    The join needs only the keys, so `text` is shuffled only if it is used downstream.
    """
    result_cols = (
        results[name] for name in results.columns if name not in DOCUMENT_KEY
    )
    join_condition = [
        documents[name].eqNullSafe(results[name]) for name in DOCUMENT_KEY
    ]
    return documents.join(results, join_condition, "left").select(
        documents["*"], *result_cols
    )


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose key is not in `keys`, keeping all columns."""
    return documents.join(keys, _key_join_condition(documents, keys), "left_anti")


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose key is in `keys`, keeping all columns."""
    return documents.join(keys, _key_join_condition(documents, keys), "left_semi")
