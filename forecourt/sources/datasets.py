"""Read datasets: directories with one `<name>.parquet` file or subdirectory per table.

A warehouse directory is also a dataset, with listings and weather read from its live raw tables.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import DATASET_TABLES
from forecourt.sources.storage import get_table_path
from forecourt.sources.warehouse import RAW_TABLES, open_raw_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    if (
        name in RAW_TABLES
        and (raw_table := open_raw_table(spark, data_dir, name)).exists()
    ):
        return raw_table.read()
    return spark.read.schema(DATASET_TABLES[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes_per_core: int = 256 << 20
) -> DataFrame:
    """Read a dataset table as a file stream, including files that arrive later.

    Any backlog is processed in micro-batches sized to the cluster.
    """
    # A streaming source needs a directory or a glob. Braces turn the name into a glob, which
    # matches either a single file or a directory.
    path_glob = get_table_path(data_dir, f"{{{name}}}")
    batch_bytes = batch_bytes_per_core * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(DATASET_TABLES[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path_glob)
