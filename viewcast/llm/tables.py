"""Schemas and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from viewcast.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has fewer partitions than the cluster has cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_ids = df.select(spark_partition_id()).distinct()
    needs_repartition = (
        len(df.inputFiles()) < n_cores and partition_ids.count() < n_cores
    )
    return df.repartition(n_cores) if needs_repartition else df


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document ids and texts, partitioned for expensive per-row processing."""
    return repartition_to_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
