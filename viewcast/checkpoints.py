"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir())
    return sc.getCheckpointDir()


def _get_local_checkpoint_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="viewcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse or to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpointed(rows.observe(observation, *metric_cols)), observation.get


def materialize_as_parquet(
    rows: DataFrame, partition_by: Sequence[str] = (), folder: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table, by default in the checkpoint directory.

    Unlike a checkpoint, this allows column and partition pruning on downstream reads.
    """
    spark = rows.sparkSession
    path = f"{folder or get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df
