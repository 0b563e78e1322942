"""Run vectorised Python functions on executors in chunks of a few megabytes."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from viewcast.checkpoints import get_checkpoint_dir
from viewcast.llm.arrays import slices_by_weight
from viewcast.sources import filesystem

# Limits memory use, since a kernel's intermediate arrays are roughly a dozen times its input size.
CHUNK_BYTES = 2 * 1024 * 1024

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to executors as a zip on shared storage, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive spark-submit already shipped.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{get_checkpoint_dir(spark)}/{package_dir.name}-modules.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def split_batch(values: pa.Array) -> list[slice]:
    """Split a batch into chunks of about ``CHUNK_BYTES``. Individual values are never split.

    Values must be strings, lists of ids, or structs whose first field is one of these.
    """
    if pa.types.is_struct(values.type):
        return split_batch(values.field(0))
    if pa.types.is_nested(values.type):
        return slices_by_weight(
            4 * pc.list_value_length(values).to_numpy(), CHUNK_BYTES
        )
    return slices_by_weight(pc.binary_length(values).to_numpy(), CHUNK_BYTES)


def apply_kernel(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
) -> Column:
    """Apply ``kernel`` to ``values`` as an Arrow UDF. The input must not contain nulls."""
    ship_package(spark)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(batch):
                yield kernel(batch[chunk])

    kernel_udf = arrow_udf(apply_in_chunks, return_type)
    # Kernels are deterministic, but this flag stops Spark from re-evaluating them for each filter.
    return kernel_udf.asNondeterministic()(values)
