"""Pack labelled rows into compact blocks of binned features for multi-pass training."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from viewcast.checkpoints import checkpointed
from viewcast.session import unless_configured

BINS_PER_FEATURE = 128
CODES_PER_BYTE = 256

# Matches MLlib's sample size for choosing thresholds. All rows are still binned and trained on.
_ROWS_FOR_THRESHOLDS = BINS_PER_FEATURE**2
_MOST_BYTES_PER_TASK = 96 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 12

# Codegen may put all feature expressions into one method, and the JVM does not JIT-compile
# methods larger than this. The setting is session-wide, so it is guarded by a lock.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_CONF_LOCK = threading.Lock()


@dataclass(frozen=True)
class BinnedRows:
    """Blocks of binned rows, using at most one byte per feature.

    Attributes:
        blocks: Checkpointed ``codes`` (shape: bytes by rows), ``draws`` (32 bits of each row's
            hash) and ``labels`` (doubles), each stored as raw array bytes.
        thresholds: The inclusive upper bounds of each feature's bins, excluding the last bin.
        packing: Each feature's byte index, stride within that byte and bin count. Features with
            few bins, such as one-hot columns, share a byte using mixed-radix encoding.
        unit: Quantisation step. Residuals that are multiples of it sum exactly in any order.
    """

    blocks: DataFrame
    thresholds: list[list[float]]
    packing: list[tuple[int, int, int]]
    unit: float

    @classmethod
    def of(cls, df: DataFrame, reference: BinnedRows | None = None) -> BinnedRows:
        """Bin a DataFrame with a ``features`` array, a ``label`` and a hash of both, ``place``.

        Reuses the thresholds of ``reference`` if given, and otherwise computes them from ``df``.
        """
        with _CONF_LOCK, unless_configured(df.sparkSession, _CODEGEN_CONF):
            return cls._packed(df, reference)

    @classmethod
    def _packed(cls, df: DataFrame, reference: BinnedRows | None) -> BinnedRows:
        ((n_rows, max_abs_label),) = df.agg(count("*"), F.max(F.abs("label"))).collect()
        thresholds = (
            reference.thresholds
            if reference
            else _compute_bin_thresholds(_sample_by_lowest_hash(df, n_rows))
        )
        packing = _plan_byte_packing([len(edges) + 1 for edges in thresholds])
        bytes_per_row = 1 + max(byte for byte, _, _ in packing)

        # The closure captures only plain values, so executors need not import this package.
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                features = (
                    np.asarray(batch["features"].flatten()).reshape(len(batch), -1).T
                )
                labels = np.asarray(batch["label"], np.float64)
                if not (np.isfinite(features).all() and np.isfinite(labels).all()):
                    raise ValueError("features and labels must be finite numbers")
                codes = np.zeros((bytes_per_row, len(batch)), np.uint8)
                for values, edges, (byte, stride, _) in zip(
                    features, thresholds, packing
                ):
                    # One vectorised comparison per bin edge is faster than one search per value.
                    values = np.ascontiguousarray(values)
                    bins = np.zeros(len(batch), np.uint8)
                    for edge in edges:
                        bins += (values > edge).view(np.uint8)
                    codes[byte] += bins * (stride % CODES_PER_BYTE)
                arrays = codes, batch["place"].to_numpy().astype(np.uint32), labels
                yield pa.record_batch(
                    [[a.tobytes()] for a in arrays], ["codes", "draws", "labels"]
                )

        n_cores = df.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(
            n_rows
            * (bytes_per_row + _ROW_OVERHEAD_BYTES)
            / _MOST_BYTES_PER_TASK
            / n_cores
        )
        blocks_df = df.mapInArrow(
            pack_batches, "codes binary, draws binary, labels binary"
        )
        checkpointed_df = checkpointed(blocks_df.repartition(tasks_per_core * n_cores))
        return cls(
            checkpointed_df,
            thresholds,
            packing,
            math.ulp(2 * n_rows * (max_abs_label or 1.0)),
        )


def _sample_by_lowest_hash(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample features from the distinct rows with the lowest hashes, independent of partitioning.

    Only a fraction of the hash range is shuffled. It grows if deduplication leaves too few rows.
    """
    fraction = 2 * _ROWS_FOR_THRESHOLDS / n_rows
    while True:
        candidates_df = df.where(
            col("place") <= int(min(fraction, 1) * 2**64) - 2**63 - 1
        )
        distinct_df = candidates_df.groupBy("place").agg(
            F.min("features").alias("features")
        )
        sample_df = checkpointed(
            distinct_df.orderBy("place").limit(_ROWS_FOR_THRESHOLDS)
        )
        if fraction >= 1 or sample_df.count() == _ROWS_FOR_THRESHOLDS:
            return sample_df
        fraction *= 8


def _compute_bin_thresholds(df: DataFrame) -> list[list[float]]:
    """Compute midpoint thresholds that split each feature into roughly equal-frequency bins."""

    def compute_edges(key: tuple, feature: pa.Table) -> pa.Table:
        values, counts = np.unique(feature["value"].to_numpy(), return_counts=True)
        edges = ((values[:-1] + values[1:]) / 2).tolist()
        if len(values) > BINS_PER_FEATURE:
            candidates = edges
            edges = []
            rows_per_bin = len(feature) / BINS_PER_FEATURE
            for edge, midrank in zip(candidates, (np.cumsum(counts) - counts / 2)[1:]):
                if midrank > rows_per_bin * (len(edges) + 1):
                    edges.append(edge)
        return pa.table(
            {"slot": [key[0]], "ends": pa.array([edges], pa.list_(pa.float64()))}
        )

    edges_df = (
        df.select(posexplode("features").alias("slot", "value"))
        .groupBy("slot")
        .applyInArrow(compute_edges, "slot int, ends array<double>")
    )
    return [edges for _, edges in sorted(edges_df.collect())]


def _plan_byte_packing(bin_counts: Sequence[int]) -> list[tuple[int, int, int]]:
    """Assign each feature to the first byte with enough capacity (first-fit packing)."""
    codes_used, packing = [1] * len(bin_counts), []
    for n_bins in bin_counts:
        byte = next(
            i for i, used in enumerate(codes_used) if used * n_bins <= CODES_PER_BYTE
        )
        packing.append((byte, codes_used[byte], n_bins))
        codes_used[byte] *= n_bins
    return packing
